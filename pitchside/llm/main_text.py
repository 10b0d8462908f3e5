"""Extract the main text of web pages.

A page is read as a line of words and tags.  Words score by where they stand,
tags cost a little, and the stretch with the highest total is the content: one
linear scan finds it.  The scores are log odds, learnt from pages that mark
their article themselves (with an ``article`` or ``main`` element), on top of
a few assumed counts for places that no such page shows.

Parts that are named for something else (menus, page headers, footers, side
bars, notices, adverts, forms, comments) are left out wherever they stand.
They cost no more than a few words, so one in the middle of an article doesn't
cut it in two.  Where most of the stretch lies in one marked article, that
article's own bounds hold.

Scripts, styles and comments in the markup are no text.  Character references
are decoded, white space inside a block becomes one space, and an empty line
goes between blocks.  Nothing else is dropped, and a page may be of any length.
Null and empty pages have an empty text, as do pages without content.
Repeated rows are each extracted alike.
"""

from __future__ import annotations

import html as references
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitchside.llm.arrays import slices

#: Pages that scores are learnt from, about.
LEARNT_FROM = 2000
#: A part that is left out costs this much at most.
MOST_FOR_PART = 10.0

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

NOT_TEXT = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp", "template", "svg"}
ENDS_RAW = {name: re.compile(f"</{name}(?=[\\s/>])[^>]*>?", re.I) for name in NOT_TEXT}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "blockquote", "pre", "li", "dd", "dt", "figcaption", "td", "th"}
#: What an opening tag closes if it is still open, and the elements that it never looks beyond.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
          "option": ({"option"}, {"select"})}

#: Elements and roles that say what a part is for, and words in classes and ids that do.
PART_OF_TAG = {"nav": "menu", "menu": "menu", "header": "header", "footer": "footer", "aside": "sidebar", "dialog": "notice",
               "noscript": "notice", "form": "form", "button": "form", "select": "form", "fieldset": "form"}
PART_OF_ROLE = {"navigation": "menu", "banner": "header", "contentinfo": "footer", "complementary": "sidebar",
                "search": "form", "form": "form", "alert": "notice", "dialog": "notice", "alertdialog": "notice"}
PART_NAMES = {
    "comment": {"comment", "comments", "commentlist", "disqus", "replies", "respond"},
    "related": {"related", "recommended", "recommendations", "trending", "teaser", "teasers"},
    "menu": {"menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager"},
    "header": {"header", "masthead", "topbar"},
    "footer": {"footer", "colophon", "copyright"},
    "sidebar": {"sidebar", "widget", "widgets"},
    "notice": {"cookie", "cookies", "consent", "gdpr", "notice", "banner", "popup", "modal", "newsletter", "subscribe", "paywall"},
    "advert": {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion"},
    "share": {"share", "sharing", "social"},
    "form": {"search", "login", "signup"},
}
#: With one of these words, a header belongs to the text.
OF_CONTENT = {"article", "post", "entry", "story", "content", "title"}

#: Assumed counts of words and tags inside and outside the content, by where they stand.
ASSUMED = {"heading": (20, 10), "paragraph": (50, 10), "loose": (12, 10), "linked": (5, 25), "part": (1, 50), "tag": (10, 12)}


class _Open:
    """An element whose end has not been met."""

    __slots__ = ("name", "part", "mark", "linked")

    def __init__(self, name: str, part: int, mark: int, linked: bool) -> None:
        self.name, self.part, self.mark, self.linked = name, part, mark, linked


def named_part(name: str, attributes: str) -> str | None:
    """What an element is for by its tag, role, class or id, if not for content."""
    if name in ("html", "body", "main"):
        return None
    part = PART_OF_TAG.get(name)
    words = set()
    for key, value in ATTRIBUTE.findall(attributes):
        value = value.strip("\"'")
        if key.lower() == "role":
            part = PART_OF_ROLE.get(value.lower(), part)
        else:
            words |= {w.lower() for w in NAME_WORD.findall(value)}
    if name == "article":
        return next((p for p in ("comment", "related") if words & PART_NAMES[p]), None)
    for found, names in PART_NAMES.items():
        if words & names:
            part = part or found
            if found in ("comment", "related"):
                part = found
    return None if part == "header" and words & OF_CONTENT else part


class Page:
    """Texts of a page in order, each with its block, its place and the tags before it."""

    def __init__(self, source: str) -> None:
        self.parts: list[str | None] = [None]
        self.marks: list[int] = [0]
        #: text, block, part, mark, place of each text
        self.texts: list[tuple[str, int, int, int, str]] = []
        self.tags_before: list[int] = []
        self._read(source)

    def _read(self, source: str) -> None:
        stack, opened = [_Open("", 0, 0, False)], Counter()
        block = tags = at = 0

        def close(index: int) -> None:
            while len(stack) > index:
                opened[stack.pop().name] -= 1

        def last(names: set[str], beyond: set[str]) -> int | None:
            for index in range(len(stack) - 1, 0, -1):
                if stack[index].name in names:
                    return index
                if stack[index].name in beyond:
                    return None
            return None

        def add(text: str) -> None:
            if text:
                top = stack[-1]
                around = next((e.name for e in reversed(stack) if e.name not in INLINE), "")
                place = "heading" if around in HEADINGS else "linked" if top.linked else "paragraph" if around in PARAGRAPHS else "loose"
                self.texts.append((references.unescape(text), block, top.part, top.mark, place))
                self.tags_before.append(tags)

        while (found := TOKEN.search(source, at)) is not None:
            add(source[at:found.start()])
            at = found.end()
            if found[2] is None:
                continue
            name, tags = found[2].lower(), tags + 1
            if name not in INLINE:
                block += name != "br"
            if name == "br":
                add(" ")
            elif found[1]:
                if opened[name]:
                    index = next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name)
                    if name not in INLINE or all(e.name in INLINE for e in stack[index:]):
                        close(index)
            elif name in NOT_TEXT:
                end = ENDS_RAW[name].search(source, at)
                at = end.end() if end else len(source)
            elif name not in VOID:
                if name not in INLINE and opened["p"]:
                    close(last({"p"}, set()))
                if name in CLOSES and (index := last(*CLOSES[name])) is not None:
                    close(index)
                self._open(stack, name, found[3])
                opened[name] += 1
        add(source[at:])

    def _open(self, stack: list[_Open], name: str, attributes: str) -> None:
        top = stack[-1]
        own, part, mark = named_part(name, attributes), top.part, top.mark
        if own == "header" and top.mark:
            own = None
        if name in ("article", "main") and own is None:
            self.marks.append(top.mark)
            mark = len(self.marks) - 1
            for element in stack:
                if self.parts[element.part] == "form" or (name == "main" and self.parts[element.part] not in ("comment", "related")):
                    self.parts[element.part] = None
        if own and self.parts[part] is None:
            self.parts.append(own)
            part = len(self.parts) - 1
        stack.append(_Open(name, part, mark, top.linked or name == "a"))

    def places(self) -> tuple[list[str], list[int]]:
        """Where each text stands, as scores know it, and its number of words."""
        counts = [len(text.split()) for text, *_ in self.texts]
        if not any(n for n, (_, _, part, *_) in zip(counts, self.texts) if self.parts[part] is None):
            self.parts = [None if part == "form" else part for part in self.parts]
        return ["part" if self.parts[part] else place for _, _, part, _, place in self.texts], counts

    def inside(self, mark: int, outer: int) -> bool:
        while mark > outer:
            mark = self.marks[mark]
        return mark == outer

    def observations(self) -> Counter:
        """Words and tags by where they stand and whether they belong to the page's marked article; none without one."""
        out = Counter()
        if len(self.marks) > 1:
            tags = 0
            for place, words, (*_, mark, _), before in zip(*self.places(), self.texts, self.tags_before):
                out[place, mark > 0 and place != "part"] += words
                if place != "part":
                    out["tag", mark > 0] += before - tags
                tags = before
        return out

    def content(self, scores: dict[str, float]) -> str:
        """The text of the best stretch."""
        places, counts = self.places()
        best = total = 0.0
        start, stretch, tags = 0, (0, 0), 0
        part_before, part_cost = 0, 0.0
        for i, (place, words) in enumerate(zip(places, counts)):
            if place == "part":
                part = self.texts[i][2]
                part_cost = part_cost if part == part_before else 0.0
                cost = min(-scores["part"] * words, MOST_FOR_PART - part_cost)
                part_before, part_cost = part, part_cost + cost
                total -= cost
            else:
                total += scores[place] * words + scores["tag"] * (self.tags_before[i] - tags)
            tags = self.tags_before[i]
            if total <= 0:
                total, start = 0.0, i + 1
                if place != "part" and scores[place] * words > 0:
                    total, start = scores[place] * words, i
            if total > best:
                best, stretch = total, (start, i + 1)
        chosen = [i for i in range(*stretch) if places[i] != "part"]
        return self._blocks(self._marked(chosen, places, counts))

    def _marked(self, chosen: list[int], places: list[str], counts: list[int]) -> list[int]:
        """All texts of the innermost marked article with most of the chosen words, or the chosen ones."""
        words = Counter()
        for i in chosen:
            mark = self.texts[i][3]
            while mark:
                words[mark] += counts[i]
                mark = self.marks[mark]
        most = sum(counts[i] for i in chosen) / 2
        mark = max((m for m, n in words.items() if n > most), default=0)
        if not mark:
            return chosen
        return [i for i, (*_, own, _) in enumerate(self.texts) if places[i] != "part" and self.inside(own, mark)]

    def _blocks(self, chosen: list[int]) -> str:
        blocks: dict[int, list[str]] = {}
        for i in chosen:
            blocks.setdefault(self.texts[i][1], []).append(self.texts[i][0])
        texts = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(text for text in texts if text)


def scores_of(observed: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log odds that a word or tag belongs to the content; tags always cost something."""
    odds = {place: math.log((inside + observed.get((place, True), 0)) / (outside + observed.get((place, False), 0)))
            for place, (inside, outside) in ASSUMED.items()}
    bounded = {place: min(4.0, max(-4.0, value)) for place, value in odds.items()}
    return bounded | {"part": min(bounded["part"], -0.5), "tag": min(bounded["tag"], -0.05)}


def _sources(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for part, data, bounds in slices(batch, column):
        joined = data.tobytes()
        yield part, [joined[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def learn_scores(pages: DataFrame, id_column: str = "page_id", html: str = "html", learnt_from: int = LEARNT_FROM) -> dict[str, float]:
    """Scores from about ``learnt_from`` pages, picked by their ids, as far as they mark their article."""
    share = max(1, pages.count() // learnt_from)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Counter()
        for batch in batches:
            for _, sources in _sources(batch, "html"):
                for source in sources:
                    out.update(Page(source).observations())
        if out:
            places, inside = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(inside), pa.array(list(out.values()), pa.int64())],
                                             names=["place", "inside", "n"])

    picked = pages.where(F.pmod(F.xxhash64(id_column), F.lit(share)) == 0).select(F.col(html).alias("html"))
    counts = picked.mapInArrow(run, "place string, inside boolean, n bigint").groupBy("place", "inside").agg(F.sum("n").alias("n"))
    return scores_of({(r.place, r.inside): r.n for r in counts.collect()})


def extract_texts(pages: DataFrame, scores: dict[str, float] | None = None, html: str = "html") -> DataFrame:
    """Add ``main_text``; a column of that name is replaced, all others stay."""
    scores = scores or scores_of({})
    pages = pages.select(*[f"`{c}`" for c in pages.columns if c != "main_text" or c == html])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sources in _sources(batch, html):
                texts = pa.array([Page(source).content(scores) for source in sources], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "main_text"])

    return pages.mapInArrow(run, StructType([*pages.schema, StructField("main_text", StringType())]))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_texts(pages, learn_scores(pages)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))
