"""Find licence notices in texts and name their families.

Every sentence of every text is scored by a sparse logistic regression over
words and pairs of words.  It is trained on notices built from the names and
identifiers of licences, and for the unknown class on sentences of the corpus
without a licence name and on notices whose name is missing.  The vocabulary
holds what occurs in notices; other words say nothing about a family.

A predicted family counts if the sentence also shares most word pairs of one of
its notices, and if its chance is high enough: at most one in a thousand of all
sentences in the corpus may reach that chance without resembling a notice.

Lines and sentence ends bound a sentence.  Null and empty texts have no
notices.  Repeated rows are scanned each.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.storage import materialize

#: Names and identifiers of each licence family.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "AGPL-3.0", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD": ["BSD License", "3-Clause BSD License", "BSD-3-Clause", "BSD-2-Clause"],
    "CC0": ["CC0 1.0 Universal", "Creative Commons Zero", "CC0-1.0"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL-3.0", "GPL-2.0", "GPLv3", "GPLv2"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "LGPL-2.1", "LGPL-3.0", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL": ["Mozilla Public License, Version 2.0", "Mozilla Public License", "MPL-2.0", "MPL 2.0"],
}
#: Conditions of the Creative Commons licences: those of attribution, as identifiers and in words.
CONDITIONS = {"": "", "-NC": "-NonCommercial", "-NC-ND": "-NonCommercial-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike",
              "-ND": "-NoDerivatives", "-SA": "-ShareAlike"}
for _short, _long in CONDITIONS.items():
    NAMES[f"CC-BY{_short}"] = [f"CC BY{_short} 4.0", f"CC BY{_short} 3.0", f"Creative Commons Attribution{_long} License",
                               f"Creative Commons Attribution{_long} 4.0 International License",
                               f"Creative Commons Attribution{_long} 3.0 Unported License"]
#: Words that are a licence's identifier only beside words such as "license".
SHORT = {"Apache-2.0": "Apache", "BSD": "BSD", "GPL": "GPL", "LGPL": "LGPL", "AGPL": "AGPL", "MIT": "MIT", "MPL": "MPL"}
#: Sentences of licence texts that don't name the licence.
SENTENCES = {
    "Apache-2.0": ["you may not use this file except in compliance with the License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy"],
}
#: How notices use a name, and a short identifier.
FRAMES = ["{}", "License: {}", "SPDX-License-Identifier: {}", "Licensed under {}", "Licensed under the {}", "Released under the {}",
          "Distributed under the terms of the {}", "This work is licensed under a {}", "This file is subject to the terms of the {}"]
SHORT_FRAMES = ["License: {}", "SPDX-License-Identifier: {}", "{} license", "{}-licensed", "Licensed under {}", "Released under the {} license"]

#: Sentences of the corpus that stand for the unknown class, about.
UNKNOWN_SENTENCES = 2000
#: Word pairs of licence texts from which a sentence of the corpus can't stand for the unknown class.
REAL_PAIRS = 4
#: Share of a notice's word pairs that a sentence must have.
LEAST_SHARED = 0.7
#: Share of all sentences that may reach the least chance without resembling a notice.
MISTAKEN = 0.001
SENTENCE_END = r"\n|(?<=[.;!?])\s"


def families() -> list[str]:
    return sorted(NAMES)


def notices() -> list[tuple[str, str]]:
    """Every family with each of its notices, in both spellings of the word licence.

    Sentences of licence texts come whole and without each of their words.
    """
    found = [(family, frame.format(name)) for family, names in NAMES.items() for name in names for frame in FRAMES]
    found += [(family, frame.format(name)) for family, name in SHORT.items() for frame in SHORT_FRAMES]
    for family, sentences in SENTENCES.items():
        for words in map(str.split, sentences):
            found += [(family, " ".join(words[:i] + words[i + 1:])) for i in range(len(words) + 1)]
    return sorted({(family, text.replace("icense", spelling)) for family, text in found for spelling in ("icense", "icence")})


def words_of(sentence: Column) -> Column:
    """Runs of letters and runs of digits, lowered."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(r"\p{L}+|\p{N}+"), F.lit(0))


def pairs_of(words: Column) -> Column:
    """Every two neighbouring words."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def _with_terms(sentences: DataFrame) -> DataFrame:
    """``pairs`` and ``terms`` (words and pairs) of the column ``sentence``."""
    return (sentences.withColumn("words", words_of(F.col("sentence"))).withColumn("pairs", pairs_of(F.col("words")))
            .withColumn("terms", F.concat("words", "pairs")).drop("sentence", "words"))


def _sentences(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), SENTENCE_END)


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(families().index(family), notice) for family, notice in notices()]
    return _with_terms(spark.createDataFrame(rows, "number int, sentence string"))


def _pairs_in(spark: SparkSession, texts: dict[str, list[str]]) -> Column:
    """All word pairs of the texts, as one array."""
    rows = _with_terms(spark.createDataFrame([(t,) for family in texts.values() for t in family], "sentence string")).collect()
    return F.array(*map(F.lit, sorted({pair for row in rows for pair in row.pairs})))


def train(docs: DataFrame, text: str = "text") -> tuple[CountVectorizerModel, LogisticRegressionModel]:
    """The vocabulary of notices and the classifier; the class after the last family is the unknown one."""
    spark, unknown = docs.sparkSession, len(families())
    templates = _templates(spark)
    vocabulary = sorted({term for row in templates.select("terms").collect() for term in row.terms})
    in_names, in_sentences = (_pairs_in(spark, texts) for texts in (NAMES, SENTENCES))

    nameless = [(frame.format(""),) for frame in [*FRAMES, *SHORT_FRAMES]] + [(term,) for term in vocabulary if " " not in term]
    share = min(1.0, UNKNOWN_SENTENCES / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select(_sentences(text).alias("all"))
    one = picked.select(F.get("all", F.pmod(F.xxhash64("all"), F.size("all")).cast("int")).alias("sentence"))
    # written first, as Spark would repeat the steps above for each mention of the terms below
    other = _with_terms(materialize(one).unionByName(spark.createDataFrame(nameless, "sentence string")))
    real = F.arrays_overlap("pairs", in_names) | (F.size(F.array_intersect("pairs", in_sentences)) >= REAL_PAIRS)
    other = other.where(~real).withColumn("number", F.lit(unknown))

    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features").setBinary(True)
    examples = materialize(vectors.transform(templates.unionByName(other)).select(F.col("number").alias("label"), "features").coalesce(4))
    return vectors, LogisticRegression(family="multinomial", regParam=0.0005, maxIter=60).fit(examples)


def _likeliest(unknown: int) -> Column:
    """Number and chance of the likeliest family."""
    chances = F.slice(vector_to_array("probability"), 1, unknown)
    return F.array_max(F.transform(chances, lambda p, i: F.struct(p.alias("chance"), i.alias("number"))))


def _resembling(scored: DataFrame) -> DataFrame:
    """``resembles``: whether a sentence shares enough word pairs with a notice of its likeliest family."""
    of_family = _templates(scored.sparkSession).groupBy("number").agg(F.collect_set("pairs").alias("notices"))
    shares = F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("pairs"))) / F.size(F.array_distinct(n)))
    return (scored.join(F.broadcast(of_family), "number", "left")
            .withColumn("resembles", F.coalesce(F.array_max(shares) >= LEAST_SHARED, F.lit(False))).drop("notices", "pairs"))


def _least_chance(likely: DataFrame, sentences: int) -> float:
    """The chance from which a family counts, by all sentences that are likely notices but resemble none."""
    mistaken, allowed = likely.where("not resembles and chance >= 0.5"), int(MISTAKEN * sentences)
    many = mistaken.count()
    if many <= allowed:
        return 0.5
    return mistaken.agg(F.percentile_approx("chance", 1 - allowed / many, 10_000)).first()[0]


def find_notices(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document the licence families that it names, its number of notices and the lowest chance of them."""
    vectors, model = train(docs, text)
    counted = Observation()
    sentences = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), _sentences(text).alias("all"))
                 .select("row", "doc_id", F.posexplode("all").alias("place", "sentence")).observe(counted, F.count(F.lit(1)).alias("n")))
    scored = (model.transform(vectors.transform(_with_terms(sentences)))
              # one row from one: a filter on what inline gives can't make Spark score a sentence twice
              .select("row", "doc_id", "place", "pairs", F.inline(F.array(_likeliest(len(families()))))))
    # the first sentence of a document stays in any case, so that every document has a row
    likely = materialize(_resembling(scored.where("chance >= 0.5 or place = 0")))
    found = F.col("resembles") & (F.col("chance") >= _least_chance(likely, counted.get["n"]))
    names = F.array(*map(F.lit, families()))
    return likely.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_set(F.when(found, F.get(names, F.col("number"))))).alias("licenses"),
        F.count_if(found).alias("n_notices"), F.min(F.when(found, F.col("chance"))).alias("least_chance")).drop("row")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence families that each of the ``documents`` names."""
    return find_notices(spark.read.parquet(f"{root}/documents.parquet"))
