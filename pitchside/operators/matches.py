"""Match files: conform landed lines, quarantine bad ones, merge batches.

Input is one row per line of a landed match file (``season_rows``) plus the
club alias table.  The natural match key is (league, parsed date, canonical
home, canonical away).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_match_date, season_of_date
from pitchside.functions.names import alias_map, canonicalize
from pitchside.functions.paths import league_of, season_from_path
from pitchside.operators.dealing import deal
from pitchside.sources.storage import materialize

MATCH_KEY = ["league", "Date", "HomeTeam", "AwayTeam"]
COUNTS = ["HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR"]
ODDS = ["B365H", "B365D", "B365A"]
PPDA = ["Home_PPDA", "Away_PPDA"]
MATCH_COLUMNS = (["league", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "Referee"]
                 + COUNTS + ODDS + PPDA)


def score_parts(result: Column) -> tuple[Column, Column]:
    """Home and away goals from a 'H-A' score string (bad part: null)."""
    parts = F.split(result, "-")
    home = F.trim(F.get(parts, 0)).try_cast("int")
    away = F.trim(F.get(parts, 1)).try_cast("int")
    has_dash = result.contains("-")
    return F.when(has_dash, home), F.when(has_dash, away)


def result_letter(home: Column, away: Column) -> Column:
    """'H', 'D' or 'A' when both goals exist, else null."""
    return (F.when(home.isNull() | away.isNull(), F.lit(None).cast("string"))
            .when(home > away, "H").when(home == away, "D").otherwise("A"))


def derive_results(lines: DataFrame) -> DataFrame:
    """Goals and result letter of lines that carry only a score string."""
    hg, ag = score_parts(F.col("result"))
    return (lines.filter(F.col("result").isNotNull())
            .select("source_file", "line_no", "result",
                    hg.alias("home_goals"), ag.alias("away_goals"))
            .withColumn("ftr", result_letter(F.col("home_goals"), F.col("away_goals"))))


def unusable_reason(date: Column) -> Column:
    """Why a line with this parsed date can't become a match; null where it can."""
    return (F.when(date.isNull(), "bad date")
            .when(F.col("HomeTeam").isNull() | F.col("AwayTeam").isNull(), "missing team"))


def conform_lines(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every landed line typed and conformed, with ``_reason`` for unusable ones.

    Teams are trimmed and mapped through the 'matches' aliases of the line's
    league; dates parse from day-first or ISO text; second-layout score
    strings give goals and the result letter.  Half-time columns are dropped.
    """
    amap = alias_map(aliases, "matches")
    hg, ag = score_parts(F.col("result"))
    has_dash = F.coalesce(F.col("result").contains("-"), F.lit(False))
    df = (lines
          .withColumn("league", league_of("source_file"))
          .withColumn("_raw_date", F.col("Date"))
          .withColumn("Date", parse_match_date("Date"))
          .withColumn("FTHG", F.when(has_dash, hg).otherwise(F.col("FTHG").cast("int")))
          .withColumn("FTAG", F.when(has_dash, ag).otherwise(F.col("FTAG").cast("int"))))
    derived = result_letter(F.col("FTHG"), F.col("FTAG"))
    df = df.withColumn("FTR", F.when(has_dash & derived.isNotNull(), derived).otherwise(F.col("FTR")))
    df = canonicalize(df, "HomeTeam", amap)
    df = canonicalize(df, "AwayTeam", amap)
    return df.withColumn("_reason", unusable_reason(F.col("Date")))


def ingest_season_files(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """One typed, conformed match row per usable landed line (repeats kept)."""
    df = conform_lines(lines, aliases).filter(F.col("_reason").isNull())
    return df.select(*MATCH_COLUMNS, "source_file", "line_no",
                     F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))


def quarantine_match_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that cannot become matches, with the first failing reason.

    An alias never removes or adds a club, so this needs no look-up of names.
    """
    reason = unusable_reason(parse_match_date("Date"))
    return (lines.select("source_file", "line_no", F.col("Date").alias("raw_date"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def normalize_dates(lines: DataFrame) -> DataFrame:
    """Each distinct raw date text with its parsed date (null when unparseable)."""
    return (lines.select(F.col("Date").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
            .withColumn("parsed", parse_match_date("raw")))


def canonicalize_teams(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct (league, raw club spelling) of the match files, resolved."""
    raw = (lines.select(league_of("source_file").alias("league"),
                        F.explode(F.array("HomeTeam", "AwayTeam")).alias("raw"))
           .filter(F.col("raw").isNotNull()).distinct()
           .withColumn("canonical", F.col("raw")))
    out = canonicalize(raw, "canonical", alias_map(aliases, "matches"), matched_col="matched")
    return out.select("league", "raw", "canonical", "matched")


def merge_priority() -> Column:
    """Which line represents a match key: season files first (by source
    order), then incoming batches by arrival, then source order."""
    incoming = F.col("source_file").startswith("incoming/")
    return F.struct(incoming.cast("int").alias("p_origin"),
                    F.when(incoming, F.col("landed_at")).alias("p_landed"),
                    F.col("source_file").alias("p_file"), F.col("line_no").alias("p_line"))


def merge_match_lines(matches: DataFrame, size: int | None = None) -> DataFrame:
    """Collapse conformed lines (or a stored table plus new lines) to one row per key.

    Taking the first line of each key does the de-duplication and the anti
    join at once: season lines always outrank incoming ones, so an incoming
    key is taken only when no season file has it.  The order is fixed, which
    makes the merge safe to rerun and independent of batch boundaries.  Lines
    are dealt by key before they are sorted, as few repeat, and bring only
    the columns that a job goes on to read.  ``size`` is their number, if known.
    """
    valid = matches.filter(F.col("source_file").startswith("seasons/")
                           | F.col("source_file").startswith("incoming/"))
    first = F.row_number().over(Window.partitionBy(*MATCH_KEY).orderBy(merge_priority()))
    return deal(valid, MATCH_KEY, size).withColumn("_place", first).filter("_place = 1").drop("_place")


def append_incoming_matches(matches: DataFrame, size: int | None = None) -> DataFrame:
    """The season match table with incoming batches merged in, one row per key.

    ``matches`` is the output of :func:`ingest_season_files`.  Incoming rows
    get referee 'Unknown'; ``season`` comes from the file name and
    ``origin`` tells whether the row came from a season file or a batch.
    """
    return finish_merged(merge_match_lines(matches, size))


def finish_merged(merged: DataFrame) -> DataFrame:
    """Output columns of the merged match table from one winning line per key."""
    incoming = F.col("source_file").startswith("incoming/")
    return merged.select(
        "league", season_from_path("source_file").alias("season"), "Date", "HomeTeam", "AwayTeam",
        "FTHG", "FTAG", "FTR",
        F.when(incoming, F.lit("Unknown")).otherwise(F.col("Referee")).alias("Referee"),
        *COUNTS, *ODDS, *PPDA,
        F.when(incoming, "incoming").otherwise("season").alias("origin"),
        "source_file", "line_no")


def history(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Shortcut: landed lines -> merged match history."""
    return append_incoming_matches(ingest_season_files(lines, aliases), lines.count())


def numbered(matches: DataFrame) -> DataFrame:
    """Matches with a ``match_id``, stored so that it never changes.

    Parts of a match that are worked out apart meet again by this number,
    which is far shorter than the date and names that make up the key.
    """
    if "match_id" in matches.columns:
        return matches
    return materialize(matches.withColumn("match_id", F.monotonically_increasing_id()))


def assign_season(matches: DataFrame) -> DataFrame:
    """Season of each match from its date (a season starts on 1 August)."""
    return matches.select(*MATCH_KEY, season_of_date("Date").alias("season"))


def incoming_overlap_report(matches_lines: DataFrame, merged: DataFrame,
                            lines: DataFrame) -> DataFrame:
    """Per incoming batch file: lines kept, matches added, lines already present."""
    inc = F.col("source_file").startswith("incoming/")
    kept = (matches_lines.filter(inc).groupBy("source_file")
            .agg(F.count_distinct("line_no").alias("lines")))
    added = merged.filter(inc).groupBy("source_file").agg(F.count(F.lit(1)).alias("added"))
    landed = (lines.filter(inc).groupBy("source_file")
              .agg(F.min(F.col("landed_at").cast("timestamp_ntz")).alias("landed_at")))
    return (landed.join(kept, "source_file", "left").join(added, "source_file", "left")
            .select("source_file", "landed_at",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added"))
            .withColumn("existing", F.col("lines") - F.col("added")))


def label_outcomes(matches: DataFrame) -> DataFrame:
    """Three-class target: 2 home win, 1 draw, 0 otherwise (null result too)."""
    return matches.withColumn(
        "Target", F.when(F.col("FTR") == "H", 2).when(F.col("FTR") == "D", 1).otherwise(0))


def list_referees(matches: DataFrame) -> DataFrame:
    """Selectable referees: distinct non-blank names sorted, 'Unknown' last if absent."""
    from pitchside.operators.ranking import global_rank
    refs = (matches.select("Referee").filter(F.col("Referee").isNotNull()
                                             & (F.trim(F.col("Referee")) != ""))
            .distinct())
    has_unknown = refs.agg(F.max((F.col("Referee") == "Unknown").cast("int")).alias("has"))
    extra = (has_unknown.filter(F.coalesce(F.col("has"), F.lit(0)) == 0)
             .select(F.lit("Unknown").alias("Referee")))
    tagged = (refs.select("Referee", F.lit(0).alias("_last"))
              .unionByName(extra.select("Referee", F.lit(1).alias("_last"))))
    ranked = global_rank(tagged, [F.col("_last"), F.col("Referee")])
    return ranked.select((F.col("_rank") + 1).cast("int").alias("position"),
                         F.col("Referee").alias("referee"))


def season_of_matches(matches: DataFrame) -> DataFrame:
    return matches.withColumn("season", season_of_date("Date"))
