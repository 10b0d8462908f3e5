"""Enrich matches from scraped logs with a one-day date tolerance.

A band join (|log date - match date| <= 1 day) is rewritten as an equi-join:
each log row is copied to the three match days it could serve, and the log
side is first reduced to the winning row per (league, club, day).  Both
sides of the final join are then unique or nearly so per key, the match
table keeps its row count, and no key can be hot.  The reduced log still
grows with the log, while its compressed files look small, so the joins ask
to be merge joins: a broadcast would collect all its rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_match_date
from pitchside.functions.names import alias_map, canonicalize
from pitchside.functions.paths import league_of

KEY = ["league", "Date", "HomeTeam", "AwayTeam"]
DAY_OFFSETS = (-1, 0, 1)


def serving_days(date):
    """The match days a log row dated ``date`` can serve: the day itself and either side."""
    offsets = F.array(*[F.lit(o) for o in DAY_OFFSETS])
    return F.explode(F.transform(offsets, lambda offset: F.date_add(date, offset)))


def mapped_pressing_log(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pressing log with club titles mapped through the 'pressing' aliases."""
    return canonicalize(log, "team", alias_map(aliases, "pressing"))


def pressing_by_day(log: DataFrame) -> DataFrame:
    """Winning pressing row per (league, club, match day): first by (payload_id, ts)."""
    days = log.withColumn("day", serving_days(F.to_date("ts")))
    return (days.groupBy("league", "team", "day")
            .agg(F.min(F.struct("payload_id", "ts", "team_pos", "item_pos", "h_a", "ppda", "oppda"))
                 .alias("_pick")).hint("merge"))


def enrich_pressing(matches: DataFrame, log: DataFrame) -> DataFrame:
    """Replace Home_PPDA / Away_PPDA from the home club's log row within one day.

    ``log`` is the mapped pressing log.  Values are rounded half-even to 3
    places; no candidate gives nulls.  Adds ``_pressing_hit``.
    """
    picks = pressing_by_day(log).withColumnsRenamed({"team": "HomeTeam", "day": "Date"})
    j = matches.drop("Home_PPDA", "Away_PPDA").join(picks, ["league", "HomeTeam", "Date"], "left")
    home_side = F.col("_pick.h_a") == "h"
    return (j.withColumn("Home_PPDA", F.bround(F.when(home_side, F.col("_pick.ppda"))
                                                .otherwise(F.col("_pick.oppda")), 3))
            .withColumn("Away_PPDA", F.bround(F.when(home_side, F.col("_pick.oppda"))
                                               .otherwise(F.col("_pick.ppda")), 3))
            .withColumn("_pressing_hit", F.col("_pick").isNotNull())
            .drop("_pick"))


def prepared_referee_log(reflog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Referee log with league, parsed date and clubs mapped via 'referees' aliases."""
    amap = alias_map(aliases, "referees")
    df = (reflog.withColumn("league", league_of("source_file"))
          .withColumn("Date", parse_match_date("Date")))
    df = canonicalize(df, "HomeTeam", amap)
    return canonicalize(df, "AwayTeam", amap)


def referee_by_day(prepared: DataFrame) -> DataFrame:
    """Per (league, club, day): the first candidate row and audit figures.

    A log row serves its home and its away club on the match day and the
    days either side.  ``_pick`` is the first by (source_file, line_no);
    ``_candidates`` counts candidate rows; ``_referees`` the distinct
    non-null names, sorted.
    """
    sides = prepared.select("league", "Date", "source_file", "line_no", "Referee",
                            F.explode(F.array_distinct(F.array("HomeTeam", "AwayTeam"))).alias("team"))
    days = sides.filter(F.col("Date").isNotNull() & F.col("team").isNotNull()).withColumn(
        "day", serving_days(F.col("Date")))
    return (days.groupBy("league", "team", "day")
            .agg(F.min(F.struct("source_file", "line_no", "Referee")).alias("_pick"),
                 F.count(F.lit(1)).alias("_candidates"),
                 F.array_sort(F.collect_set("Referee")).alias("_referees")).hint("merge"))


def enrich_referees(matches: DataFrame, by_day: DataFrame) -> DataFrame:
    """Replace Referee from the first log row naming the home club within one day."""
    picks = by_day.withColumnsRenamed({"team": "HomeTeam", "day": "Date"})
    j = matches.withColumnRenamed("Referee", "_old_referee").join(
        picks, ["league", "HomeTeam", "Date"], "left")
    return (j.withColumn("Referee", F.col("_pick.Referee"))
            .withColumn("_referee_hit", F.col("_pick").isNotNull())
            .drop("_old_referee"))


def coverage(enriched: DataFrame, hit: str, name: str) -> DataFrame:
    """Per league: matches, matched, missing and the match percentage."""
    agg = enriched.groupBy("league").agg(F.count(F.lit(1)).alias("total"),
                                         F.count_if(F.col(hit)).alias("matched"))
    return agg.select("league", F.lit(name).alias("enrichment"), "total", "matched",
                      (F.col("total") - F.col("matched")).alias("missing"),
                      F.bround(F.lit(100.0) * F.col("matched") / F.col("total"), 2).alias("pct"))


def misses(enriched: DataFrame, hit: str, name: str) -> DataFrame:
    return enriched.filter(~F.col(hit)).select(*KEY, F.lit(name).alias("enrichment"),
                                              "source_file", "line_no")


def referee_log_conflicts(matches: DataFrame, by_day: DataFrame) -> DataFrame:
    """Matches whose candidate log rows name two or more distinct referees."""
    picks = by_day.withColumnsRenamed({"team": "HomeTeam", "day": "Date"})
    j = matches.select(*KEY).join(picks, ["league", "HomeTeam", "Date"])
    return (j.filter(F.size("_referees") >= 2)
            .select(*KEY, F.col("_candidates").alias("candidates"),
                    F.col("_referees").alias("referees"), F.col("_pick.Referee").alias("chosen")))


def enrich_pressing_log_referees(log: DataFrame, by_day: DataFrame) -> DataFrame:
    """Referee for every pressing-log row from the referee log within one day."""
    picks = by_day.select("league", "team", "day", F.col("_pick.Referee").alias("referee"))
    j = log.withColumn("day", F.to_date("ts")).join(picks, ["league", "team", "day"], "left")
    return (j.orderBy("payload_id", "team_pos", "item_pos")
            .select("payload_id", "league", "team", "ts", "h_a", "referee"))


def reconcile_team_names(matches: DataFrame, log: DataFrame, aliases: DataFrame,
                         cutoff: float = 0.4) -> DataFrame:
    """Map each pressing title to a match-table club: override, exact, similar or none.

    Similarity is 1 - levenshtein / max length, ties to the smallest name.
    Only titles left after overrides and exact matches are compared, and
    only with the clubs of their own league whose length could reach the
    cutoff, so the comparison set per league is bounded by its club count.
    """
    names = (matches.select("league", F.explode(F.array("HomeTeam", "AwayTeam")).alias("name"))
             .distinct())
    titles = log.select("league", F.col("team").alias("title")).filter(F.col("title").isNotNull()).distinct()
    overrides = (aliases.filter(F.col("source") == "pressing")
                 .select("league", F.col("spelling").alias("title"), F.col("canonical").alias("_ov"))
                 .dropDuplicates(["league", "title"]))
    ov = (titles.join(overrides, ["league", "title"], "left")
          .join(names.select("league", F.col("name").alias("_ov"), F.lit(True).alias("_ov_ok")),
                ["league", "_ov"], "left")
          .join(names.select("league", F.col("name").alias("title"), F.lit(True).alias("_exact")),
                ["league", "title"], "left"))
    resolved = ov.select(
        "league", "title",
        F.when(F.col("_ov_ok"), F.col("_ov")).when(F.col("_exact"), F.col("title")).alias("mapped"),
        F.when(F.col("_ov_ok"), "override").when(F.col("_exact"), "exact").alias("method"))
    open_titles = resolved.filter(F.col("method").isNull()).select("league", "title")
    lt, ln = F.length("title"), F.length("name")
    longest = F.greatest(lt, ln)
    reach = (F.least(lt, ln) >= F.lit(cutoff) * longest)
    scored = (open_titles.join(names, "league").filter(reach)
              .withColumn("score", F.lit(1.0) - F.levenshtein("title", "name") / longest))
    best = (scored.groupBy("league", "title")
            .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("name"))).alias("_b")))
    sim = (open_titles.join(best, ["league", "title"], "left")
           .select("league", "title", (-F.col("_b.neg")).alias("score"), F.col("_b.name").alias("name")))
    similar = sim.select(
        "league", "title",
        F.when(F.col("score") >= cutoff, F.col("name")).otherwise(F.col("title")).alias("mapped"),
        F.when(F.col("score") >= cutoff, "similar").otherwise("none").alias("method"),
        F.when(F.col("score") >= cutoff, F.col("score")).otherwise(F.lit(1.0)).alias("score"))
    done = resolved.filter(F.col("method").isNotNull()).withColumn("score", F.lit(1.0))
    return done.unionByName(similar)
