"""Club-name resolution: trimming, alias lookup and Unicode normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """NFC-normalise text (Spark has no built-in Unicode normaliser).

    Arrow-batched; used only on short club and folder names.
    """
    return text.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


def alias_map(aliases: DataFrame, source: str) -> DataFrame:
    """(league, spelling) -> canonical for one alias source, one row per key."""
    return (
        aliases.filter(F.col("source") == source)
        .select(F.col("league").alias("_al_league"), F.col("spelling").alias("_al_spelling"),
                F.col("canonical").alias("_al_canonical"))
        .dropDuplicates(["_al_league", "_al_spelling"])
    )


def any_league_alias_map(aliases: DataFrame, source: str) -> DataFrame:
    """spelling -> canonical for one alias source over all leagues.

    A spelling listed with different canonical names in different leagues
    resolves to the smallest canonical name, so the lookup stays a function.
    """
    return (
        aliases.filter(F.col("source") == source)
        .groupBy(F.col("spelling").alias("_al_spelling"))
        .agg(F.min("canonical").alias("_al_canonical"))
    )


def canonicalize(df: DataFrame, column: str, amap: DataFrame, league_col: str | None = "league",
                 matched_col: str | None = None) -> DataFrame:
    """Replace ``column`` by its canonical club name.

    The text is trimmed, then looked up exactly (case- and Unicode-form
    sensitive).  A hit gives the canonical name, a miss the trimmed text and
    null stays null.  ``amap`` comes from :func:`alias_map` (keyed by league)
    or :func:`any_league_alias_map` (``league_col=None``).  The alias side is
    a dimension; Spark broadcasts it when its measured size allows, otherwise
    the join is a sort-merge join with AQE skew handling.
    """
    trimmed = "_cz_trim"
    out = df.withColumn(trimmed, F.trim(F.col(column)))
    cond = F.col(trimmed) == F.col("_al_spelling")
    if league_col is not None:
        cond = cond & (F.col(league_col) == F.col("_al_league"))
    out = out.join(amap, cond, "left")
    if matched_col:
        out = out.withColumn(matched_col, F.col("_al_canonical").isNotNull())
    out = out.withColumn(column, F.coalesce(F.col("_al_canonical"), F.col(trimmed)))
    return out.drop(trimmed, "_al_league", "_al_spelling", "_al_canonical")
