"""Expressions over landed file paths such as ``seasons/<league>/League Season 2526.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segment(path: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) '/'-separated segment of a path, null when absent."""
    return F.get(F.split(F.col(path) if isinstance(path, str) else path, "/"), index)


def league_of(path: Column | str = "source_file") -> Column:
    """League code: the second segment of a landed file path."""
    return path_segment(path, 1)


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"([^/]*)$", 1)


def season_from_path(path: Column | str = "source_file") -> Column:
    """Season label read from the digit runs of a file name.

    Two or more runs: last two digits of the first run, '-', last two digits
    of the second ('Season 2015-2016.csv' -> '15-16', 'batch_25_26_r09.csv' ->
    '25-26').  Exactly one run of four digits: its halves ('2526' -> '25-26').
    Anything else is 'Unknown'.
    """
    runs = F.regexp_extract_all(file_name(path), F.lit(r"(\d+)"), 1)
    first, second = F.get(runs, 0), F.get(runs, 1)
    return (
        F.when(F.size(runs) >= 2, F.concat(F.right(first, F.lit(2)), F.lit("-"), F.right(second, F.lit(2))))
        .when((F.size(runs) == 1) & (F.length(first) == 4),
              F.concat(F.substring(first, 1, 2), F.lit("-"), F.substring(first, 3, 2)))
        .otherwise(F.lit("Unknown"))
    )


def source_kind(path: Column | str = "source_file") -> Column:
    """Reader kind of a landed file, decided from its lower-cased path."""
    p = F.lower(F.col(path) if isinstance(path, str) else path)
    return (
        F.when(p.contains("scorers"), "scorers")
        .when(p.contains("assists"), "assists")
        .when(p.startswith("seasons/") | p.startswith("incoming/"), "matches")
        .when(p.endswith("player_data.csv"), "roster")
        .otherwise("other")
    )
