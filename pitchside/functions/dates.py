"""Date parsing and season labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_match_date(raw: Column | str) -> Column:
    """Parse day-first or ISO date text; unparseable text gives null.

    Accepted after trimming: ``dd/MM/yy`` (year 20yy), ``dd/MM/yyyy`` and
    ``yyyy-MM-dd`` optionally followed by a time.  Impossible dates such as
    31/02 parse to null because the formatter is strict.
    """
    t = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    return (
        F.when(t.rlike(r"^\d{2}/\d{2}/\d{2}$"), F.try_to_date(t, "dd/MM/yy"))
        .when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    )


def parse_day_first(raw: Column | str) -> Column:
    """Parse ``dd/MM/yyyy`` text strictly; anything else gives null."""
    t = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    return F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "dd/MM/yyyy"))


def season_of_date(date: Column | str) -> Column:
    """'YY-YY' season of a date; a season starts on 1 August."""
    d = F.col(date) if isinstance(date, str) else date
    start = F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1)
    return F.format_string("%02d-%02d", start % 100, (start + 1) % 100)


def season_of_start_year(year: Column | str) -> Column:
    """'YY-YY' season label from the starting year (2015 -> '15-16')."""
    y = F.col(year) if isinstance(year, str) else year
    return F.format_string("%02d-%02d", y % 100, (y + 1) % 100)
