"""Typed reads of loosely formatted text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_or_zero(col: Column | str) -> Column:
    """Text or number read as an integer; anything unreadable or null is 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string").try_cast("int"), F.lit(0))


def euro_value(col: Column | str) -> Column:
    """Market value text in euros ('€4.66m' -> 4,660,000; '€330k' -> 330,000).

    Removes '€', lower-cases and trims.  Text containing 'm' is the number
    without the 'm' times a million, else containing 'k' times a thousand,
    else the plain number.  Any failure is 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(F.lower(F.replace(c, F.lit("€"), F.lit(""))))
    millions = F.replace(t, F.lit("m"), F.lit("")).try_cast("double") * F.lit(1_000_000.0)
    thousands = F.replace(t, F.lit("k"), F.lit("")).try_cast("double") * F.lit(1_000.0)
    value = (
        F.when(t.contains("m"), millions)
        .when(t.contains("k"), thousands)
        .otherwise(t.try_cast("double"))
    )
    return F.coalesce(value, F.lit(0.0))


def half_even(col: Column | str, places: int) -> Column:
    """Round half to even, as the published shares are rounded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, places)


def share_pct(part: Column, total: Column) -> Column:
    """100 * part / total rounded half-even to 2 places; 0 when total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.bround(F.lit(100.0) * part.cast("double") / total.cast("double"), 2))
