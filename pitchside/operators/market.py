"""Bookmaker odds to implied outcome probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ODDS = {"H": 2.0, "D": 3.0, "A": 3.0}


def filled_odds(home: str = "B365H", draw: str = "B365D", away: str = "B365A") -> dict[str, Column]:
    """Odds with each missing value defaulted on its own (2.0 / 3.0 / 3.0)."""
    return {"H": F.coalesce(F.col(home).cast("double"), F.lit(DEFAULT_ODDS["H"])),
            "D": F.coalesce(F.col(draw).cast("double"), F.lit(DEFAULT_ODDS["D"])),
            "A": F.coalesce(F.col(away).cast("double"), F.lit(DEFAULT_ODDS["A"]))}


def implied_probabilities(home: str = "B365H", draw: str = "B365D",
                          away: str = "B365A") -> dict[str, Column]:
    """Normalised implied probabilities; an odd of 0 makes all three null."""
    odds = filled_odds(home, draw, away)
    inv = {k: F.try_divide(F.lit(1.0), v) for k, v in odds.items()}
    total = inv["H"] + inv["D"] + inv["A"]
    return {k: inv[k] / total for k in ("H", "D", "A")}
