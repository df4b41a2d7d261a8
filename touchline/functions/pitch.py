"""Pitch geometry on the feed's 0-100 scale, seen from the acting team."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PITCH_LENGTH = 100.0
GRID_X = 6  # zones along the pitch
GRID_Y = 5  # zones across the pitch


def clamp(c: str | Column, low: float = 0.0, high: float = PITCH_LENGTH) -> Column:
    """Clamp to [low, high]; a NULL coordinate becomes ``low``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.least(F.greatest(F.coalesce(col, F.lit(low)), F.lit(low)), F.lit(high))


def pitch_bin(clamped: Column, bins: int) -> Column:
    """1-based bin of a clamped coordinate, in double arithmetic.

    ``min(floor(c / (100 / bins)) + 1, bins)``; with six bins x = 50 is bin 4.
    """
    width = F.lit(PITCH_LENGTH / bins)
    return F.least(F.floor(clamped / width) + 1, F.lit(bins)).cast("int")


def zone_label(bin_x: Column, bin_y: Column) -> Column:
    """``Z<bin_x>_<bin_y>``; NULL if either bin is NULL."""
    return F.concat(F.lit("Z"), bin_x.cast("string"), F.lit("_"), bin_y.cast("string"))


def third_of(clamped_x: Column) -> Column:
    """defense below 100/3, midfield below 200/3, else attack."""
    return (F.when(clamped_x < F.lit(PITCH_LENGTH / 3), F.lit("defense"))
             .when(clamped_x < F.lit(2 * PITCH_LENGTH / 3), F.lit("midfield"))
             .otherwise(F.lit("attack")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Fractional ratio, NULL where the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
