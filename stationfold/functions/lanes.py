"""Per-reading lane expressions over the eight lane columns of a five-minute reading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = range(1, 9)
COUNT_COLUMNS = [f"n{i}" for i in LANES]
OCCUPANCY_COLUMNS = [f"o{i}" for i in LANES]
SPEED_COLUMNS = [f"s{i}" for i in LANES]
LANE_COLUMNS = COUNT_COLUMNS + OCCUPANCY_COLUMNS + SPEED_COLUMNS


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def total_volume(prefix: str = "n") -> Column:
    """Sum of the eight lane counts, NULL counted as 0 (a -1 counts as -1)."""
    return _sum([F.coalesce(F.col(f"{prefix}{i}"), F.lit(0)) for i in LANES]).cast("int")


def lanes_reporting(prefix: str = "n") -> Column:
    """Number of non-NULL lane counts, zeros and negatives included."""
    return _sum([F.col(f"{prefix}{i}").isNotNull().cast("int") for i in LANES])


def mean_occupancy(lanes: Column, prefix: str = "o") -> Column:
    """Summed lane occupancy (NULL as 0) over the configured lanes; NULL when lanes is NULL or 0."""
    total = _sum([F.coalesce(F.col(f"{prefix}{i}"), F.lit(0)) for i in LANES]).cast("double")
    return F.try_divide(total, F.when(lanes != 0, lanes).cast("double"))


def observed_fraction(lane_counts: Column, lanes: Column) -> Column:
    """Reporting lanes over configured lanes; can exceed 1, NULL when lanes is NULL or 0."""
    return F.try_divide(lane_counts.cast("double"), F.when(lanes != 0, lanes).cast("double"))
