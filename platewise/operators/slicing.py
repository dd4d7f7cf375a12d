"""Time slices: the range filter and the half-open interval lookup.

Slice boundaries come from a table (one row per bound, ascending).  They are
folded into one sorted array by a scalar subquery, which Spark evaluates
once and ships to every task as a constant, so the lookup needs neither a
join nor a pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BOUNDS = "_bounds"


def bounds_array(slice_bounds: DataFrame, column: str = "epoch_seconds") -> Column:
    """The boundaries as one ascending array, as a scalar-subquery column."""
    return slice_bounds.select(F.array_sort(F.collect_list(column))).scalar()


def slice_index(date: Column, bounds: Column) -> Column:
    """0-based index i with ``bound i <= date < bound i+1``; a date on a
    bound belongs to the slice it starts.  Meaningful inside the range."""
    return (F.size(F.filter(bounds, lambda b: b <= date)) - F.lit(1)).cast("bigint")


def filter_date_range(
    reviews: DataFrame, slice_bounds: DataFrame, date: str = "date"
) -> DataFrame:
    """Rows dated on or after the first bound and before the last.

    The two ends are read first and become literals, so that the scan can skip
    files and row groups outside the range.
    """
    ends = slice_bounds.agg(F.min("epoch_seconds"), F.max("epoch_seconds")).first()
    return reviews.where((F.col(date) >= F.lit(ends[0])) & (F.col(date) < F.lit(ends[1])))


def assign_slices(
    reviews: DataFrame, slice_bounds: DataFrame, date: str = "date", name: str = "slice"
) -> DataFrame:
    """Rows inside the range, each with the index of its slice."""
    inside = filter_date_range(reviews, slice_bounds, date)
    return with_slice_bounds(inside, slice_bounds).withColumn(name, slice_index(F.col(date), F.col(BOUNDS))).drop(BOUNDS)


def with_slice_bounds(reviews: DataFrame, slice_bounds: DataFrame) -> DataFrame:
    """Adds the bounds array as column ``_bounds`` so that per-row lookups
    (which Spark cannot run on a subquery directly) read it as a value."""
    return reviews.withColumn(BOUNDS, bounds_array(slice_bounds))
