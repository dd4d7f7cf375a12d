"""Per-cuisine review statistics and the totals of each ranking scope.

A *scope* is the list of columns that identifies one ranking: empty for the
whole table, ``["step"]`` per arrival step, ``["end_step"]`` per window.

The aggregation is one ``groupBy().agg()``: Spark runs a partial aggregate
in every scan task and shuffles only one row per (task, scope, cuisine), so
a cuisine holding a large share of the rows costs no more shuffle than any
other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.measures import is_negative, signed_points


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that can be counted: those with points.  Repeats are kept."""
    return reviews.where(F.col("points").isNotNull())


def project_measures(reviews: DataFrame) -> DataFrame:
    """The group key and the two measures of every review, unchanged."""
    return reviews.select("cuisine", "evaluation", "points")


def with_signed_points(reviews: DataFrame) -> DataFrame:
    """Adds ``signed``: minus the points of a negative review, else the points."""
    return reviews.select(
        "cuisine", "evaluation", "points", signed_points().alias("signed")
    )


def stat_aggregates() -> list:
    """review_count, negative_count and net_points of the valid rows of a group.

    Rows without points add nothing, so the aggregates can run over a stream
    that also carries clock ticks or invalid rows.
    """
    valid = F.col("points").isNotNull()
    return [
        F.count_if(valid).alias("review_count"),
        F.count_if(valid & is_negative()).alias("negative_count"),
        F.coalesce(F.sum(signed_points()), F.lit(0).cast("bigint")).alias("net_points"),
    ]


def cuisine_stats(reviews: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per scope and cuisine with review_count, negative_count and
    net_points.  A null cuisine is a group of its own."""
    return (
        valid_reviews(reviews)
        .groupBy(*scope, "cuisine")
        .agg(*stat_aggregates())
    )


def scope_totals(stats: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per scope: number of cuisine groups and total valid reviews."""
    return stats.groupBy(*scope).agg(
        F.count("*").alias("cuisine_count"),
        F.sum("review_count").alias("total_reviews"),
    )


def attach_totals(stats: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Gives every cuisine row its scope's cuisine_count and total_reviews.

    A window over the scope keeps this in the same plan as ``stats`` (one
    scan of the input).  Each window partition holds one row per cuisine of
    one scope, so its size is bounded by the cuisine vocabulary, not by the
    number of reviews.
    """
    w = Window.partitionBy(*scope)
    return stats.withColumns(
        {
            "cuisine_count": F.count("*").over(w),
            "total_reviews": F.sum("review_count").over(w),
        }
    )


def mean_reviews(stats: DataFrame) -> DataFrame:
    """One row: mean reviews per cuisine group over all groups (null when
    there are none)."""
    return stats.agg(
        (F.sum("review_count") / F.count("*")).cast("double").alias("mean_reviews")
    )
