"""Filtering and ordering cuisine statistics into a ranking.

One function serves the whole-table, per-step and per-window rankings; only
the scope and the threshold rule differ.  The batch job drops a cuisine whose
negative share equals the threshold; the stream jobs keep it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.measures import avg_points, negative_pct
from platewise.operators.stats import attach_totals, cuisine_stats
from platewise.schemas import STATS_COLUMNS

DEFAULT_MAX_NEGATIVE_PCT = 10.0


def rank_order() -> list:
    """Best average first; ties by cuisine, ascending, a null cuisine first."""
    return [F.col("avg_points").desc(), F.col("cuisine").asc_nulls_first()]


def with_avg_points(stats: DataFrame) -> DataFrame:
    return stats.withColumn("avg_points", avg_points())


def with_negative_pct(stats: DataFrame) -> DataFrame:
    return stats.withColumn("negative_pct", negative_pct())


def derive_metrics(stats: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Adds avg_points and mean_reviews (the scope's valid reviews over its
    cuisine groups, taken before any filter)."""
    return (
        attach_totals(stats, scope)
        .withColumns(
            {
                "avg_points": avg_points(),
                "mean_reviews": F.col("total_reviews") / F.col("cuisine_count"),
            }
        )
        .drop("cuisine_count", "total_reviews")
    )


def enough_reviews() -> "F.Column":
    """At least the mean count of the scope; a count equal to the mean passes."""
    return F.col("review_count") >= F.col("mean_reviews")


def few_negatives(max_negative_pct: float, inclusive: bool) -> "F.Column":
    """Negative share under the threshold (batch rule) or at most the
    threshold (stream rule)."""
    pct = negative_pct()
    return pct <= F.lit(max_negative_pct) if inclusive else pct < F.lit(max_negative_pct)


def keep_ranked(
    metrics: DataFrame, max_negative_pct: float, inclusive: bool
) -> DataFrame:
    """Rows of :func:`derive_metrics` that pass both filters."""
    return metrics.where(enough_reviews() & few_negatives(max_negative_pct, inclusive))


def add_rank(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """1-based position within the scope by :func:`rank_order`.

    The input has one row per scope and cuisine, so each window partition is
    one scope's cuisines.
    """
    w = Window.partitionBy(*scope).orderBy(*rank_order())
    return df.withColumn("rank", F.row_number().over(w).cast("bigint"))


def rank_stats(
    stats: DataFrame,
    scope: Sequence[str] = (),
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
    inclusive: bool = False,
) -> DataFrame:
    """Ranking of precomputed cuisine stats, columns ``scope``, cuisine,
    review_count, negative_count, net_points, avg_points, rank."""
    kept = keep_ranked(derive_metrics(stats, scope), max_negative_pct, inclusive)
    ranked = add_rank(kept, scope)
    return ranked.select(*scope, "cuisine", *STATS_COLUMNS, "avg_points", "rank")


def rank_cuisines(
    reviews: DataFrame,
    scope: Sequence[str] = (),
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
    inclusive: bool = False,
) -> DataFrame:
    """Cuisines with at least the mean number of reviews and a small share of
    negative ones, best net points per review first."""
    return rank_stats(
        cuisine_stats(reviews, scope), scope, max_negative_pct, inclusive
    )


def judge_cuisines(
    stats: DataFrame,
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
    inclusive: bool = False,
) -> DataFrame:
    """All cuisine groups with ``kept`` (whether the ranking takes them) and
    their rank, which is null for the others."""
    judged = derive_metrics(stats).withColumn(
        "kept", enough_reviews() & few_negatives(max_negative_pct, inclusive)
    )
    return add_rank(judged, ["kept"]).select(
        "cuisine",
        *STATS_COLUMNS,
        "avg_points",
        "kept",
        F.when(F.col("kept"), F.col("rank")).alias("rank"),
    )


def rank_changes(ranking: DataFrame, scope: str, distance: int, last: int) -> DataFrame:
    """Each cuisine's rank beside the one it had ``distance`` earlier.

    One row for each ``scope`` value up to ``last`` and each cuisine ranked there
    or in the earlier one; a missing rank is null.  A positive ``rank_change``
    is a rise.  Every rank is sent to its own scope and to the later one, so the
    ranking is read once and a null cuisine is followed like any other.
    """
    none = F.lit(None).cast("bigint")
    now = F.struct(
        F.col(scope).alias("at"), F.col("rank").alias("rank"), none.alias("previous_rank")
    )
    later = F.struct(
        (F.col(scope) + F.lit(distance)).alias("at"),
        none.alias("rank"),
        F.col("rank").alias("previous_rank"),
    )
    return (
        ranking.select("cuisine", F.inline(F.array(now, later)))
        .where(F.col("at") <= F.lit(last))
        .groupBy(F.col("at").alias(scope), "cuisine")
        .agg(F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank"))
        .withColumn("rank_change", F.col("previous_rank") - F.col("rank"))
    )


def sort_stats(stats: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """All cuisine groups, unfiltered, with avg_points and their rank."""
    return add_rank(with_avg_points(stats), scope).select(
        *scope, "cuisine", *STATS_COLUMNS, "avg_points", "rank"
    )
