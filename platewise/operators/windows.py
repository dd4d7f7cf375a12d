"""Windows of steps over stored (non-streaming) data.

A window of length W advancing by S is named by its last step ``end_step``:
it covers steps ``end_step - W + 1`` to ``end_step`` and exists for every
``end_step`` with ``(end_step + 1) % S == 0``.  W must be a multiple of S, so
each step falls in exactly W / S windows.  This is the same alignment as
Spark's ``window()`` over :func:`platewise.functions.measures.step_time`,
which the streaming jobs use.

Rows are aggregated per step first and only the per-step aggregates are
copied into their windows, so the fan-out of overlapping windows touches one
row per (step, cuisine), not one per review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.stats import cuisine_stats
from platewise.schemas import STATS_COLUMNS


def check_window(length: int, slide: int) -> None:
    if slide < 1 or length < slide or length % slide:
        raise ValueError(
            f"window length {length} must be a positive multiple of slide {slide}"
        )


def window_ends(step: str, length: int, slide: int) -> "F.Column":
    """Array of the end steps of all windows containing ``step``."""
    s = F.col(step)
    first = F.floor(s / F.lit(slide)).cast("bigint") * F.lit(slide) + F.lit(slide - 1)
    return F.sequence(first, s + F.lit(length - 1), F.lit(slide).cast("bigint"))


def explode_windows(
    df: DataFrame, length: int, slide: int, last_step: int | None = None
) -> DataFrame:
    """One copy of each row per window it belongs to, with ``end_step``.

    Windows ending after ``last_step`` (when given) are not yet complete and
    are left out.
    """
    check_window(length, slide)
    out = df.withColumn("end_step", F.explode(window_ends("step", length, slide)))
    if last_step is not None:
        out = out.where(F.col("end_step") <= F.lit(last_step))
    return out


def window_stats(
    reviews: DataFrame, length: int, slide: int, last_step: int | None = None
) -> DataFrame:
    """Cuisine stats per window: (end_step, cuisine, review_count,
    negative_count, net_points)."""
    per_step = cuisine_stats(reviews, ["step"])
    return (
        explode_windows(per_step, length, slide, last_step)
        .groupBy("end_step", "cuisine")
        .agg(*[F.sum(c).alias(c) for c in STATS_COLUMNS])
    )


def window_row_counts(
    reviews: DataFrame, length: int, slide: int, last_step: int | None = None
) -> DataFrame:
    """Rows per window, every row counted (null points and repeats too)."""
    per_step = reviews.groupBy("step").agg(F.count("*").alias("rows"))
    return (
        explode_windows(per_step, length, slide, last_step)
        .groupBy("end_step")
        .agg(F.sum("rows").alias("rows"))
    )


def trailing_sum(
    per_window: DataFrame, column: str, length: int, name: str
) -> DataFrame:
    """Sum of ``column`` over windows ending in the last ``length`` steps.

    The input has one row per window, so the un-partitioned frame holds only
    as many rows as there are windows.
    """
    w = Window.orderBy("end_step").rangeBetween(-(length - 1), 0)
    return per_window.withColumn(name, F.sum(column).over(w))
