"""Row positions in a total order, computed without a single-task window.

``row_number()`` over a window with no (or a coarse) partition moves every
row of a partition into one task.  Here the rows are range-partitioned and
sorted by Spark's distributed sort instead; each sorted partition is counted,
the small table of counts turns into offsets, and every row's position is
its partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import ensure_checkpoint_dir

_PART = "_pw_part"
_ROW = "_pw_row"


def with_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its ``group``
    when sorted by ``order`` (ascending columns sort nulls first).

    Rows that tie on every ``order`` column take adjacent positions in an
    unspecified order.  The result keeps the sorted partitioning: each
    partition holds a contiguous run of positions, in order.  The sorted,
    tagged rows are checkpointed to the shared checkpoint folder, so counting
    and numbering read the same bytes even if an executor is lost in between.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        df.orderBy(*[F.col(g) for g in group], *order_cols)
        .withColumns(
            {_PART: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
        )
        .checkpoint(eager=True)
    )
    keys = [_PART, *group]
    counts = tagged.groupBy(*keys).agg(
        F.count("*").alias("_pw_n"), F.min(_ROW).alias("_pw_first")
    )
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "_pw_offset", F.coalesce(F.sum("_pw_n").over(before), F.lit(0).cast("bigint"))
    )
    # One row per (partition, group) present in it: bounded by the number of
    # partitions plus groups, so broadcasting it is safe, and the broadcast
    # join keeps every sorted partition in place and in order.
    names = [f"_pw_{i}" for i in range(len(keys))]
    offsets = offsets.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], "_pw_first", "_pw_offset")
    same = [tagged[k].eqNullSafe(offsets[n]) for k, n in zip(keys, names)]
    return (
        tagged.join(F.broadcast(offsets), on=same, how="inner")
        .withColumn(
            name, F.col("_pw_offset") + F.col(_ROW) - F.col("_pw_first") + F.lit(1)
        )
        .drop(_PART, _ROW, *names, "_pw_first", "_pw_offset")
    )
