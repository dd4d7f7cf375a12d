"""Writers for results: replace, per-partition replace, and text lines.

Every writer goes through Spark's commit protocol: output becomes visible
only when the job commits, so a lost executor or a retried task never leaves
half a result behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace everything at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)


def replace_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet"
) -> None:
    """Replace only the partitions present in ``df``; others stay.

    Re-running a batch rewrites its own partitions, so a retry replaces its
    earlier output instead of adding a second copy.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def write_lines(
    df: DataFrame,
    path: str,
    line_col: str,
    partition_cols: Sequence[str] = (),
    dynamic: bool = False,
    compression: str = "none",
) -> None:
    """Write one text line per row, one folder per partition value.

    Rows keep the order they have inside each task, so a sorted input gives
    files whose lines are in order, and files whose part numbers are in order.
    """
    writer = df.select(*partition_cols, line_col).write.mode("overwrite").option("compression", compression)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.text(path)
