"""Per-batch result files: their lines, the non-empty batches and their
numbering.

Input has one row per file (batch_dir, file_name, content).  Line numbers
within a batch come from each file's own line count and a running total over
the batch's files, so no window ever runs over individual lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_PREFIX = "part-"


def batch_number(batch_dir: str = "batch_dir") -> "F.Column":
    """The number in a batch folder's name, ``-<n>`` or ``step=<n>``."""
    return F.regexp_extract(F.col(batch_dir), r"^(?:-|step=)(\d+)$", 1).try_cast("bigint")


def part_files(outputs: DataFrame) -> DataFrame:
    """Only ``part-`` files: markers and earlier merged files are ignored."""
    return outputs.where(F.col("file_name").startswith(PART_PREFIX))


def result_lines(outputs: DataFrame) -> DataFrame:
    """One row per line of the part files: batch_dir, line_no (1-based within
    the batch, by file name then line order), line.

    Files are split at newlines; the empty piece after a final newline is
    not a line, so an empty file has none.  Repeated lines are kept.
    """
    pieces = F.split(F.col("content"), "\n", -1)
    files = part_files(outputs).select(
        "batch_dir",
        "file_name",
        pieces.alias("_pieces"),
    )
    files = files.withColumn(
        "_n",
        F.size("_pieces")
        - F.when(F.element_at("_pieces", -1) == F.lit(""), 1).otherwise(0),
    )
    before = Window.partitionBy("batch_dir").orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    files = files.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0).cast("bigint"))
    )
    return (
        files.select(
            "batch_dir", "_offset", "_n", F.posexplode("_pieces").alias("_pos", "line")
        )
        .where(F.col("_pos") < F.col("_n"))
        .select(
            "batch_dir",
            (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint").alias("line_no"),
            "line",
        )
    )


def non_empty_batches(outputs: DataFrame) -> DataFrame:
    """Batches with at least one line in their part files, with their line counts."""
    text = F.col("content")
    newlines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    unended = F.when((text != "") & ~text.endswith("\n"), 1).otherwise(0)
    counted = part_files(outputs).groupBy("batch_dir").agg(F.sum(newlines + unended).alias("lines"))
    return counted.where("lines > 0")


def number_batches(batches: DataFrame) -> DataFrame:
    """time_step 1, 2, 3... by the batch folder's number, without gaps.

    The input has one row per non-empty batch.
    """
    w = Window.orderBy(batch_number().asc_nulls_last(), F.col("batch_dir"))
    return batches.select(
        "batch_dir", F.row_number().over(w).cast("bigint").alias("time_step")
    )


def numbered_lines(outputs: DataFrame) -> DataFrame:
    """Every line of every non-empty batch with its batch's time_step."""
    steps = number_batches(non_empty_batches(outputs))
    return result_lines(outputs).join(steps, on="batch_dir", how="inner").select(
        "time_step", "batch_dir", "line_no", "line"
    )
