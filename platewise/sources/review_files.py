"""JSON Lines review files: reading a folder, validating and quarantining.

Only files whose name ends in ``.json`` are review files; temporary files,
checksums and markers in the same folder are ignored.  Blank lines are
skipped.  Every other line is either a valid review or is set aside with its
file name, line number and the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.json_lines import (
    invalid_reason,
    is_blank,
    parsed_review,
)
from platewise.schemas import REVIEW_COLUMNS

JSON_SUFFIX = ".json"


def read_review_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every ``*.json`` file under ``folder`` as (file_name,
    line_no, modified_at, value).

    Large files are split across tasks.  Each line's number is its index in
    its block plus the lines of the file's earlier blocks, which come from a
    small table of per-block counts, so no file is ever read by one task.
    """
    raw = (
        spark.read.option("pathGlobFilter", f"*{JSON_SUFFIX}")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    blocks = raw.groupBy("_path", "_block").agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0).cast("bigint"))
    )
    return raw.join(blocks, on=["_path", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).alias("line_no"),
        "modified_at",
        "value",
    )


def json_file_lines(lines: DataFrame) -> DataFrame:
    """Lines of files whose name ends in ``.json``."""
    return lines.where(F.col("file_name").endswith(JSON_SUFFIX))


def with_parsed_review(lines: DataFrame) -> DataFrame:
    """Adds the struct ``review``.  The outer explode of a one-element array keeps
    the optimizer from parsing a line again for each use of its fields."""
    return lines.select("*", F.explode_outer(F.array(parsed_review("value"))).alias("review"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``ok`` (it is one JSON object) and the seven review
    fields; a field is null when absent or when its JSON value does not fit
    its type, and all are null when the line is not an object."""
    parsed = with_parsed_review(lines)
    ok = F.col("review").isNotNull()
    fields = [F.when(ok, F.col("review").getField(c)).alias(c) for c in REVIEW_COLUMNS]
    return parsed.select("file_name", "line_no", ok.alias("ok"), *fields)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines of ``.json`` files with the parsed ``review`` struct
    and ``reason`` (null when the line is a valid review)."""
    return (
        json_file_lines(lines)
        .where(~is_blank("value"))
        .transform(with_parsed_review)
        .withColumn("reason", invalid_reason("value", "review"))
    )


def _place(lines: DataFrame) -> list[str]:
    """Where a line stands; lines streamed from a folder have no number."""
    return [c for c in ("file_name", "line_no") if c in lines.columns]


def valid_reviews_from_lines(classified: DataFrame, *extra: str) -> DataFrame:
    """Valid lines as typed reviews, with file_name and, if known, line_no."""
    return classified.where(F.col("reason").isNull()).select(
        *[F.col("review").getField(c).alias(c) for c in REVIEW_COLUMNS],
        *_place(classified),
        *extra,
    )


def invalid_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines: file_name, line_no if known, value unchanged, reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        *_place(classified), "value", "reason"
    )
