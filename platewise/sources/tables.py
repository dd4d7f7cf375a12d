"""Readers for the datasets the jobs consume, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """A table in ``fmt`` read with ``schema``; JSON is read line by line and
    a malformed document fails the read instead of becoming nulls."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.format(fmt).load(path)


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.REVIEWS, fmt)


def read_slice_bounds(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SLICE_BOUNDS)


def read_review_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of review-file lines (file_name, line_no, modified_at, value)."""
    return read_table(spark, path, schemas.REVIEW_LINES)


def read_batch_outputs(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of result files (batch_dir, file_name, content, modified_at)."""
    return read_table(spark, path, schemas.BATCH_OUTPUTS)


def read_restaurants(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Restaurant documents as stored: restaurant_id, name, borough, cuisine
    and the grade list in stored order (null and empty lists kept)."""
    return read_table(spark, path, schemas.RESTAURANTS, fmt).select(
        "restaurant_id", "name", "borough", "cuisine", "grades"
    )


def read_result_tree(spark: SparkSession, root: str) -> DataFrame:
    """Result folders ``<root>/<batch_dir>/<file>`` as one row per file, in
    the shape of a stored result-file table.

    Result files hold one short ranking each, so a whole file is one row.
    Spark's file listing skips names starting with ``_`` or ``.`` (such as
    ``_SUCCESS``), which hold no result lines.
    """
    raw = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("value").alias("content"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )
    return raw.select(
        F.element_at(F.split("_path", "/"), -2).alias("batch_dir"),
        "file_name",
        "content",
        "modified_at",
    )
