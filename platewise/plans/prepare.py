"""Preparation: restaurant documents to quarter-sliced JSON Lines review files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.json_lines import encode_review
from platewise.functions.measures import slice_file_label
from platewise.operators.grades import graded_reviews
from platewise.operators.positions import with_positions
from platewise.operators.slicing import assign_slices
from platewise.schemas import REVIEW_COLUMNS
from platewise.sinks.writers import write_lines

# Full tie-break for date order: the date, then every other review field.
REVIEW_ORDER = ["date", "restaurant_id", "name", "borough", "cuisine", "evaluation", "points"]


def slice_reviews(
    reviews: DataFrame,
    slice_bounds: DataFrame,
    prefix: str = "my_file",
    ext: str = "json",
) -> DataFrame:
    """Reviews inside the slice range with ``step`` (the slice of their date)
    and ``file_label`` (the slice's file name)."""
    slices = F.lit(slice_bounds.count() - 1)
    return assign_slices(reviews, slice_bounds, name="step").withColumn(
        "file_label", slice_file_label("step", slices, prefix, ext)
    )


def prepared_reviews(
    restaurants: DataFrame,
    slice_bounds: DataFrame,
    prefix: str = "my_file",
    ext: str = "json",
) -> DataFrame:
    """Kept A and B grades as labeled, sliced reviews with ``pos``, their
    1-based place in date order over all slices."""
    sliced = slice_reviews(graded_reviews(restaurants), slice_bounds, prefix, ext)
    return with_positions(sliced, REVIEW_ORDER).select(
        *REVIEW_COLUMNS, "step", "file_label", "pos"
    )


def write_slices(rows: DataFrame, path: str, order: str = "pos") -> None:
    """One JSON Lines folder per step under ``path``, lines in ``order``.

    ``rows`` come from :func:`with_positions`, whose partitions are
    contiguous runs of positions, so each task writes its part of a step in
    order and the part files of a step, read in name order, give the lines
    in order without another shuffle.  Null fields are written as null; a
    step without rows writes nothing.
    """
    out = rows.sortWithinPartitions("step", order).select(
        "step", encode_review().alias("line")
    )
    write_lines(out, path, "line", ["step"])


def prepare_reviews(
    restaurants: DataFrame,
    slice_bounds: DataFrame,
    path: str,
    prefix: str = "my_file",
    ext: str = "json",
) -> DataFrame:
    """Write the prepared reviews as one JSON Lines output per slice and
    return the rows written."""
    rows = prepared_reviews(restaurants, slice_bounds, prefix, ext)
    write_slices(rows, path)
    return rows


def positioned_slices(reviews: DataFrame, slice_bounds: DataFrame) -> DataFrame:
    """Reviews re-sliced by their date, with ``pos``, their place within the step."""
    sliced = slice_reviews(reviews.select(*REVIEW_COLUMNS), slice_bounds).drop("file_label")
    return with_positions(sliced, REVIEW_ORDER, group=["step"])


def write_time_slices(reviews: DataFrame, slice_bounds: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write one JSON Lines output per slice of date, rows in date order, and
    return (step, pos, line)."""
    rows, line = positioned_slices(reviews, slice_bounds), encode_review().alias("line")
    out = rows.sortWithinPartitions("step", "pos").select("step", line)
    write_lines(out, path, "line", ["step"], compression=compression)
    return rows.select("step", "pos", line)
