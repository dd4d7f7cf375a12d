"""Streaming inputs: arriving files, and the slice clock that closes steps.

Reviews carry ``step``, the index of the slice (or tick) in which they
arrived.  The event time of a row is its step, one second per step, so
windows, watermarks and state eviction all count in steps.

A window can only be emitted once the stream's time has passed its end.  In
a live feed the next slice's rows move time forward; the last slice of a
bounded feed needs a clock.  The clock here is the table of slice bounds:
bound ``i + 1`` is the tick that closes slice ``i``.  Ticks carry no review,
so they move time forward without being counted.

The clock must not run ahead of the data: a tick may land only once every
file of the slice it closes has landed (as a producer's closing marker
would).  Rows of a slice that arrive after its tick are late and dropped.
Within that rule, how files are paced into micro-batches does not change
any result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas
from platewise.functions.measures import step_time
from platewise.sources.review_files import JSON_SUFFIX

EVENT_TIME = "event_time"


def file_or_folder(path: str) -> str:
    """A pattern that matches ``path`` alone.  A stream reads a folder by its path,
    but a single file only through a pattern."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_files(
    spark: SparkSession,
    folder: str,
    schema,
    glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files arriving in ``folder`` (matching ``glob``) as a stream, each
    file read once, oldest modification time first.  Which files were read
    is kept in the query's checkpoint, so a restart skips them."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_reviews(spark: SparkSession, folder: str, glob: str | None = None, **kw) -> DataFrame:
    return stream_files(spark, folder, schemas.REVIEWS, glob, **kw)


def stream_review_lines(spark: SparkSession, folder: str, glob: str | None = None, **kw) -> DataFrame:
    """Stored review-file lines (file_name, line_no, modified_at, value)."""
    return stream_files(spark, folder, schemas.REVIEW_LINES, glob, **kw)


def stream_review_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lines of ``*.json`` files arriving in ``folder``: file_name,
    modified_at, value.

    Files whose names begin with a dot or an underscore are ignored.  Lines have
    no numbers: a large file is split across tasks, and counting the lines
    before a split takes a second pass, which a stream cannot make;
    ``read_review_folder`` numbers the lines of stored files.
    """
    reader = spark.readStream.option("pathGlobFilter", f"*{JSON_SUFFIX}").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        "value",
    )


def stream_slice_clock(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Slice bounds as a stream of clock ticks (``step`` = bound number)."""
    bounds = stream_files(spark, folder, schemas.SLICE_BOUNDS, glob)
    return bounds.select(F.col("bound_no").alias("step"))


def step_events(
    reviews: DataFrame, clock: DataFrame | None = None, delay_steps: int = 0, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Reviews and clock ticks as one event stream with a watermark.

    Columns: step, cuisine, evaluation, points, those named by ``keep``, is_tick,
    event_time.  Ticks have a step alone.  Rows
    of a step older than the watermark (``delay_steps`` behind the newest
    step seen) are late and dropped, which cannot happen while every step
    arrives in order.
    """
    rows = reviews.select(
        "step", "cuisine", "evaluation", "points", *keep, F.lit(False).alias("is_tick")
    )
    if clock is not None:
        ticks = clock.select("step", F.lit(True).alias("is_tick"))
        rows = rows.unionByName(ticks, allowMissingColumns=True)
    return rows.withColumn(EVENT_TIME, step_time("step")).withWatermark(
        EVENT_TIME, f"{int(delay_steps)} seconds"
    )
