"""End-to-end streaming jobs: from arriving files to ranked partitions.

Each function starts one streaming query and returns it; callers run it
until caught up (``availableNow``) or keep it running on a processing-time
trigger.  Calling again with the same checkpoint resumes the job: files
already read are skipped, open windows keep their state, and batches that
were already committed are not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.json_lines import step_from_file_name
from platewise.operators.ranking import DEFAULT_MAX_NEGATIVE_PCT
from platewise.operators.slicing import assign_slices
from platewise.sources.review_files import (
    classify_lines,
    invalid_lines,
    valid_reviews_from_lines,
)
from platewise.streaming.jobs import (
    RankClosedWindows,
    RankEachMicroBatch,
    StoreReviews,
    dated_window_stats,
    start_stream,
    windowed_row_counts,
    windowed_stats,
)
from platewise.streaming.sources import step_events


def rank_steps(
    reviews: DataFrame,
    clock: DataFrame | None,
    path: str,
    checkpoint: str,
    preview_path: str | None = None,
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
    delay_steps: int = 0,
    trigger: dict | None = None,
    text_path: str | None = None,
) -> StreamingQuery:
    """Rank cuisines within each arrival step (the stream rule: a negative
    share at the threshold is kept); one partition ``step=<n>`` per step."""
    stats = windowed_stats(step_events(reviews, clock, delay_steps), 1, 1, "step")
    handler = RankClosedWindows(
        path, "step", max_negative_pct, True, preview_path=preview_path, text_path=text_path
    )
    return start_stream(stats, checkpoint, foreach_batch=handler, trigger=trigger)


def rank_windows(
    reviews: DataFrame,
    clock: DataFrame | None,
    path: str,
    checkpoint: str,
    length: int = 4,
    slide: int = 4,
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
    delay_steps: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rank cuisines within each window of ``length`` steps advancing by
    ``slide``; one partition ``end_step=<n>`` per window.  The mean count is
    the window's own reviews over the window's own cuisine groups."""
    stats = windowed_stats(
        step_events(reviews, clock, delay_steps), length, slide, "end_step"
    )
    handler = RankClosedWindows(path, "end_step", max_negative_pct, True)
    return start_stream(stats, checkpoint, foreach_batch=handler, trigger=trigger)


def rank_dated_windows(
    reviews: DataFrame,
    slice_bounds: DataFrame,
    clock: DataFrame | None,
    path: str,
    checkpoint: str,
    length: int = 4,
    slide: int = 4,
    delay_steps: int = 1,
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
    trigger: dict | None = None,
    disorder_steps: int = 0,
) -> StreamingQuery:
    """Rank cuisines within each window of ``length`` slices of review dates,
    advancing by ``slide``; one partition ``end_step=<n>`` per window.

    A window waits ``delay_steps`` steps for late reviews.  The query observes
    ``too_late``, how many reviews came after the first window of their date
    had closed.  Reviews dated outside ``slice_bounds`` are left out.
    ``disorder_steps`` is how far behind the newest step a file may still bring
    rows of another; it only delays the output.
    """
    first_end = F.floor(F.col("slice") / slide) * slide + (slide - 1)
    dated = assign_slices(reviews, slice_bounds).observe(
        "late_reviews", F.count_if(F.col("step") > first_end + delay_steps).alias("too_late")
    )
    stats = dated_window_stats(
        step_events(dated, clock, disorder_steps, keep=("slice",)), slice_bounds.count() - 1, length, slide, delay_steps
    )
    handler = RankClosedWindows(path, "end_step", max_negative_pct, True)
    return start_stream(stats, checkpoint, foreach_batch=handler, trigger=trigger)


def rank_micro_batches(
    reviews: DataFrame,
    path: str,
    checkpoint: str,
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rank cuisines within each processing-time micro-batch: a row belongs
    to the tick in which it arrived; one partition ``batch_id=<n>`` per tick."""
    handler = RankEachMicroBatch(path, max_negative_pct, True)
    return start_stream(reviews, checkpoint, foreach_batch=handler, trigger=trigger)


def window_stats_to_table(
    reviews: DataFrame,
    clock: DataFrame | None,
    path: str,
    checkpoint: str,
    length: int = 1,
    slide: int = 1,
    scope: str = "end_step",
    delay_steps: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Cuisine stats of each closed window appended once to a Parquet table
    partitioned by ``scope`` (exactly once, through the sink's log)."""
    stats = windowed_stats(step_events(reviews, clock, delay_steps), length, slide, scope)
    return start_stream(
        stats, checkpoint, path=path, partition_by=(scope,), trigger=trigger
    )


def window_row_counts_to_table(
    reviews: DataFrame,
    clock: DataFrame | None,
    path: str,
    checkpoint: str,
    length: int = 4,
    slide: int = 4,
    delay_steps: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    counts = windowed_row_counts(step_events(reviews, clock, delay_steps), length, slide)
    return start_stream(counts, checkpoint, path=path, trigger=trigger)


def reviews_from_lines(lines: DataFrame) -> DataFrame:
    """Valid reviews of a stream of review-file lines, with file_name,
    line_no and ``step`` taken from the file name."""
    reviews = valid_reviews_from_lines(classify_lines(lines))
    return reviews.withColumn("step", step_from_file_name("file_name"))


def ingest_reviews(
    lines: DataFrame,
    path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a typed table of reviews up to date with a stream of review-file
    lines, and set the invalid ones aside; each file is read once."""
    handler = StoreReviews(path, quarantine_path)
    return start_stream(lines, checkpoint, foreach_batch=handler, trigger=trigger)


def quarantine_lines(
    lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the invalid lines of a line stream, with file name, line number
    and reason, to a quarantine table."""
    return start_stream(
        invalid_lines(classify_lines(lines)), checkpoint, path=path, trigger=trigger
    )
