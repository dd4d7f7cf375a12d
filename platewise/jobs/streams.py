"""Streaming jobs run over a data folder until caught up.

The review table (or the table of review-file lines) is read as a file
stream and the slice-bound table as the clock that closes the last step.
The clock starts empty and ticks once, after the whole backlog has been read.
A table of many files can be read ``files_per_batch`` at a time, whatever mix of steps
they hold; that changes no result.
Each run writes to a fresh run folder (checkpoint and outputs) and returns
what its sink holds afterwards.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.measures import ranking_tuple_text
from platewise.jobs import review_files as files_sql
from platewise.jobs import reviews as reviews_sql
from platewise.schemas import SLICE_BOUNDS
from platewise.session import run_folder
from platewise.streaming import pipelines
from platewise.streaming.jobs import run_to_end, run_until_caught_up
from platewise.streaming.sources import file_or_folder, stream_review_lines, stream_reviews


log = logging.getLogger(__name__)


def _reviews(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    path = file_or_folder(f"{data_dir}/reviews.parquet")
    return stream_reviews(spark, path, max_files_per_trigger=files_per_batch)


def _run_to_end(
    spark: SparkSession, data_dir: str, folder: str, start: Callable[[DataFrame, int], StreamingQuery]
) -> None:
    bounds = spark.read.schema(SLICE_BOUNDS).parquet(f"{data_dir}/slice_bounds.parquet")
    run_to_end(start, bounds, f"{folder}/clock")


def _lines(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    path = file_or_folder(f"{data_dir}/review_lines.parquet")
    return stream_review_lines(spark, path, max_files_per_trigger=files_per_batch)


def _ranked_steps(
    spark: SparkSession, data_dir: str, label: str, files_per_batch: int | None = None, text: bool = False
) -> tuple[str, str]:
    folder = run_folder(spark, label)
    _run_to_end(
        spark,
        data_dir,
        folder,
        lambda clock, wait: pipelines.rank_steps(
            _reviews(spark, data_dir, files_per_batch),
            clock,
            f"{folder}/ranking",
            f"{folder}/checkpoint",
            preview_path=f"{folder}/preview",
            delay_steps=wait,
            text_path=f"{folder}/text" if text else None,
        ),
    )
    return f"{folder}/ranking", f"{folder}/preview"


STATS = "cuisine string, review_count bigint, negative_count bigint, net_points bigint"
RANKING = f"{STATS}, avg_points double, rank bigint"


def read_results(spark: SparkSession, path: str, scope: str, columns: str = RANKING) -> DataFrame:
    """What a stream wrote at ``path``, in partitions of the long column ``scope``;
    no rows if it wrote nothing."""
    schema = f"{scope} bigint, {columns}"
    spark.createDataFrame([], schema).write.mode("append").partitionBy(scope).parquet(path)
    found = spark.read.schema(schema).parquet(path)
    return found.select(scope, *[c for c in found.columns if c != scope])


def rank_cuisines_per_batch(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per arrival step, the cuisines kept by the stream rule, ranked.

    ``files_per_batch`` paces a review table of many files; it changes no result.
    """
    ranking, _ = _ranked_steps(spark, data_dir, "rank_cuisines_per_batch", files_per_batch)
    return read_results(spark, ranking, "step")


def write_batch_results(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The per-step ranking as written: one partition per batch."""
    ranking, _ = _ranked_steps(spark, data_dir, "write_batch_results", files_per_batch)
    return read_results(spark, ranking, "step")


def preview_top10(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The first 10 rows of each step's ranking, as shown while running."""
    _, preview = _ranked_steps(spark, data_dir, "preview_top10", files_per_batch)
    return read_results(spark, preview, "step")


def export_batch_ranking_text(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each step's ranking as tuple-text lines, one text folder per step, written
    as the step closes."""
    ranking, _ = _ranked_steps(spark, data_dir, "export_batch_ranking_text", files_per_batch, text=True)
    return read_results(spark, ranking, "step").select(
        "step", F.col("rank").alias("line_no"), ranking_tuple_text().alias("line")
    )


def _ranked_windows(
    spark: SparkSession, data_dir: str, label: str, length: int, slide: int, files_per_batch: int | None = None
) -> DataFrame:
    folder = run_folder(spark, label)
    _run_to_end(
        spark,
        data_dir,
        folder,
        lambda clock, wait: pipelines.rank_windows(
            _reviews(spark, data_dir, files_per_batch),
            clock,
            f"{folder}/ranking",
            f"{folder}/checkpoint",
            length,
            slide,
            delay_steps=wait,
        ),
    )
    return read_results(spark, f"{folder}/ranking", "end_step")


def rank_cuisines_per_window(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per yearly window (4 steps, every 4), the cuisines kept, ranked."""
    return _ranked_windows(spark, data_dir, "rank_cuisines_per_window", 4, 4, files_per_batch)


def rank_cuisines_per_sliding_window(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per window of 4 steps advancing by 2, the cuisines kept, ranked."""
    return _ranked_windows(spark, data_dir, "rank_cuisines_per_sliding_window", 4, 2, files_per_batch)


def rank_cuisines_per_window_late_rows(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, delay_steps: int = 1
) -> DataFrame:
    """Per year of review dates, the cuisines kept, ranked.  A year waits one more
    step for reviews that arrive late; how many came later still is logged.

    ``files_per_batch`` paces a review table of many files; it changes no result.
    """
    folder = run_folder(spark, "rank_cuisines_per_window_late_rows")
    bounds = spark.read.schema(SLICE_BOUNDS).parquet(f"{data_dir}/slice_bounds.parquet")
    observed = run_to_end(
        lambda clock, wait: pipelines.rank_dated_windows(
            _reviews(spark, data_dir, files_per_batch),
            bounds,
            clock,
            f"{folder}/ranking",
            f"{folder}/checkpoint",
            delay_steps=delay_steps,
            disorder_steps=wait,
        ),
        bounds,
        f"{folder}/clock",
        delay_steps,
    )
    log.info("%d reviews came too late for their window", observed["too_late"])
    return read_results(spark, f"{folder}/ranking", "end_step")


def _window_stats(
    spark: SparkSession, data_dir: str, label: str, length: int, slide: int, scope: str, files_per_batch: int | None = None
) -> DataFrame:
    folder = run_folder(spark, label)
    _run_to_end(
        spark,
        data_dir,
        folder,
        lambda clock, wait: pipelines.window_stats_to_table(
            _reviews(spark, data_dir, files_per_batch),
            clock,
            f"{folder}/stats",
            f"{folder}/checkpoint",
            length,
            slide,
            scope,
            delay_steps=wait,
        ),
    )
    return read_results(spark, f"{folder}/stats", scope, STATS)


def stream_batch_stats(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Cuisine stats of each arrival step, emitted once per step."""
    return _window_stats(spark, data_dir, "stream_batch_stats", 1, 1, "step", files_per_batch)


def stream_tumbling_stats(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Cuisine stats per non-overlapping window of 4 steps."""
    return _window_stats(spark, data_dir, "stream_tumbling_stats", 4, 4, "end_step", files_per_batch)


def stream_sliding_stats(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Cuisine stats per window of 4 steps advancing by 2."""
    return _window_stats(spark, data_dir, "stream_sliding_stats", 4, 2, "end_step", files_per_batch)


def stream_count_by_window(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows per window of 4 steps, every row counted."""
    folder = run_folder(spark, "stream_count_by_window")
    _run_to_end(
        spark,
        data_dir,
        folder,
        lambda clock, wait: pipelines.window_row_counts_to_table(
            _reviews(spark, data_dir, files_per_batch),
            clock,
            f"{folder}/counts",
            f"{folder}/checkpoint",
            delay_steps=wait,
        ),
    )
    return spark.read.schema("end_step bigint, rows bigint").parquet(f"{folder}/counts")


def rank_cuisines_per_clock_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking per processing-time micro-batch: rows count in the batch in
    which they arrived, whatever their step."""
    folder = run_folder(spark, "rank_cuisines_per_clock_tick")
    query = pipelines.rank_micro_batches(
        _reviews(spark, data_dir),
        f"{folder}/ranking",
        f"{folder}/checkpoint",
        trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_results(spark, f"{folder}/ranking", "batch_id")


REVIEW_STREAM_COLUMNS = [
    "restaurant_id",
    "name",
    "borough",
    "cuisine",
    "date",
    "evaluation",
    "points",
    "file_name",
    "line_no",
    "step",
]


def stream_reviews_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews of review files read as a stream, each line once."""
    folder = run_folder(spark, "stream_reviews")
    query = pipelines.start_stream(
        pipelines.reviews_from_lines(_lines(spark, data_dir)),
        f"{folder}/checkpoint",
        path=f"{folder}/reviews",
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{folder}/reviews").select(*REVIEW_STREAM_COLUMNS)


def _quarantine(spark: SparkSession, data_dir: str, folder: str) -> None:
    run_until_caught_up(
        pipelines.quarantine_lines(
            _lines(spark, data_dir), f"{folder}/quarantine", f"{folder}/quarantine_checkpoint"
        )
    )


def rank_cuisines_per_file_batch(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-step ranking of review files arriving as a stream; invalid lines
    go to quarantine."""
    folder = run_folder(spark, "rank_cuisines_per_file_batch")
    _quarantine(spark, data_dir, folder)
    _run_to_end(
        spark,
        data_dir,
        folder,
        lambda clock, wait: pipelines.rank_steps(
            pipelines.reviews_from_lines(_lines(spark, data_dir, files_per_batch)),
            clock,
            f"{folder}/ranking",
            f"{folder}/checkpoint",
            delay_steps=wait,
        ),
    )
    return read_results(spark, f"{folder}/ranking", "step")


def rank_cuisines_per_window_from_files(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Windowed ranking (4 steps, every 4) of review files arriving as a
    stream; invalid lines go to quarantine."""
    folder = run_folder(spark, "rank_cuisines_per_window_from_files")
    _quarantine(spark, data_dir, folder)
    _run_to_end(
        spark,
        data_dir,
        folder,
        lambda clock, wait: pipelines.rank_windows(
            pipelines.reviews_from_lines(_lines(spark, data_dir, files_per_batch)),
            clock,
            f"{folder}/ranking",
            f"{folder}/checkpoint",
            4,
            4,
            delay_steps=wait,
        ),
    )
    return read_results(spark, f"{folder}/ranking", "end_step")


# Reference SQL (DuckDB, over the tables as views under their names) for the
# jobs above; tests compare each job with its statement.  A stream's final
# result equals a query grouped by step or by window.

RANK_CUISINES_PER_BATCH_SQL = reviews_sql.RANK_PER_STEP_SQL

PREVIEW_TOP10_SQL = f"SELECT * FROM ({RANK_CUISINES_PER_BATCH_SQL}) WHERE rank <= 10"

RANK_CUISINES_PER_WINDOW_SQL = reviews_sql.ranked_sql(
    reviews_sql.windowed_sql(reviews_sql.VALID_REVIEWS_SQL, 4, 4), ("end_step",), strict=False
)

RANK_CUISINES_PER_SLIDING_WINDOW_SQL = reviews_sql.ranked_sql(
    reviews_sql.windowed_sql(reviews_sql.VALID_REVIEWS_SQL, 4, 2), ("end_step",), strict=False
)

RANK_CUISINES_PER_WINDOW_LATE_ROWS_SQL = reviews_sql.ranked_sql(
    f"SELECT w.e AS end_step, r.* FROM ({reviews_sql.VALID_REVIEWS_SQL}) r "
    f"JOIN ({reviews_sql.SLICES_SQL}) s ON r.date >= s.lo AND r.date < s.hi "
    "JOIN (SELECT range AS e FROM range(3, 16, 4)) w "
    "ON s.slice BETWEEN w.e - 3 AND w.e AND r.step <= w.e + 1",
    ("end_step",),
    strict=False,
)

STREAM_BATCH_STATS_SQL = reviews_sql.CUISINE_STATS_PER_STEP_SQL

STREAM_TUMBLING_STATS_SQL = reviews_sql.window_stats_sql(4, 4)

STREAM_SLIDING_STATS_SQL = reviews_sql.window_stats_sql(4, 2)

STREAM_COUNT_BY_WINDOW_SQL = (
    "SELECT end_step, COUNT(*)::BIGINT AS rows "
    f"FROM ({reviews_sql.windowed_sql('SELECT * FROM reviews', 4, 4)}) GROUP BY end_step"
)

STREAM_REVIEWS_SQL = files_sql.FILE_REVIEWS_SQL

RANK_CUISINES_PER_FILE_BATCH_SQL = reviews_sql.ranked_sql(
    files_sql.FILE_REVIEWS_SQL, ("step",), strict=False
)

RANK_CUISINES_PER_WINDOW_FROM_FILES_SQL = reviews_sql.ranked_sql(
    reviews_sql.windowed_sql(files_sql.FILE_REVIEWS_SQL, 4, 4), ("end_step",), strict=False
)
