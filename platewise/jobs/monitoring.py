"""Streaming jobs that watch the review feed: alerts, and a check against its source.

Each reads its tables as streams until caught up, ``files_per_batch`` files at a time if
given, which changes no result, and returns what it wrote to a fresh run folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from platewise import schemas
from platewise.jobs import table_path
from platewise.session import run_folder
from platewise.sinks.writers import replace_table
from platewise.sources.tables import read_reviews, read_slice_bounds
from platewise.streaming import matches, streaks
from platewise.streaming.jobs import run_to_end, run_until_caught_up, start_stream
from platewise.streaming.sources import file_or_folder, step_events, stream_files, stream_reviews

log = logging.getLogger(__name__)


def alert_negative_streaks(
    spark: SparkSession, data_dir: str, length: int = 3, files_per_batch: int | None = None
) -> DataFrame:
    """An alert for each restaurant that gets ``length`` negative reviews in a row."""
    folder = run_folder(spark, "alert_negative_streaks")
    source = file_or_folder(table_path(data_dir, "reviews"))

    def start(clock: DataFrame, wait: int):
        reviews = stream_reviews(spark, source, max_files_per_trigger=files_per_batch)
        events = step_events(reviews, clock, wait, keep=streaks.KEPT)
        return start_stream(events, f"{folder}/checkpoint", foreach_batch=streaks.AlertOnStreaks(folder, length, wait))

    run_to_end(start, read_slice_bounds(spark, table_path(data_dir, "slice_bounds")), f"{folder}/clock")
    found = spark.read.schema(streaks.STREAK).parquet(f"{folder}/streaks").where("is_alert")
    return found.select("restaurant_id", "step", "date", "first_date")


def _check_against_inspections(
    spark: SparkSession, data_dir: str, within_seconds: int, files_per_batch: int | None
) -> tuple[DataFrame, DataFrame]:
    """The matches, and the reviews left without one."""
    folder = run_folder(spark, "match_reviews_to_inspections")
    reviews, restaurants = (
        stream_files(spark, file_or_folder(table_path(data_dir, name)), schema, max_files_per_trigger=files_per_batch)
        for name, schema in (("reviews", schemas.REVIEWS), ("restaurants", schemas.RESTAURANTS))
    )
    handler = matches.MatchArrivals(folder, within_seconds)
    run_until_caught_up(start_stream(matches.arrivals(reviews, restaurants), f"{folder}/checkpoint", foreach_batch=handler))
    matched = spark.read.schema(matches.MATCH).parquet(f"{folder}/matches").drop("batch_id")
    unmatched = matches.unmatched_reviews(read_reviews(spark, table_path(data_dir, "reviews")), matched)
    replace_table(unmatched, f"{folder}/unmatched")
    log.info("reviews without an inspection are listed in %s/unmatched", folder)
    return matched, spark.read.schema(unmatched.schema).parquet(f"{folder}/unmatched")


def match_reviews_to_inspections(
    spark: SparkSession, data_dir: str, within_seconds: int = 3 * matches.DAY, files_per_batch: int | None = None
) -> DataFrame:
    """Each review with the inspections of its restaurant within some days of it.

    The reviews that match none are listed in ``unmatched`` beside the matches.
    """
    return _check_against_inspections(spark, data_dir, within_seconds, files_per_batch)[0]


def reviews_without_inspection(
    spark: SparkSession, data_dir: str, within_seconds: int = 3 * matches.DAY, files_per_batch: int | None = None
) -> DataFrame:
    """The reviews that no inspection of their restaurant accounts for."""
    return _check_against_inspections(spark, data_dir, within_seconds, files_per_batch)[1]


# Reference SQL (DuckDB, over the tables as views under their names); tests compare each job with it.

ALERT_NEGATIVE_STREAKS_SQL = """
WITH told AS (SELECT *, coalesce(evaluation = 'Negative', false) AS bad FROM (SELECT DISTINCT * FROM reviews)),
placed AS (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY step, date, bad) AS n FROM told),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY restaurant_id, bad ORDER BY n) AS run FROM placed),
numbered AS (SELECT *, row_number() OVER w AS k, first_value(date) OVER w AS first_date FROM runs WHERE bad
    WINDOW w AS (PARTITION BY restaurant_id, run ORDER BY n))
SELECT restaurant_id, step, date, first_date FROM numbered WHERE k = 3
"""

MATCH_REVIEWS_TO_INSPECTIONS_SQL = """
SELECT DISTINCT r.restaurant_id, r.date AS review_date, r.evaluation, r.points,
    i.g.date AS inspection_date, i.g.grade AS grade, i.g.score AS score
FROM reviews r JOIN (SELECT restaurant_id, unnest(grades) AS g FROM restaurants) i
    ON r.restaurant_id = i.restaurant_id AND abs(r.date * 1000000 - epoch_us(i.g.date)) <= 259200000000
"""

REVIEWS_WITHOUT_INSPECTION_SQL = """
SELECT DISTINCT restaurant_id, date AS review_date, evaluation, points FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM (SELECT restaurant_id, unnest(grades) AS g FROM restaurants) i
    WHERE r.restaurant_id = i.restaurant_id AND abs(r.date * 1000000 - epoch_us(i.g.date)) <= 259200000000)
"""
