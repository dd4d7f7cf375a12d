"""Jobs over restaurant documents: unnesting grades and preparing reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.measures import slice_file_label
from platewise.jobs import table_path
from platewise.operators import grades
from platewise.plans import prepare
from platewise.plans.batch import run_document_ranking
from platewise.session import run_folder
from platewise.sources.tables import read_restaurants, read_slice_bounds


def _restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_restaurants(spark, table_path(data_dir, "restaurants"))


def _bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_slice_bounds(spark, table_path(data_dir, "slice_bounds"))


def scan_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant documents as stored, with their grade lists."""
    return _restaurants(spark, data_dir)


def unnest_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per inspection grade."""
    return grades.unnest_grades(_restaurants(spark, data_dir))


def filter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades A and B only."""
    return grades.filter_grades(grades.unnest_grades(_restaurants(spark, data_dir)))


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept grades reshaped into review rows."""
    return grades.project_reviews(
        grades.filter_grades(grades.unnest_grades(_restaurants(spark, data_dir)))
    )


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grade date as whole epoch seconds."""
    return grades.grade_epoch_seconds(grades.unnest_grades(_restaurants(spark, data_dir)))


def label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grade labeled Positive (A) or Negative (anything else)."""
    return grades.grade_labels(grades.unnest_grades(_restaurants(spark, data_dir)))


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant documents to quarter-sliced JSON Lines review files; the
    rows written, with their slice, file label and date-order position."""
    folder = run_folder(spark, "prepare_reviews")
    return prepare.prepare_reviews(
        _restaurants(spark, data_dir), _bounds(spark, data_dir), f"{folder}/slices"
    )


def rank_cuisines_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole way from restaurant documents to the ranking: every cuisine's
    figures, whether it is kept, and its rank."""
    folder = run_folder(spark, "rank_cuisines_from_documents")
    return run_document_ranking(
        _restaurants(spark, data_dir),
        _bounds(spark, data_dir),
        f"{folder}/slices",
        f"{folder}/cuisines",
        f"{folder}/ranking",
    )


def slice_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared reviews per slice and evaluation, with their points."""
    sliced = prepare.slice_reviews(
        grades.graded_reviews(_restaurants(spark, data_dir)), _bounds(spark, data_dir)
    )
    return sliced.groupBy("step", "evaluation").agg(
        F.count("*").alias("reviews"), F.sum("points").alias("points")
    )


def label_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output file name of every slice."""
    bounds = _bounds(spark, data_dir)
    one = bounds.agg(F.count("*").alias("_bounds"))
    n = F.col("_bounds") - F.lit(1)
    slices = one.where(n >= 1).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), n - F.lit(1))).alias("slice"),
        n.alias("_n"),
    )
    return slices.select(
        "slice", slice_file_label("slice", "_n", "my_file", "json").alias("label")
    )



# Reference SQL (DuckDB, over the tables as views under their names) for the
# jobs above; tests compare each job with its statement.

SCAN_RESTAURANTS_SQL = "SELECT restaurant_id, name, borough, cuisine, grades FROM restaurants"

UNNEST_GRADES_SQL = (
    "SELECT restaurant_id, name, borough, cuisine, g.date AS grade_date, g.grade, g.score "
    "FROM (SELECT *, unnest(grades) AS g FROM restaurants)"
)

FILTER_GRADES_SQL = f"SELECT * FROM ({UNNEST_GRADES_SQL}) WHERE grade IN ('A', 'B')"

PROJECT_REVIEWS_SQL = (
    "SELECT restaurant_id, name, borough, cuisine, grade_date AS date, grade AS evaluation, "
    f"score AS points FROM ({FILTER_GRADES_SQL})"
)

EPOCH_SECONDS_SQL = (
    "SELECT restaurant_id, grade_date, floor(epoch(grade_date))::BIGINT AS seconds "
    f"FROM ({UNNEST_GRADES_SQL})"
)

LABEL_EVALUATION_SQL = (
    "SELECT restaurant_id, grade, CASE WHEN grade = 'A' THEN 'Positive' ELSE 'Negative' END "
    f"AS evaluation FROM ({UNNEST_GRADES_SQL})"
)

_PREPARED = (
    "SELECT g.restaurant_id, g.name, g.borough, g.cuisine, "
    "floor(epoch(g.grade_date))::BIGINT AS date, "
    "CASE WHEN g.grade = 'A' THEN 'Positive' ELSE 'Negative' END AS evaluation, "
    "g.score AS points, s.slice AS step, "
    "'my_file_' || lpad(s.slice::VARCHAR, length(s.n::VARCHAR)::INTEGER, '0') || '.json' AS file_label "
    f"FROM ({FILTER_GRADES_SQL}) g JOIN ("
    "SELECT (row_number() OVER (ORDER BY epoch_seconds) - 1)::BIGINT AS slice, epoch_seconds AS lo, "
    "lead(epoch_seconds) OVER (ORDER BY epoch_seconds) AS hi, COUNT(*) OVER () - 1 AS n "
    "FROM slice_bounds) s "
    "ON floor(epoch(g.grade_date)) >= s.lo AND floor(epoch(g.grade_date)) < s.hi"
)

PREPARE_REVIEWS_SQL = (
    "SELECT *, row_number() OVER (ORDER BY date NULLS FIRST, restaurant_id NULLS FIRST, "
    "name NULLS FIRST, borough NULLS FIRST, cuisine NULLS FIRST, evaluation NULLS FIRST, "
    f"points NULLS FIRST)::BIGINT AS pos FROM ({_PREPARED})"
)

RANK_CUISINES_FROM_DOCUMENTS_SQL = (
    "SELECT *, CASE WHEN kept THEN row_number() OVER "
    "(PARTITION BY kept ORDER BY avg_points DESC, cuisine NULLS FIRST) END AS rank FROM ("
    "SELECT *, net_points / review_count AS avg_points, "
    "review_count >= SUM(review_count) OVER () / COUNT(*) OVER () "
    "AND negative_count / review_count * 100 < 10 AS kept FROM ("
    "SELECT cuisine, COUNT(*)::BIGINT AS review_count, "
    "(COUNT(*) FILTER (WHERE evaluation = 'Negative'))::BIGINT AS negative_count, "
    "SUM(CASE WHEN evaluation = 'Negative' THEN -points ELSE points END)::BIGINT AS net_points "
    f"FROM ({_PREPARED}) WHERE points IS NOT NULL GROUP BY cuisine))"
)

SLICE_REVIEW_COUNTS_SQL = (
    "SELECT step, evaluation, COUNT(*)::BIGINT AS reviews, SUM(points)::BIGINT AS points "
    f"FROM ({_PREPARED}) GROUP BY step, evaluation"
)

LABEL_TIME_SLICES_SQL = (
    "SELECT range::BIGINT AS slice, 'my_file_' || lpad(range::VARCHAR, "
    "length(((SELECT COUNT(*) FROM slice_bounds) - 1)::VARCHAR)::INTEGER, '0') || '.json' AS label "
    "FROM range(0, (SELECT COUNT(*) FROM slice_bounds) - 1)"
)
