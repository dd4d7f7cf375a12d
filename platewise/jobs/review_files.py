"""Jobs over the lines of JSON Lines review files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.jobs import reviews as reviews_sql
from platewise.jobs import table_path
from platewise.plans import batch
from platewise.sinks.writers import replace_table
from platewise.sources import review_files
from platewise.session import run_folder
from platewise.sources.tables import read_review_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_review_lines(spark, table_path(data_dir, "review_lines"))


def parse_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line parsed into the review fields, with ``ok``."""
    return review_files.parse_lines(_lines(spark, data_dir))


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews of the ``.json`` files; invalid lines are quarantined."""
    folder = run_folder(spark, "scan_reviews")
    classified = review_files.classify_lines(_lines(spark, data_dir))
    replace_table(review_files.invalid_lines(classified), f"{folder}/quarantine")
    return review_files.valid_reviews_from_lines(classified)


def invalid_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid lines with the reason, as written to the quarantine folder."""
    folder = run_folder(spark, "invalid_review_lines")
    classified = review_files.classify_lines(_lines(spark, data_dir))
    replace_table(review_files.invalid_lines(classified), f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each review file are rejected, and why, to watch a feed."""
    invalid = review_files.invalid_lines(review_files.classify_lines(_lines(spark, data_dir)))
    return invalid.groupBy("file_name", "reason").agg(F.count("*").alias("lines"))


def rank_cuisines_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ranking over review files: validate, quarantine, rank, write."""
    folder = run_folder(spark, "rank_cuisines_from_files")
    run = batch.run_ranking_from_lines(
        _lines(spark, data_dir), f"{folder}/ranking", f"{folder}/quarantine"
    )
    return run.ranking


# Reference SQL (DuckDB, over the tables as views under their names) for the
# jobs above; tests compare each job with its statement.

# Each line with ``j``, its JSON value when the line parses, else null.
_LINES = (
    "SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM review_lines"
)
_OBJECT = "coalesce(json_type(j) = 'OBJECT', false)"
_INTEGER = "coalesce(json_type(j, '$.{c}') IN ('BIGINT', 'UBIGINT'), false)"

PARSE_REVIEW_JSON_SQL = (
    f"SELECT file_name, line_no, {_OBJECT} AS ok, "
    + ", ".join(
        f"CASE WHEN {_OBJECT} THEN j ->> '{c}' END AS {c}"
        for c in ("restaurant_id", "name", "borough", "cuisine")
    )
    + ", "
    + f"CASE WHEN {_OBJECT} AND {_INTEGER.format(c='date')} "
    "THEN TRY_CAST(j ->> 'date' AS BIGINT) END AS date, "
    + f"CASE WHEN {_OBJECT} THEN j ->> 'evaluation' END AS evaluation, "
    + f"CASE WHEN {_OBJECT} AND {_INTEGER.format(c='points')} "
    f"THEN TRY_CAST(j ->> 'points' AS BIGINT) END AS points FROM ({_LINES})"
)

_CLASSIFIED = (
    f"SELECT *, CASE WHEN NOT {_OBJECT} THEN 'malformed' "
    "WHEN coalesce(json_type(j, '$.points'), 'NULL') = 'NULL' THEN 'points_missing' "
    f"WHEN {_INTEGER.format(c='points')} AND TRY_CAST(j ->> 'points' AS BIGINT) IS NOT NULL "
    "THEN NULL ELSE 'points_not_integer' END AS reason "
    f"FROM ({_LINES}) WHERE ends_with(file_name, '.json') "
    "AND NOT regexp_full_match(value, '\\s*')"
)

SCAN_REVIEWS_SQL = (
    "SELECT p.restaurant_id, p.name, p.borough, p.cuisine, p.date, p.evaluation, p.points, "
    f"p.file_name, p.line_no FROM ({_CLASSIFIED}) c JOIN ({PARSE_REVIEW_JSON_SQL}) p "
    "USING (file_name, line_no) WHERE c.reason IS NULL"
)

INVALID_REVIEW_LINES_SQL = (
    f"SELECT file_name, line_no, value, reason FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL"
)

# Valid reviews of the files with the step their file name carries.
FILE_REVIEWS_SQL = (
    "SELECT *, TRY_CAST(regexp_extract(file_name, '(\\d{2})\\.json$', 1) AS BIGINT) AS step "
    f"FROM ({SCAN_REVIEWS_SQL})"
)

QUARANTINE_SUMMARY_SQL = (
    f"SELECT file_name, reason, COUNT(*)::BIGINT AS lines FROM ({INVALID_REVIEW_LINES_SQL}) "
    "GROUP BY file_name, reason"
)

RANK_CUISINES_FROM_FILES_SQL = reviews_sql.ranked_sql(FILE_REVIEWS_SQL, (), strict=True)
