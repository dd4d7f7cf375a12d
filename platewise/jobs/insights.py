"""Jobs that look closer at reviews and restaurants: cleaning, history and estimates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas
from platewise.jobs import table_path
from platewise.operators import cleaning, estimates, history
from platewise.operators.stats import stat_aggregates, valid_reviews
from platewise.session import run_folder
from platewise.sinks.writers import replace_table
from platewise.sources.tables import read_reviews, read_table

log = logging.getLogger(__name__)

SPANS = ((0, 3), (4, 7), (8, 11), (12, 15), (0, 15))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, table_path(data_dir, "reviews"))


def _restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "restaurants"), schemas.RESTAURANTS)


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` and read it back."""
    folder = f"{run_folder(df.sparkSession, label)}/table"
    replace_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews as a ranking should see them: each once, with one spelling per cuisine."""
    return _stored(cleaning.clean_reviews(_reviews(spark, data_dir)), "clean_reviews")


def merge_restaurant_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated exports of a restaurant merged, so that no inspection counts twice."""
    return _stored(cleaning.merge_exports(_restaurants(spark, data_dir)), "merge_restaurant_exports")


def compare_with_last_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review beside the restaurant's latest earlier inspection: better or worse?"""
    return history.compare_with_last_inspection(_reviews(spark, data_dir), _restaurants(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three or more reviews of one restaurant, each within a day of the one before."""
    return history.review_bursts(_reviews(spark, data_dir))


def cuisine_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and cuisine, how many restaurants joined, left or stayed."""
    return history.cuisine_turnover(_reviews(spark, data_dir))


def review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review totals by borough, cuisine and year at every level.  Reviews are totalled
    once, at the finest level; the others add those rows up."""
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("date") / 86_400).cast("int")))
    dated = valid_reviews(_reviews(spark, data_dir)).withColumn("year", year.cast("long"))
    return history.review_totals(dated.groupBy("borough", "cuisine", "year").agg(*stat_aggregates()))


def points_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of points per cuisine, for single years and all of them,
    from one stored sketch per step and cuisine."""
    return estimates.points_percentiles(_stored(estimates.points_summaries(_reviews(spark, data_dir)), "points_summaries"), SPANS)


def rank_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure each cuisine's place in the ranking is."""
    return estimates.rank_certainty(_reviews(spark, data_dir))


def restaurant_risk(spark: SparkSession, data_dir: str, last_step: int = 11) -> DataFrame:
    """The chance of each restaurant that its next review is negative, learned from the
    steps up to ``last_step``.  Its error on the later reviews is logged."""
    reviews = _reviews(spark, data_dir)
    counts = _stored(estimates.restaurant_counts(reviews.where(F.col("step") <= last_step)), "restaurant_counts")
    risks = _stored(estimates.restaurant_risk(counts), "restaurant_risk")
    errors = estimates.risk_errors(risks, counts, reviews.where(F.col("step") > last_step)).first()
    log.info("squared error on later reviews, and that of a constant guess: %s", errors.asDict())
    return risks


# Reference SQL (DuckDB, over the tables as views under their names) for the jobs whose
# result SQL can state; tests compare each job with its statement.

_SPACES = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||" + "||".join(
    f"chr({c})" for c in (*range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
)

CLEAN_REVIEWS_SQL = f"""
WITH keyed AS (SELECT *, trim(lower(nfc_normalize(cuisine)), {_SPACES}) AS k,
    trim(lower(nfc_normalize(evaluation)), {_SPACES}) AS e FROM reviews),
usual AS (SELECT k, cuisine FROM keyed WHERE k IS NOT NULL GROUP BY k, cuisine
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, cuisine) = 1)
SELECT restaurant_id, name, borough, u.cuisine, date,
    CASE e WHEN 'positive' THEN 'Positive' WHEN 'negative' THEN 'Negative' END AS evaluation, points, MIN(step) AS step
FROM keyed LEFT JOIN usual u USING (k) GROUP BY ALL
"""

COMPARE_WITH_LAST_INSPECTION_SQL = """
WITH graded AS (SELECT restaurant_id, unnest(grades) AS g FROM restaurants),
best AS (SELECT restaurant_id, g.date AS last_date, g.grade AS last_grade, g.score AS last_score FROM graded
    WHERE g.date IS NOT NULL QUALIFY row_number() OVER
        (PARTITION BY restaurant_id, g.date ORDER BY g.score DESC NULLS LAST, g.grade NULLS LAST) = 1)
SELECT r.restaurant_id, r.date, r.evaluation, r.points, last_date, last_grade, last_score, r.points - last_score AS points_change
FROM (SELECT *, epoch_ms(date * 1000)::TIMESTAMP AS at FROM reviews) r
ASOF LEFT JOIN (SELECT *, last_date::TIMESTAMP AS seen FROM best) b ON r.restaurant_id = b.restaurant_id AND r.at > b.seen
"""

REVIEW_BURSTS_SQL = """
WITH gaps AS (SELECT *, date - lag(date) OVER w > 86400 AS apart FROM (SELECT DISTINCT * FROM reviews)
    WINDOW w AS (PARTITION BY restaurant_id ORDER BY date)),
series AS (SELECT *, sum(CASE WHEN apart THEN 1 ELSE 0 END) OVER (PARTITION BY restaurant_id ORDER BY date) AS s FROM gaps)
SELECT restaurant_id, min(date) AS first_date, max(date) AS last_date, count(*) AS review_count,
    count(*) FILTER (evaluation = 'Negative') AS negative_count
FROM series GROUP BY restaurant_id, s HAVING count(*) >= 3
"""

CUISINE_TURNOVER_SQL = """
WITH seen AS (SELECT DISTINCT cuisine, restaurant_id, step // 4 AS y FROM reviews WHERE step BETWEEN 0 AND 15),
moves AS (SELECT cuisine, restaurant_id, y, true AS now, false AS before FROM seen
    UNION ALL SELECT cuisine, restaurant_id, y + 1, false, true FROM seen),
both_years AS (SELECT cuisine, restaurant_id, y, bool_or(now) AS now, bool_or(before) AS before FROM moves GROUP BY ALL)
SELECT (y * 4 + 3)::BIGINT AS end_step, cuisine, count(*) FILTER (now AND NOT before) AS joined,
    count(*) FILTER (before AND NOT now) AS left_count, count(*) FILTER (now AND before) AS stayed
FROM both_years WHERE y BETWEEN 1 AND 3 GROUP BY y, cuisine
"""

REVIEW_TOTALS_SQL = """
WITH valid AS (SELECT borough, cuisine, year(epoch_ms(date * 1000))::BIGINT AS year, points,
    coalesce(evaluation = 'Negative', false) AS bad FROM reviews WHERE points IS NOT NULL)
SELECT CASE WHEN grouping(borough, cuisine, year) = 7 THEN 'all' ELSE concat_ws(',',
    CASE WHEN grouping(borough) = 0 THEN 'borough' END, CASE WHEN grouping(cuisine) = 0 THEN 'cuisine' END,
    CASE WHEN grouping(year) = 0 THEN 'year' END) END AS level, borough, cuisine, year, count(*) AS review_count,
    count(*) FILTER (bad) AS negative_count, sum(CASE WHEN bad THEN -points ELSE points END)::BIGINT AS net_points,
    sum(CASE WHEN bad THEN -points ELSE points END)::DOUBLE / count(*) AS avg_points
FROM valid GROUP BY CUBE (borough, cuisine, year) HAVING count(*) > 0
"""
