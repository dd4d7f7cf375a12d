"""Batch jobs over a whole review table or a folder of review files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.measures import ranking_tuple_text
from platewise.operators.ranking import DEFAULT_MAX_NEGATIVE_PCT, judge_cuisines, rank_cuisines
from platewise.operators.stats import cuisine_stats
from platewise.plans.prepare import prepare_reviews
from platewise.sinks.writers import replace_table, write_lines
from platewise.sources.review_files import (
    classify_lines,
    invalid_lines,
    valid_reviews_from_lines,
)

log = logging.getLogger(__name__)


@dataclass
class RankingRun:
    """What a batch ranking run wrote: the ranking as read back from its
    location, and how many input rows were set aside."""

    ranking: DataFrame
    set_aside: int
    ranking_path: str
    set_aside_path: str


def run_ranking(
    reviews: DataFrame,
    ranking_path: str,
    set_aside_path: str,
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
    inclusive: bool = False,
) -> RankingRun:
    """Rank cuisines over all reviews, replace ``ranking_path`` with the
    result, and move rows without points to ``set_aside_path``.

    The ranking is one Catalyst plan (scan, partial and final aggregate,
    mean, filter, rank); nothing but the set-aside count reaches the driver.
    """
    spark = reviews.sparkSession
    replace_table(
        rank_cuisines(reviews, (), max_negative_pct, inclusive), ranking_path
    )
    replace_table(reviews.where(F.col("points").isNull()), set_aside_path)
    set_aside = spark.read.parquet(set_aside_path).count()
    log.info("set aside %d reviews without points", set_aside)
    return RankingRun(
        spark.read.parquet(ranking_path), set_aside, ranking_path, set_aside_path
    )


def run_document_ranking(
    restaurants: DataFrame,
    slice_bounds: DataFrame,
    slices_path: str,
    cuisines_path: str,
    ranking_path: str,
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
) -> DataFrame:
    """From restaurant documents to the cuisine ranking.

    Writes the prepared reviews, one output per slice, under ``slices_path``;
    replaces ``cuisines_path`` with every cuisine's figures and
    ``ranking_path`` with those of the kept ones.  Returns all cuisines.
    """
    reviews = prepare_reviews(restaurants, slice_bounds, slices_path)
    replace_table(judge_cuisines(cuisine_stats(reviews, ()), max_negative_pct), cuisines_path)
    cuisines = restaurants.sparkSession.read.parquet(cuisines_path)
    replace_table(cuisines.where("kept").drop("kept"), ranking_path)
    return cuisines


def ranking_text_lines(ranking: DataFrame) -> DataFrame:
    """(line_no, line): one tuple-text line per ranked cuisine, line_no = rank."""
    return ranking.select(
        F.col("rank").alias("line_no"), ranking_tuple_text().alias("line")
    )


def export_ranking_text(ranking: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the ranking as text lines, best first, and
    return the lines with their numbers."""
    lines = ranking_text_lines(ranking)
    write_lines(lines.orderBy("line_no"), path, "line")
    return lines


@dataclass
class FileRankingRun:
    ranking: DataFrame
    quarantine: DataFrame
    ranking_path: str
    quarantine_path: str


def run_ranking_from_lines(
    lines: DataFrame,
    ranking_path: str,
    quarantine_path: str,
    max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
    inclusive: bool = False,
) -> FileRankingRun:
    """The batch ranking over review-file lines: validate, quarantine the
    invalid lines with file and line number, rank the valid reviews and
    replace ``ranking_path``."""
    spark = lines.sparkSession
    classified = classify_lines(lines)
    replace_table(invalid_lines(classified), quarantine_path)
    reviews = valid_reviews_from_lines(classified)
    replace_table(
        rank_cuisines(reviews, (), max_negative_pct, inclusive), ranking_path
    )
    return FileRankingRun(
        spark.read.parquet(ranking_path),
        spark.read.parquet(quarantine_path),
        ranking_path,
        quarantine_path,
    )
