"""Reviews against a restaurant's past, and restaurants that move between cuisines.

A few restaurants hold many reviews.  So reviews meet inspections in a plain join, which
Spark splits where one side is skewed, and not in a window over each restaurant's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.measures import is_negative
from platewise.operators.cleaning import once
from platewise.schemas import STATS_COLUMNS


def inspection_lists(restaurants: DataFrame) -> DataFrame:
    """Each restaurant's dated inspections, oldest first, over all documents with its id:
    columns restaurant_id, inspections (array of date, grade, score).

    Of several at one instant the one with the highest score counts, then the first grade;
    known scores and grades come before nulls.
    """
    grades = restaurants.select("restaurant_id", F.explode("grades").alias("g")).where("g.date is not null")
    best = F.struct(
        F.col("g.score").isNull(), (-F.col("g.score")).alias("least"), F.col("g.grade").isNull(), F.col("g.grade"), F.col("g.score")
    )
    dated = grades.groupBy("restaurant_id", F.col("g.date").alias("date")).agg(F.min(best).alias("best"))
    return dated.groupBy("restaurant_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "best.grade", "best.score"))).alias("inspections")
    )


def compare_with_last_inspection(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each review with the restaurant's latest inspection before it, and how its points
    differ from that inspection's score.  Repeated reviews stay; without an earlier
    inspection the added columns are null."""
    at = F.timestamp_seconds("date")
    earlier = F.filter("inspections", lambda x: x["date"] < at)
    found = reviews.join(inspection_lists(restaurants), "restaurant_id", "left").withColumn("last", F.try_element_at(earlier, F.lit(-1)))
    return found.select(
        "restaurant_id",
        "date",
        "evaluation",
        "points",
        F.col("last.date").alias("last_date"),
        F.col("last.grade").alias("last_grade"),
        F.col("last.score").alias("last_score"),
        (F.col("points") - F.col("last.score")).alias("points_change"),
    )


def review_bursts(reviews: DataFrame, max_gap_seconds: int = 86_400, min_reviews: int = 3) -> DataFrame:
    """Series of at least ``min_reviews`` reviews of one restaurant, each at most
    ``max_gap_seconds`` after the one before.  Rows repeated in every column are one review.

    Reviews of one restaurant within one cell of ``max_gap_seconds`` are never apart, so
    they are first counted per cell: a restaurant with very many reviews is spread over
    tasks, and has few cells to be followed in order.
    """
    width = F.lit(max(max_gap_seconds, 1))
    keys = ("restaurant_id", "cell")
    told = once(reviews.withColumn("cell", F.col("date") - F.pmod(F.col("date"), width)), *keys)
    cells = told.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("review_count"),
        F.count_if(is_negative()).alias("negative_count"),
    )
    by_date = Window.partitionBy("restaurant_id").orderBy("cell")
    begins = F.coalesce(F.col("first_date") - F.lag("last_date").over(by_date) > max_gap_seconds, F.lit(True))
    ends = F.coalesce(F.lead("first_date").over(by_date) - F.col("last_date") > max_gap_seconds, F.lit(True))
    series = cells.withColumns({"begins": begins, "ends": ends}).withColumn("series", F.count_if("begins").over(by_date))
    # Most cells are a series of their own, and too small: they need no grouping.
    series = series.where(~(F.col("begins") & F.col("ends")) | (F.col("review_count") >= min_reviews))
    found = series.groupBy("restaurant_id", "series").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("review_count").alias("review_count"),
        F.sum("negative_count").alias("negative_count"),
    )
    return found.where(F.col("review_count") >= min_reviews).drop("series")


def cuisine_turnover(reviews: DataFrame, length: int = 4, last_step: int = 15) -> DataFrame:
    """Per window of ``length`` steps (by its ``end_step``) and cuisine, how many restaurants
    joined the cuisine since the window before, left it and stayed.

    A restaurant belongs to a cuisine in a window if any of its reviews names it then;
    repeated rows change nothing.  One row per cuisine with restaurants in either window.
    """
    window = F.floor(F.col("step") / length)
    used = reviews.where(F.col("step").between(0, last_step))
    seen = used.groupBy("cuisine", "restaurant_id").agg(F.collect_set(window).alias("windows"))

    def moved(now: Column, before: Column, name: str) -> Column:
        return F.count_if(now & before).alias(name)

    # Each restaurant counts in the windows it is in, and in those after them.
    held = F.array_distinct(F.concat("windows", F.transform("windows", lambda w: w + 1)))
    pairs = seen.select("cuisine", "windows", F.explode(held).alias("window"))
    pairs = pairs.where((F.col("window") >= 1) & (F.col("window") < (last_step + 1) // length))
    now, before = F.expr("array_contains(windows, window)"), F.expr("array_contains(windows, window - 1)")
    counts = pairs.groupBy("window", "cuisine").agg(moved(now, ~before, "joined"), moved(~now, before, "left_count"), moved(now, before, "stayed"))
    return counts.select(((F.col("window") + 1) * length - 1).cast("long").alias("end_step"), "cuisine", "joined", "left_count", "stayed")


def review_totals(cells: DataFrame) -> DataFrame:
    """Totals of stats per borough, cuisine and year at every level: for each subset of
    the three columns, named by ``level``, one row per combination of their values."""
    keys = ("borough", "cuisine", "year")
    named = [F.when(F.grouping(k) == 0, F.lit(k)) for k in keys]
    summed = cells.cube(*keys).agg(F.concat_ws(",", *named).alias("level"), *[F.sum(c).alias(c) for c in STATS_COLUMNS])
    level = F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level")
    return summed.select(level, *keys, *STATS_COLUMNS, (F.col("net_points") / F.col("review_count")).alias("avg_points"))
