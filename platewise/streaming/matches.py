"""Reviews and inspections of the same restaurant, matched as both arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.sinks.writers import replace_table

DAY = 86_400
REVIEW = ("restaurant_id", "review_date", "evaluation", "points")
INSPECTION = ("inspection_date", "grade", "score")
MATCH = (
    "restaurant_id string, review_date bigint, evaluation string, points bigint, "
    "inspection_date timestamp, grade string, score bigint"
)


def _reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select("restaurant_id", F.col("date").alias("review_date"), "evaluation", "points")


def _span(seconds: Column, width: int) -> Column:
    return F.floor(seconds / F.lit(width)).cast("bigint")


def match_inspections(reviews: DataFrame, restaurants: DataFrame, within_seconds: int = 3 * DAY) -> DataFrame:
    """Each pair of a review and an inspection of one restaurant whose dates are at most
    ``within_seconds`` apart, once, however often either was delivered.

    Both inputs may be streams, in any order.  No row is ever too late: all reviews and
    different inspections stay in the stream's state, so that grows with the feed;
    ``MatchArrivals`` keeps them in tables instead, which takes far longer feeds.
    Rows meet by restaurant and span of time, not by restaurant alone: a restaurant with
    very many reviews is spread over tasks, and few rows are compared in vain.
    """
    width = 10 * max(within_seconds, DAY)
    # Few reviews have a match, so repeated reviews are dropped after the join.
    left = _reviews(reviews).withColumn("span", _span(F.col("review_date"), width))
    graded = restaurants.select(F.col("restaurant_id").alias("inspected_id"), F.explode("grades").alias("g"))
    right = graded.where("g.date is not null").select(
        "inspected_id", F.col("g.date").alias("inspection_date"), "g.grade", "g.score"
    )
    at = F.unix_micros("inspection_date") / F.lit(1_000_000).cast("decimal(7,0)")
    reach = F.sequence(_span(at - within_seconds, width), _span(at + within_seconds, width))
    right = right.distinct().withColumn("inspected_span", F.explode(reach))
    near = F.abs(F.col("review_date") - at) <= within_seconds
    same = (F.col("restaurant_id") == F.col("inspected_id")) & (F.col("span") == F.col("inspected_span"))
    return left.join(right, same & near).select(*REVIEW, *INSPECTION).distinct()


def arrivals(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Both feeds as one stream for ``MatchArrivals``: rows have a ``review`` or ``grades``."""
    told = reviews.select("restaurant_id", F.struct("date", "evaluation", "points").alias("review"))
    return told.unionByName(restaurants.select("restaurant_id", "grades"), allowMissingColumns=True)


class MatchArrivals:
    """``foreachBatch`` handler: match what arrives with all that came before.

    Under ``path`` it keeps the tables ``reviews``, ``restaurants`` and ``matches``, each
    with a partition for every micro-batch, which a retry replaces.  A match is written
    in the micro-batch that brings its later side, and once.
    """

    def __init__(self, path: str, within_seconds: int = 3 * DAY):
        self.path = path
        self.within_seconds = within_seconds

    def __call__(self, arrived: DataFrame, batch_id: int) -> None:
        is_review = F.col("review").isNotNull()
        reviews, new_reviews = self._keep("reviews", arrived.where(is_review).select("restaurant_id", "review.*"), batch_id)
        restaurants, new_restaurants = self._keep("restaurants", arrived.where(~is_review).select("restaurant_id", "grades"), batch_id)
        found = match_inspections(new_reviews, restaurants, self.within_seconds)
        if batch_id:
            before = F.col("batch_id") < batch_id
            if not new_restaurants.isEmpty():
                found = found.union(match_inspections(reviews.where(before), new_restaurants, self.within_seconds)).distinct()
            known = self._table("matches", found).where(before).select([F.col(c).alias(f"known_{c}") for c in found.columns])
            found = found.join(known, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in found.columns], "left_anti")
        replace_table(found, f"{self.path}/matches/batch_id={batch_id}")

    def _table(self, name: str, like: DataFrame) -> DataFrame:
        return like.sparkSession.read.schema(like.schema).parquet(f"{self.path}/{name}")

    def _keep(self, name: str, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store new rows; returns all rows up to now, and the new ones."""
        replace_table(rows, f"{self.path}/{name}/batch_id={batch_id}")
        stored = self._table(name, rows)
        return stored, stored.where(F.col("batch_id") == batch_id)


def unmatched_reviews(reviews: DataFrame, matches: DataFrame) -> DataFrame:
    """The different reviews (restaurant_id, review_date, evaluation, points) that are in no
    match.  For stored tables: only when all input has been read is a review without one."""
    # Grouping takes nulls as equal and moves each review once.
    told = _reviews(reviews).withColumn("matched", F.lit(False))
    told = told.union(matches.select(*REVIEW, F.lit(True)))
    return told.groupBy(*REVIEW).agg(F.bool_or("matched").alias("matched")).where("not matched").drop("matched")
