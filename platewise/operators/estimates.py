"""Estimates from reviews: quantiles from stored sketches, how sure a rank is, and the
risk of a negative review.  Each scans the reviews once and goes on with small summaries."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.measures import is_negative
from platewise.operators.ranking import rank_stats
from platewise.operators.stats import valid_reviews

#: Size of a quantile sketch: ranks are off by well under a hundredth.
SKETCH_SIZE = 800


def points_summaries(reviews: DataFrame) -> DataFrame:
    """A quantile sketch of the points of each step and cuisine, with its number of reviews."""
    return valid_reviews(reviews).groupBy("step", "cuisine").agg(
        F.count("*").alias("review_count"), F.kll_sketch_agg_bigint("points", SKETCH_SIZE).alias("sketch")
    )


def points_percentiles(summaries: DataFrame, spans: Sequence[tuple[int, int]]) -> DataFrame:
    """Median and 90th percentile of points per cuisine in each span of steps (both ends
    included), from :func:`points_summaries` alone."""
    every = F.array(*[F.struct(F.lit(a).cast("long").alias("first_step"), F.lit(b).cast("long").alias("last_step")) for a, b in spans])
    covering = F.filter(every, lambda s: F.col("step").between(s["first_step"], s["last_step"]))
    placed = summaries.withColumn("span", F.explode(covering))
    merged = placed.groupBy("span", "cuisine").agg(
        F.sum("review_count").alias("review_count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for q, name in ((0.5, "median"), (0.9, "p90"))]
    return merged.select("span.first_step", "span.last_step", "cuisine", "review_count", *quantiles)


def rank_certainty(reviews: DataFrame, resamples: int = 400) -> DataFrame:
    """Each cuisine's rank, and the shares of random resamples that keep it in the ranking
    (``kept_share``) and at its rank or a better one (``hold_share``).

    Equal reviews are drawn together: a cuisine's reviews with the same points and sign,
    of which there are c, come up a Poisson(c) number of times in a resample.  So the
    reviews are only counted once, whatever the number of resamples.  Draws depend on
    the reviews' values alone.
    """
    cells = valid_reviews(reviews).groupBy("cuisine", is_negative().alias("negative"), "points").agg(F.count("*").alias("n"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cells in batches:
            for cuisine, own in cells.groupby("cuisine", dropna=False):
                drawn = np.zeros((3, resamples), np.int64)
                for negative, points, n in zip(own["negative"], own["points"], own["n"]):
                    seed = zlib.crc32(repr((None if pd.isna(cuisine) else cuisine, bool(negative), int(points))).encode())
                    times = np.random.default_rng(seed).poisson(n, resamples)
                    drawn += np.stack([times, times * bool(negative), times * int(-points if negative else points)])
                columns = dict(zip(("review_count", "negative_count", "net_points"), drawn))
                yield pd.DataFrame({"resample": np.arange(resamples), "cuisine": None if pd.isna(cuisine) else cuisine, **columns})

    columns = "resample int, cuisine string, review_count long, negative_count long, net_points long"
    parts = cells.mapInPandas(draw, columns).groupBy("resample", "cuisine")
    drawn = parts.agg(*[F.sum(c).alias(c) for c in ("review_count", "negative_count", "net_points")]).where("review_count > 0")
    ranked = rank_stats(drawn, ["resample"]).select(F.col("cuisine").alias("drawn"), F.col("rank").alias("drawn_rank"))

    points = F.when(F.col("negative"), -F.col("points")).otherwise(F.col("points"))
    stats = cells.groupBy("cuisine").agg(
        F.sum("n").alias("review_count"), F.sum(F.when(F.col("negative"), F.col("n")).otherwise(0)).alias("negative_count"), F.sum(points * F.col("n")).alias("net_points")
    )
    ranks = rank_stats(stats).select(F.col("cuisine").alias("known"), "rank")
    own = stats.select("cuisine").join(ranks, F.col("cuisine").eqNullSafe(F.col("known")), "left")
    found = own.join(ranked, F.col("cuisine").eqNullSafe(F.col("drawn")), "left").groupBy("cuisine", "rank")
    hold = F.when(F.col("rank").isNotNull(), F.count_if(F.col("drawn_rank") <= F.col("rank")) / resamples)
    return found.agg((F.count("drawn_rank") / resamples).alias("kept_share"), hold.alias("hold_share"))


def restaurant_counts(reviews: DataFrame) -> DataFrame:
    """Per restaurant: its reviews, its negative ones, and ``usual``, the share of negative
    reviews that its cuisines have.  A cuisine with few reviews leans on all reviews' share."""
    cells = reviews.groupBy("restaurant_id", "cuisine").agg(F.count("*").alias("n"), F.count_if(is_negative()).alias("negative"))
    sums = [F.sum("n").alias("all"), F.sum("negative").alias("bad")]
    overall = cells.agg(*sums).select((F.col("bad") / F.col("all")).alias("share")).first()["share"]
    usual = (F.col("bad") + 20 * F.lit(overall)) / (F.col("all") + 20)
    cuisines = cells.groupBy(F.col("cuisine").alias("known")).agg(*sums).select("known", usual.alias("usual"))
    placed = cells.join(cuisines, F.col("cuisine").eqNullSafe(F.col("known")))
    return placed.groupBy("restaurant_id").agg(
        F.sum("n").alias("review_count"), F.sum("negative").alias("negative_count"), (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("usual")
    )


def restaurant_risk(counts: DataFrame) -> DataFrame:
    """The chance that a restaurant's next review is negative, from :func:`restaurant_counts`.

    It lies between the restaurant's own share of negative reviews and its cuisines', nearer
    to its own the more reviews it has and the more restaurants of one cuisine differ.
    """
    n, usual = F.col("review_count"), F.col("usual")
    chance = usual * (1 - usual)
    spread = counts.agg(
        F.sum((F.col("negative_count") - n * usual) ** 2 - n * chance).alias("beyond"), F.sum(n * (n - 1) * chance).alias("most")
    ).first()
    alike = min(1.0, max(0.0, (spread["beyond"] or 0.0) / spread["most"])) if spread["most"] else 0.0
    weight = n * alike / (1 + (n - 1) * alike)
    risk = weight * F.col("negative_count") / n + (1 - weight) * usual
    return counts.select("restaurant_id", "review_count", F.least(F.lit(1.0), F.greatest(F.lit(0.0), risk)).alias("risk"))


def risk_errors(risks: DataFrame, counts: DataFrame, later: DataFrame) -> DataFrame:
    """One row: the mean squared error of the risks on later reviews, beside that of one
    constant guess, the share of negative reviews in ``counts``."""
    guess = counts.agg((F.sum("negative_count") / F.sum("review_count")).alias("share")).first()["share"]
    outcome = F.when(is_negative(), 1.0).otherwise(0.0)
    seen = later.join(risks, "restaurant_id").select("risk", outcome.alias("outcome"))
    return seen.agg(
        F.count("*").alias("reviews"),
        F.avg((F.col("risk") - F.col("outcome")) ** 2).alias("risk_error"),
        F.avg((F.lit(guess) - F.col("outcome")) ** 2).alias("constant_error"),
    )
