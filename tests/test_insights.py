"""Cleaning, merging and estimates that plain SQL does not state."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from platewise.jobs import insights
from platewise.operators import cleaning, estimates, history
from platewise.schemas import RESTAURANTS, REVIEWS
from platewise.sources.tables import read_reviews


def test_cleaning_twice_changes_nothing(spark, data_root):
    once = cleaning.clean_reviews(read_reviews(spark, f"{data_root}/odd/reviews.parquet")).cache()
    twice = cleaning.clean_reviews(once)
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    once.unpersist()


def test_exports_of_a_restaurant_become_one(spark):
    a, b, c = ((None, "B", 3), (None, None, 1), (None, "B", None))
    rows = [("1", "x", None, "T", None, [a, b]), ("1", "y", None, "T", None, [a, None, a]), ("1", "x", None, "T", None, None), ("2", None, None, None, None, [])]
    merged = cleaning.merge_exports(spark.createDataFrame([*rows, ("1", "x", None, "T", None, [c])], RESTAURANTS))
    found = {r.restaurant_id: r for r in merged.collect()}
    assert [tuple(g) for g in found["1"].grades] == [b, c, a]
    assert (found["1"].name, found["1"].documents) == ("y", 4)
    assert found["2"].grades == [] and found["2"].documents == 1
    again = {r.restaurant_id: r for r in cleaning.merge_exports(merged.drop("documents")).collect()}
    assert again["1"].grades == found["1"].grades and again["1"].documents == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_are_near_the_exact_ones(spark, data_root, folder):
    points = defaultdict(list)
    for r in read_reviews(spark, f"{data_root}/{folder}/reviews.parquet").where("points is not null").select("step", "cuisine", "points").toLocalIterator():
        for span in insights.SPANS:
            if span[0] <= r.step <= span[1]:
                points[(*span, r.cuisine)].append(r.points)
    found = insights.points_percentiles(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(str, points)) == sorted(str((r.first_step, r.last_step, r.cuisine)) for r in found)
    for r in found:
        own = sorted(points[r.first_step, r.last_step, r.cuisine])
        assert r.review_count == len(own)
        for q, value in ((0.5, r.median), (0.9, r.p90)):
            assert value in own
            assert bisect_left(own, value) / len(own) <= q + 0.02 and bisect_right(own, value) / len(own) >= q - 0.02


def test_certainty_of_clear_and_close_ranks(spark):
    def reviews(cuisine, points, n, bad=0):
        return [("1", "n", "b", cuisine, 0, "Negative" if i < bad else "Positive", points + i % 3, 0, None) for i in range(n)]

    rows = reviews("best", 50, 400) + reviews("even", 10, 400) + reviews("twin", 10, 400) + reviews("bad", 90, 400, 200) + reviews(None, 99, 5)
    docs = spark.createDataFrame(rows, REVIEWS)
    found = {r.cuisine: r for r in estimates.rank_certainty(docs).collect()}
    assert {c: r["rank"] for c, r in found.items()} == {"best": 1, "even": 2, "twin": 3, "bad": None, None: None}
    assert found["best"].hold_share == found["best"].kept_share > 0.97
    assert abs(found["even"].hold_share - 0.5) < 0.1 and found["twin"].hold_share == found["twin"].kept_share
    assert found["bad"].kept_share == 0.0 and found["bad"].hold_share is None
    assert sorted(map(str, estimates.rank_certainty(docs.repartition(7)).collect())) == sorted(map(str, found.values()))


def test_risks_beat_a_constant_guess(spark, data_root):
    reviews = read_reviews(spark, f"{data_root}/sf0.1/reviews.parquet")
    counts = estimates.restaurant_counts(reviews.where("step <= 11")).cache()
    errors = estimates.risk_errors(estimates.restaurant_risk(counts), counts, reviews.where("step > 11")).first()
    assert errors["reviews"] >= 10_000 and errors["risk_error"] <= 0.99 * errors["constant_error"], errors


def test_jobs_take_empty_tables(spark, scratch_dir):
    for name, schema in (("reviews", REVIEWS), ("restaurants", RESTAURANTS)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (insights.clean_reviews, insights.merge_restaurant_exports, insights.compare_with_last_inspection, insights.review_bursts,
                insights.cuisine_turnover, insights.review_totals, insights.points_percentiles, insights.rank_certainty, insights.restaurant_risk):
        assert job(spark, scratch_dir).collect() == [], job.__name__


def test_a_burst_crosses_cells_and_needs_no_sort_of_all_its_reviews(spark):
    day = 86_400
    dates = [-1, day - 1, 2 * day - 1, 3 * day, 3 * day, 4 * day + 1]
    rows = [("a", "n", "b", "c", d, "Negative", i, 0, None) for i, d in enumerate(dates)]
    found = history.review_bursts(spark.createDataFrame(rows + rows[:1], REVIEWS))
    assert [tuple(r) for r in found.collect()] == [("a", -1, 2 * day - 1, 3, 3)]
    wider = history.review_bursts(spark.createDataFrame(rows, REVIEWS), max_gap_seconds=day + 1)
    assert [tuple(r) for r in wider.collect()] == [("a", -1, 4 * day + 1, 6, 6)]
    assert "Session" not in found._jdf.queryExecution().executedPlan().toString()
