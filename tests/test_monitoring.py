"""Alerts and matches on small feeds that the tests land themselves, in parts and out of order."""

from __future__ import annotations

import datetime as dt

import pytest

from platewise.jobs import monitoring
from platewise.schemas import RESTAURANTS, REVIEWS, SLICE_BOUNDS
from platewise.streaming import matches, streaks
from platewise.streaming.jobs import run_until_caught_up, start_stream
from platewise.streaming.sources import step_events, stream_files, stream_reviews, stream_slice_clock

N, P = "Negative", "Positive"


def review(restaurant, step, date, evaluation, points=1, name="n"):
    return (restaurant, name, "b", "c", date, evaluation, points, step, None)


def land(spark, rows, schema, folder):
    """One file for each call."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_a_streak_is_followed_through_ties_and_ends_with_any_other_review():
    rows = [(0, 5, 1, 0), (0, 9, 1, 1), (2, 3, 4, 0), (2, 4, 9, 0), (3, 1, 0, 1), (3, 2, 2, 0)]
    assert streaks.alerts(rows, 3) == ([(2, 3, 9)], 2, 2)
    assert streaks.alerts(rows, 1) == ([(0, 5, 5), (0, 9, 9), (3, 2, 2)], 2, 2)
    assert streaks.alerts([(4, 7, 1, 0)], 3, 2, 1) == ([(4, 7, 1)], 3, 1)
    assert streaks.alerts([(4, 7, 1, 0)], 3, 3, 1) == ([], 4, 1)


def test_streaks_go_on_after_a_restart_and_alert_once(spark, scratch_dir):
    parts = [
        # b's reviews of step 1 are one delivered twice; the last of a's steps stays open.
        ([review("a", 0, 10, N), review("a", 0, 20, N), review("b", 1, 1, N), review("b", 1, 1, N), review("a", 2, 30, None)], [2]),
        ([review("b", 2, 5, N), review("a", 2, 25, N), review("a", 2, 30, N), review("b", 3, 2, N)], [4]),
        ([review("b", 5, 9, N), review("a", 5, 1, N), review("a", 5, 1, N, points=None)], [6]),
    ]
    seen = []
    for rows, ticks in parts:
        land(spark, rows, REVIEWS, f"{scratch_dir}/in")
        land(spark, [(t, None, t) for t in ticks], SLICE_BOUNDS, f"{scratch_dir}/clock")
        closed = streaks.closed_reviews(
            stream_reviews(spark, f"{scratch_dir}/in"), stream_slice_clock(spark, f"{scratch_dir}/clock")
        )
        run_until_caught_up(
            start_stream(
                streaks.negative_streaks(closed),
                f"{scratch_dir}/checkpoint",
                path=f"{scratch_dir}/alerts",
                settings=streaks.STATE_STORE,
            )
        )
        found = spark.read.schema(streaks.ALERT).parquet(f"{scratch_dir}/alerts")
        seen.append(sorted(tuple(r) for r in found.collect()))
    assert seen[0] == []
    assert seen[1] == [("a", 2, 25, 10), ("b", 3, 2, 1)]
    # The null evaluation at date 30 ended a's streak; the negative one of that date begins another.
    assert seen[2] == [("a", 2, 25, 10), ("a", 5, 1, 30), ("b", 3, 2, 1)]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_pacing_changes_no_alert_and_no_match(spark, data_root, scratch_dir, files_per_batch):
    source = f"{data_root}/sf0.001"
    for name in ("reviews", "restaurants", "slice_bounds"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.repartition(1 if name == "slice_bounds" else 4).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (monitoring.alert_negative_streaks, monitoring.match_reviews_to_inspections):
        whole = sorted(map(str, job(spark, source).collect()))
        paced = sorted(map(str, job(spark, scratch_dir, files_per_batch=files_per_batch).collect()))
        assert paced == whole and whole


def test_matches_are_found_however_late_and_once(spark, scratch_dir):
    day = matches.DAY

    def document(restaurant, *grades):
        seen = [(dt.datetime.fromtimestamp(s, dt.timezone.utc) if s is not None else None, g, n) for s, g, n in grades]
        return (restaurant, "n", "b", "c", None, seen)

    parts = [
        ([review("a", 0, 100 * day, N), review("a", 0, 100 * day, N, name="m")], [document("b", (100 * day, "A", 1))]),
        ([review("b", 1, 97 * day, None, None), review("b", 1, 97 * day - 1, P)], [document("a", (103 * day, "B", None), (None, "A", 1))]),
        ([review("a", 9, 0, P)], [document("a", (103 * day, "B", None), (97 * day, None, 2)), ("a", "n", "b", "c", None, None)]),
    ]
    for reviews, documents in parts:
        land(spark, reviews, REVIEWS, f"{scratch_dir}/reviews")
        land(spark, documents, RESTAURANTS, f"{scratch_dir}/restaurants")
        found = matches.match_inspections(
            stream_reviews(spark, f"{scratch_dir}/reviews"), stream_files(spark, f"{scratch_dir}/restaurants", RESTAURANTS)
        )
        run_until_caught_up(start_stream(found, f"{scratch_dir}/checkpoint", path=f"{scratch_dir}/matches"))
    stored = spark.read.parquet(f"{scratch_dir}/matches")
    got = [(r.restaurant_id, r.review_date // day, r.evaluation, r.grade, r.score) for r in stored.collect()]
    assert sorted(got, key=str) == sorted([("a", 100, N, "B", None), ("a", 100, N, None, 2), ("b", 97, None, "A", 1)], key=str)
    alone = matches.unmatched_reviews(spark.read.parquet(f"{scratch_dir}/reviews"), stored)
    assert sorted(tuple(r) for r in alone.collect()) == [("a", 0, P, 1), ("b", 97 * day - 1, P, 1)]


def test_stored_arrivals_match_once_without_stream_state(spark, scratch_dir):
    day = matches.DAY
    inspected = [(dt.datetime.fromtimestamp(100 * day, dt.timezone.utc), "A", None)]
    old, new = review("a", 0, 99 * day, N), review("a", 1, 103 * day, None, None)
    parts = [
        ([old, old], [("b", "n", "b", "c", None, inspected)]),
        ([review("b", 0, 104 * day, P)], [("a", "n", "b", "c", None, inspected)]),
        ([old, new, new], [("a", "m", "b", "c", None, inspected)]),
        ([new], []),
    ]
    seen = []
    for reviews, documents in parts:
        land(spark, reviews, REVIEWS, f"{scratch_dir}/in/reviews")
        land(spark, documents, RESTAURANTS, f"{scratch_dir}/in/restaurants")
        both = matches.arrivals(
            stream_reviews(spark, f"{scratch_dir}/in/reviews"), stream_files(spark, f"{scratch_dir}/in/restaurants", RESTAURANTS)
        )
        query = start_stream(both, f"{scratch_dir}/checkpoint", foreach_batch=matches.MatchArrivals(scratch_dir))
        run_until_caught_up(query)
        assert not query.lastProgress["stateOperators"]
        found = spark.read.schema(matches.MATCH).parquet(f"{scratch_dir}/matches").collect()
        seen.append(sorted(r.review_date // day for r in found))
    assert seen == [[], [99], [99, 103], [99, 103]]


def test_unmatched_reviews_need_no_join(spark):
    rows = spark.createDataFrame([review("a", 0, 1, None, None), review("a", 1, 1, None, None), review("a", 0, 2, N), review("b", 0, 1, N)], REVIEWS)
    found = spark.createDataFrame([("a", 1, None, None, None, None, None)] * 2 + [("b", 1, N, 1, None, None, None)], matches.MATCH)
    alone = matches.unmatched_reviews(rows, found)
    assert [tuple(r) for r in alone.collect()] == [("a", 2, N, 1)]
    assert "Join" not in alone._jdf.queryExecution().executedPlan().toString()


def test_stored_steps_alert_once_without_stream_state(spark, scratch_dir):
    parts = [
        ([review("a", 0, 10, N), review("a", 0, 20, N), review("b", 1, 1, N), review("b", 1, 1, N), review("a", 2, 30, None)], 2),
        ([review("b", 2, 5, N), review("a", 2, 25, N), review("a", 2, 30, N), review("b", 3, 2, N)], 4),
        ([review("b", 5, 9, N), review("a", 5, 1, N), review("a", 5, 1, N, points=None)], 6),
    ]
    seen = []
    for rows, tick in parts:
        land(spark, rows, REVIEWS, f"{scratch_dir}/in")
        land(spark, [(tick, None, tick)], SLICE_BOUNDS, f"{scratch_dir}/clock")
        events = step_events(
            stream_reviews(spark, f"{scratch_dir}/in"), stream_slice_clock(spark, f"{scratch_dir}/clock"), keep=streaks.KEPT
        )
        query = start_stream(events, f"{scratch_dir}/checkpoint", foreach_batch=streaks.AlertOnStreaks(scratch_dir))
        run_until_caught_up(query)
        assert not query.lastProgress["stateOperators"]
        found = spark.read.schema(streaks.STREAK).parquet(f"{scratch_dir}/streaks").where("is_alert")
        seen.append(sorted((r.restaurant_id, r.step, r.date, r.first_date) for r in found.collect()))
    assert seen == [[], [("a", 2, 25, 10), ("b", 3, 2, 1)], [("a", 2, 25, 10), ("a", 5, 1, 30), ("b", 3, 2, 1)]]
    land(spark, [review("c", 3, 1, N)], REVIEWS, f"{scratch_dir}/in")
    events = step_events(stream_reviews(spark, f"{scratch_dir}/in"), stream_slice_clock(spark, f"{scratch_dir}/clock"), keep=streaks.KEPT)
    with pytest.raises(Exception, match="when it was over"):
        run_until_caught_up(start_stream(events, f"{scratch_dir}/checkpoint", foreach_batch=streaks.AlertOnStreaks(scratch_dir)))


def test_jobs_take_empty_tables(spark, scratch_dir):
    for name, schema in (("reviews", REVIEWS), ("restaurants", RESTAURANTS), ("slice_bounds", SLICE_BOUNDS)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (monitoring.alert_negative_streaks, monitoring.match_reviews_to_inspections, monitoring.reviews_without_inspection):
        assert job(spark, scratch_dir).collect() == [], job.__name__
