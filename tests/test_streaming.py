"""Streaming jobs on small feeds that the tests land themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from platewise.jobs import streams
from platewise.operators import stats, windows
from platewise.operators.results import numbered_lines
from platewise.schemas import REVIEWS, SLICE_BOUNDS
from platewise.streaming import pipelines
from platewise.streaming.jobs import LateRowsDropped, RankClosedWindows, run_to_end, run_until_caught_up
from platewise.streaming.sources import stream_review_folder, stream_reviews, stream_slice_clock

# Every review is Positive with 1 point.  Step 0: a, a, b; step 1: a;
# step 2: nothing; step 3: b, b, c.
WINDOW_FEED = [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("b", 3), ("b", 3), ("c", 3)]


def land_reviews(spark, folder, rows):
    data = [("1", "n", "x", c, 0, "Positive", 1, s, None) for c, s in rows]
    spark.createDataFrame(data, REVIEWS).write.mode("append").parquet(folder)


def land_clock(spark, folder, ticks):
    spark.createDataFrame([(t, None, t) for t in ticks], SLICE_BOUNDS).write.mode(
        "append"
    ).parquet(folder)


def test_windows_rank_with_their_own_cuisine_count(spark, scratch_dir):
    land_reviews(spark, f"{scratch_dir}/in", WINDOW_FEED)
    land_clock(spark, f"{scratch_dir}/clock", range(5))
    run_until_caught_up(
        pipelines.rank_windows(
            stream_reviews(spark, f"{scratch_dir}/in"),
            stream_slice_clock(spark, f"{scratch_dir}/clock"),
            f"{scratch_dir}/out",
            f"{scratch_dir}/ck",
            length=2,
            slide=1,
        )
    )
    got = sorted(
        (r.end_step, r.cuisine) for r in spark.read.parquet(f"{scratch_dir}/out").collect()
    )
    assert got == [(0, "a"), (1, "a"), (2, "a"), (3, "b")]


def test_trailing_cuisine_count_sums_earlier_windows(spark):
    data = [("1", "n", "x", c, 0, "Positive", 1, s, None) for c, s in WINDOW_FEED]
    per_window = stats.scope_totals(
        windows.window_stats(spark.createDataFrame(data, REVIEWS), 2, 1, last_step=3),
        ["end_step"],
    )
    out = windows.trailing_sum(per_window, "cuisine_count", 2, "trailing")
    got = sorted((r.end_step, r.cuisine_count, r.trailing) for r in out.collect())
    assert got == [(0, 2, 2), (1, 2, 4), (2, 1, 3), (3, 2, 3)]


def test_restart_reads_only_new_files_and_steps_stay_whole(spark, scratch_dir):
    land_reviews(spark, f"{scratch_dir}/in", [("a", 0), ("a", 0), ("b", 0), ("a", 1)])
    land_clock(spark, f"{scratch_dir}/clock", [0, 1])
    args = dict(path=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/ck")
    run_until_caught_up(
        pipelines.rank_steps(
            stream_reviews(spark, f"{scratch_dir}/in"),
            stream_slice_clock(spark, f"{scratch_dir}/clock"),
            **args,
        )
    )
    first = spark.read.parquet(args["path"]).collect()
    # Step 1 is still open: more of its rows arrive after the restart.
    land_reviews(spark, f"{scratch_dir}/in", [("a", 1), ("b", 1), ("b", 1), ("c", 2)])
    land_clock(spark, f"{scratch_dir}/clock", [2, 3])
    run_until_caught_up(
        pipelines.rank_steps(
            stream_reviews(spark, f"{scratch_dir}/in"),
            stream_slice_clock(spark, f"{scratch_dir}/clock"),
            **args,
        )
    )
    got = sorted(
        (r.step, r.cuisine, r.review_count) for r in spark.read.parquet(args["path"]).collect()
    )
    assert [(r.step, r.cuisine) for r in first] == [(0, "a")]
    assert got == [(0, "a", 2), (1, "a", 2), (1, "b", 2), (2, "c", 1)]


def test_json_files_are_read_once_across_a_restart(spark, scratch_dir):
    # Made-up review lines, some broken on purpose.
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    good = '{"restaurant_id":"1","cuisine":"%s","date":5,"evaluation":"Positive","points":%d}'
    parts = [
        {"r_00.json": f"{good % ('a', 1)}\n\n{good % ('a', 1)}\nnot json\n", "r_00.tmp": f"{good % ('z', 9)}\n"},
        {"r_01.json": f'{good % ("b", 2)}\r\n{{"points":1.5}}\n', "_SUCCESS": "", ".r_02.json": f"{good % ('z', 9)}\n"},
    ]
    for files in parts:
        for name, text in files.items():
            with open(f"{landing}/{name}", "w", encoding="utf-8") as file:
                file.write(text)
        run_until_caught_up(
            pipelines.ingest_reviews(
                stream_review_folder(spark, landing),
                f"{scratch_dir}/reviews",
                f"{scratch_dir}/quarantine",
                f"{scratch_dir}/ck",
            )
        )
    reviews = spark.read.parquet(f"{scratch_dir}/reviews").collect()
    assert sorted((r.file_name, r.step, r.cuisine, r.points) for r in reviews) == [
        ("r_00.json", 0, "a", 1),
        ("r_00.json", 0, "a", 1),
        ("r_01.json", 1, "b", 2),
    ]
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert sorted((r.file_name, r.value) for r in rejected) == [
        ("r_00.json", "not json"),
        ("r_01.json", '{"points":1.5}'),
    ]
    assert all(r.reason for r in rejected)


def test_retried_batch_replaces_its_partition(spark, scratch_dir):
    batch = spark.createDataFrame(
        [(3, "a", 5, 0, 5), (3, "b", 5, 0, 10), (4, "a", 1, 0, 1)],
        "step bigint, cuisine string, review_count bigint, negative_count bigint, net_points bigint",
    )
    handler = RankClosedWindows(f"{scratch_dir}/out", "step")
    handler(batch, 7)
    handler(batch, 7)
    rows = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert sorted((r.step, r.cuisine) for r in rows) == [(3, "a"), (3, "b"), (4, "a")]


def test_pacing_files_one_per_batch_gives_the_same_steps(spark, scratch_dir):
    # The clock must not run ahead of the data: its closing tick lands only
    # after the paced backlog has been read.
    feed = [("a", 0), ("b", 0), ("a", 0), ("a", 1), ("c", 1), ("b", 2), ("b", 2), ("a", 2)]
    for part in (feed[:2], feed[2:3], feed[3:5], feed[5:]):
        land_reviews(spark, f"{scratch_dir}/in", part)
    results = []
    for pace in (None, 1):
        clock, out, ck = (f"{scratch_dir}/{x}{pace}" for x in ("clock", "out", "ck"))
        os.makedirs(clock)
        for ticks in ([], [3]):
            land_clock(spark, clock, ticks)
            run_until_caught_up(
                pipelines.rank_steps(
                    stream_reviews(spark, f"{scratch_dir}/in", max_files_per_trigger=pace),
                    stream_slice_clock(spark, clock),
                    out,
                    ck,
                )
            )
        results.append(sorted(tuple(r) for r in spark.read.parquet(out).collect()))
    assert results[0] == results[1]
    assert sorted({r[-1] for r in results[0]}) == [0, 1, 2]


def staged_tables(spark, folder, steps):
    """A review table with one file for each step, in order, and its bounds."""
    spark.createDataFrame([], REVIEWS).write.parquet(f"{folder}/reviews.parquet")
    for step in steps:
        rows = [("a", step), ("a", step), ("b", step)]
        land_reviews(spark, f"{folder}/reviews.parquet", rows)
    land_clock(spark, f"{folder}/slice_bounds.parquet", range(17))
    return folder


@pytest.mark.parametrize("files", [1, 4, 100])
def test_every_step_is_ranked_however_files_are_paced(spark, scratch_dir, files):
    folder = staged_tables(spark, scratch_dir, range(8))
    ranked = streams.rank_cuisines_per_batch(spark, folder, files_per_batch=files)
    assert sorted((r.step, r.cuisine, r.review_count) for r in ranked.collect()) == [
        (step, "a", 2) for step in range(8)
    ]


CLOCKED_JOBS = [
    streams.rank_cuisines_per_batch, streams.preview_top10, streams.export_batch_ranking_text, streams.rank_cuisines_per_window,
    streams.rank_cuisines_per_sliding_window, streams.rank_cuisines_per_window_late_rows, streams.stream_batch_stats,
    streams.stream_tumbling_stats, streams.stream_sliding_stats, streams.stream_count_by_window,
]


@pytest.fixture(scope="module")
def mixed_files(spark, tmp_path_factory):
    """Reviews in three files, each of which holds every step, the last ones first."""
    folder = str(tmp_path_factory.mktemp("mixed"))
    for i in range(3):
        data = [("1", "n", "x", "ab"[(s + i) % 2], 10 * s, "Positive", i, s, None) for s in reversed(range(16))]
        spark.createDataFrame(data, REVIEWS).coalesce(1).write.mode("append").parquet(f"{folder}/reviews.parquet")
    bounds = [(i, None, 10 * i) for i in range(17)]
    spark.createDataFrame(bounds, SLICE_BOUNDS).write.parquet(f"{folder}/slice_bounds.parquet")
    return folder


@pytest.mark.parametrize("job", CLOCKED_JOBS, ids=lambda f: f.__name__)
def test_files_may_mix_steps_and_be_paced_at_will(spark, mixed_files, job):
    at_once, *paced = [sorted(map(tuple, job(spark, mixed_files, files_per_batch=n).collect())) for n in (None, 1, 2)]
    assert at_once and all(rows == at_once for rows in paced)


def test_stats_counts_and_previews_by_hand(spark, scratch_dir):
    # Step 0 has 13 cuisines with one review each, step 5 two reviews of one.
    feed = [(f"c{i:02}", 0) for i in range(13)] + [("a", 5), ("a", 5)]
    spark.createDataFrame([], REVIEWS).write.parquet(f"{scratch_dir}/reviews.parquet")
    land_reviews(spark, f"{scratch_dir}/reviews.parquet", feed)
    no_points = spark.createDataFrame([("1", "n", "x", "a", 0, "Negative", None, 5, None)], REVIEWS)
    no_points.write.mode("append").parquet(f"{scratch_dir}/reviews.parquet")
    land_clock(spark, f"{scratch_dir}/slice_bounds.parquet", range(17))
    shown = streams.preview_top10(spark, scratch_dir).collect()
    assert sorted((r.step, r["rank"], r.cuisine) for r in shown) == [
        *((0, i + 1, f"c{i:02}") for i in range(10)), (5, 1, "a"),
    ]
    found = streams.stream_batch_stats(spark, scratch_dir).where("step = 5").collect()
    assert [(r.cuisine, r.review_count, r.negative_count, r.net_points) for r in found] == [("a", 2, 0, 2)]
    rows = streams.stream_count_by_window(spark, scratch_dir).collect()
    assert sorted(tuple(r) for r in rows) == [(3, 13), (7, 3)]


@pytest.mark.parametrize("files", [1, 100])
def test_late_reviews_count_until_their_window_closes(spark, scratch_dir, files):
    bounds = spark.createDataFrame([(i, None, 10 * i) for i in range(5)], SLICE_BOUNDS)
    # (cuisine, date, step): windows of two slices that wait for one more step.
    feed = [
        [("a", 0, 0), ("a", 40, 0)],  # 40 is out of range
        [("a", 19, 1), ("b", 20, 1)],  # b's date lies ahead of its step
        [("a", 5, 2), ("b", 25, 2)],  # a is one step late
        [("c", 5, 3), ("b", 39, 3)],  # c comes after its window has closed
        [("b", 30, 4), ("d", 30, 4)],
    ]
    for rows in feed:
        data = [("1", "n", "x", c, d, "Positive", 1, s, None) for c, d, s in rows]
        spark.createDataFrame(data, REVIEWS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    observed = run_to_end(
        lambda clock, wait: pipelines.rank_dated_windows(
            stream_reviews(spark, f"{scratch_dir}/in", max_files_per_trigger=files),
            bounds,
            clock,
            f"{scratch_dir}/out",
            f"{scratch_dir}/ck",
            length=2,
            slide=2,
            disorder_steps=wait,
        ),
        bounds,
        f"{scratch_dir}/clock",
        delay_steps=1,
    )
    rows = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert sorted((r.end_step, r.cuisine, r.review_count) for r in rows) == [(1, "a", 3), (3, "b", 4)]
    assert observed["too_late"] == 1


def test_late_rows_are_noticed_after_many_batches(spark, scratch_dir):
    """The query itself only remembers its last batch here."""
    for step in (9, 2, 10, 11, 12):
        land_reviews(spark, f"{scratch_dir}/in", [("a", step)])
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        stream = stream_reviews(spark, f"{scratch_dir}/in", max_files_per_trigger=1)
        query = pipelines.rank_steps(stream, None, f"{scratch_dir}/out", f"{scratch_dir}/ck")
        with pytest.raises(LateRowsDropped):
            run_until_caught_up(query)
        assert not any(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_dropped_late_rows_are_an_error(spark, scratch_dir):
    land_reviews(spark, f"{scratch_dir}/in", [("a", 9)])
    land_clock(spark, f"{scratch_dir}/clock", [])
    for step in (None, 2):
        if step is not None:
            land_reviews(spark, f"{scratch_dir}/in", [("a", step)])
        query = pipelines.rank_steps(
            stream_reviews(spark, f"{scratch_dir}/in"),
            stream_slice_clock(spark, f"{scratch_dir}/clock"),
            f"{scratch_dir}/out",
            f"{scratch_dir}/ck",
        )
        if step is None:
            run_until_caught_up(query)
        else:
            with pytest.raises(LateRowsDropped):
                run_until_caught_up(query)


def test_empty_tables_give_typed_empty_results(spark, scratch_dir):
    folder = staged_tables(spark, scratch_dir, [])
    for job, scope in (
        (streams.rank_cuisines_per_batch, "step"),
        (streams.rank_cuisines_per_window, "end_step"),
        (streams.stream_batch_stats, "step"),
    ):
        result = job(spark, folder)
        assert dict(result.dtypes)[scope] == "bigint"
        assert result.count() == 0


def test_text_export_consolidates_in_step_order(spark, scratch_dir):
    handler = RankClosedWindows(f"{scratch_dir}/out", "step", text_path=f"{scratch_dir}/text")
    columns = "step bigint, cuisine string, review_count bigint, negative_count bigint, net_points bigint"
    for batch in ([(s, "a", 1, 0, s) for s in range(12)], [(3, "b", 1, 0, 5)], [(3, "b", 1, 0, 5)]):
        handler(spark.createDataFrame(batch, columns), 0)
    lines = spark.read.text(f"{scratch_dir}/text", recursiveFileLookup=True).select(
        F.regexp_extract("_metadata.file_path", "(step=[0-9]+)", 1).alias("batch_dir"),
        F.lit("part-00000").alias("file_name"),
        F.concat("value", F.lit("\n")).alias("content"),
    )
    found = {r.batch_dir: (r.time_step, r.line) for r in numbered_lines(lines).collect()}
    assert [found[f"step={s}"][0] for s in range(12)] == list(range(1, 13))
    assert found["step=3"][1].startswith("('b'")


def test_clock_ticks_rank_what_arrived_in_each(spark, scratch_dir):
    land_reviews(spark, f"{scratch_dir}/in", [("a", 0), ("b", 5)])
    query = pipelines.rank_micro_batches(
        stream_reviews(spark, f"{scratch_dir}/in"),
        f"{scratch_dir}/out",
        f"{scratch_dir}/ck",
        trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
        land_reviews(spark, f"{scratch_dir}/in", [("c", 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert sorted((r.batch_id, r.cuisine) for r in rows) == [(0, "a"), (0, "b"), (1, "c")]
