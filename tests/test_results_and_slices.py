"""Result consolidation and time-slice files on hand-built inputs."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from platewise.operators.results import non_empty_batches, numbered_lines
from platewise.plans.consolidate import compact_results, consolidate_results
from platewise.plans.prepare import prepare_reviews, write_time_slices
from platewise.schemas import BATCH_OUTPUTS, RESTAURANTS, REVIEWS, SLICE_BOUNDS
from platewise.sources.tables import read_result_tree


def outputs_df(spark):
    files = [
        ("-3000", "part-00000", ""),
        ("-3000", "_SUCCESS", ""),
        ("-6000", "part-00001", "y\n"),
        ("-6000", "part-00000", "x\ny\n"),
        ("-6000", "solution.txt", "stale\n"),
        ("-9000", "_SUCCESS", ""),
        ("-12000", "part-00000", "z"),
    ]
    return spark.createDataFrame([(b, f, c, None) for b, f, c in files], BATCH_OUTPUTS)


def test_batches_are_numbered_by_value_and_empty_ones_dropped(spark, scratch_dir):
    rows = consolidate_results(outputs_df(spark), f"{scratch_dir}/merged")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (1, "-6000", 1, "x"),
        (1, "-6000", 2, "y"),
        (1, "-6000", 3, "y"),
        (2, "-12000", 1, "z"),
    ]
    merged = sorted(glob.glob(f"{scratch_dir}/merged/time_step=1/part-*"))
    text = "".join(open(p).read() for p in merged)
    assert text == "x\ny\ny\n"


def test_compact_batches_keep_every_line_in_order(spark, scratch_dir):
    rows = compact_results(outputs_df(spark), f"{scratch_dir}/compact")
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("-12000", 1, "z"), ("-6000", 1, "x"), ("-6000", 2, "y"), ("-6000", 3, "y"),
    ]
    assert sorted(p.split("/")[-1] for p in glob.glob(f"{scratch_dir}/compact/batch_dir=*")) == [
        "batch_dir=-12000", "batch_dir=-6000",
    ]


def test_result_tree_reader_feeds_the_same_lines(spark, scratch_dir):
    root = f"{scratch_dir}/results"
    for batch, name, content in [("-6000", "part-00000", "x\ny\n"), ("-6000", "part-00001", "y\n"), ("-3000", "part-00000", "")]:
        import os

        os.makedirs(f"{root}/{batch}", exist_ok=True)
        with open(f"{root}/{batch}/{name}", "w") as fh:
            fh.write(content)
    tree = read_result_tree(spark, root)
    lines = numbered_lines(tree)
    assert sorted(tuple(r) for r in lines.collect()) == [
        (1, "-6000", 1, "x"), (1, "-6000", 2, "y"), (1, "-6000", 3, "y"),
    ]
    assert [tuple(r) for r in non_empty_batches(tree).collect()] == [("-6000", 3)]


def bounds_df(spark):
    starts = [0, 100, 200, 300]
    return spark.createDataFrame([(i, None, s) for i, s in enumerate(starts)], SLICE_BOUNDS)


def test_time_slices_are_written_in_date_order(spark, scratch_dir):
    rows = [
        ("r", None, None, "Thai", d, "Positive", p, 9, None)
        for d, p in [(250, 1), (0, 2), (99, 3), (100, 4), (300, 5), (-1, 6), (250, 0), (150, None)]
    ]
    df = spark.createDataFrame(rows, REVIEWS).repartition(3)
    out = write_time_slices(df, bounds_df(spark), f"{scratch_dir}/slices")
    got = sorted((r.step, r.pos, json.loads(r.line)["points"]) for r in out.collect())
    assert got == [(0, 1, 2), (0, 2, 3), (1, 1, 4), (1, 2, None), (2, 1, 0), (2, 2, 1)]
    for step, points in {0: [2, 3], 1: [4, None], 2: [0, 1]}.items():
        files = sorted(glob.glob(f"{scratch_dir}/slices/step={step}/part-*"))
        lines = [json.loads(x) for p in files for x in open(p).read().splitlines()]
        assert [x["points"] for x in lines] == points
        assert all(len(x) == 7 for x in lines)


def test_time_slices_can_be_compressed(spark, scratch_dir):
    rows = [(f"r{i % 7}", "n", "b", "Thai", i % 300, "Positive", i, 9, None) for i in range(3000)]
    df = spark.createDataFrame(rows, REVIEWS)
    write_time_slices(df, bounds_df(spark), f"{scratch_dir}/plain")
    write_time_slices(df, bounds_df(spark), f"{scratch_dir}/small", compression="gzip")
    size = {k: sum(map(os.path.getsize, glob.glob(f"{scratch_dir}/{k}/step=*/part-*"))) for k in ("plain", "small")}
    assert 4 * size["small"] < size["plain"]
    plain, small = ([tuple(r) for r in spark.read.text(f"{scratch_dir}/{k}").orderBy("step", "value").collect()] for k in size)
    assert small == plain and len(plain) == 3000


def test_prepare_keeps_exact_grades_in_range(spark, scratch_dir):
    import datetime as dt

    utc = dt.timezone.utc

    def ts(s):
        return dt.datetime.fromtimestamp(s, utc)

    docs = [
        ("1", "Lotus", "North", "Thai", None, [(ts(150), "B", 20), (ts(50), "A", 9), (ts(300), "C", 40)]),
        ("2", "Bean", "South", "Café", None, [(ts(-1), "A", 1), (ts(299), "A", 5), (ts(300), "A", 2), (ts(120), "a", 3), (ts(130), None, 3)]),
        ("3", "Empty", "East", "Deli", None, []),
        ("4", "Absent", "West", "Deli", None, None),
    ]
    restaurants = spark.createDataFrame(docs, RESTAURANTS).select(
        "restaurant_id", "name", "borough", "cuisine", "grades"
    )
    out = prepare_reviews(restaurants, bounds_df(spark), f"{scratch_dir}/prep")
    got = [
        (r.cuisine, r.date, r.evaluation, r.points, r.step, r.file_label, r.pos)
        for r in out.orderBy("pos").collect()
    ]
    assert got == [
        ("Thai", 50, "Positive", 9, 0, "my_file_0.json", 1),
        ("Thai", 150, "Negative", 20, 1, "my_file_1.json", 2),
        ("Café", 299, "Positive", 5, 2, "my_file_2.json", 3),
    ]
    assert sorted(p.split("/")[-1] for p in glob.glob(f"{scratch_dir}/prep/step=*")) == [
        "step=0", "step=1", "step=2",
    ]
    assert out.where(F.col("points").isNull()).count() == 0
