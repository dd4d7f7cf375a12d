"""Ranking rules on small hand-built review sets."""

from __future__ import annotations

import ast

from pyspark.sql import functions as F

from platewise.operators.positions import with_positions
from platewise.operators.ranking import rank_cuisines, rank_stats
from platewise.operators.stats import cuisine_stats
from platewise.plans.batch import export_ranking_text, ranking_text_lines
from platewise.schemas import REVIEWS


def reviews_df(spark, rows):
    """rows: (cuisine, evaluation, points[, step]) tuples."""
    full = [
        ("1", "n", "b", r[0], 0, r[1], r[2], r[3] if len(r) > 3 else 0, None)
        for r in rows
    ]
    return spark.createDataFrame(full, REVIEWS)


def threshold_rows():
    """60 reviews over 6 cuisines: mean 10, one cuisine exactly at 10 %
    negative, two tied, one too negative, one with too few reviews."""
    spec = {
        "Thai": [(11, "Positive", 10), (1, "Negative", 20)],
        "Greek": [(9, "Positive", 12), (1, "Negative", 18)],
        "Cafe": [(10, "Positive", 5)],
        "Deli": [(10, "Positive", 5)],
        "Pizza": [(12, "Positive", 9), (4, "Negative", 15)],
        "Tapas": [(2, "Positive", 13)],
    }
    return [(c, e, p) for c, parts in spec.items() for n, e, p in parts for _ in range(n)]


def test_strict_rule_drops_exactly_ten_percent(spark):
    out = rank_cuisines(reviews_df(spark, threshold_rows())).orderBy("rank").collect()
    assert [r.cuisine for r in out] == ["Thai", "Cafe", "Deli"]
    assert [tuple(r)[1:] for r in out][0] == (12, 1, 90, 7.5, 1)


def test_inclusive_rule_keeps_exactly_ten_percent(spark):
    out = rank_cuisines(reviews_df(spark, threshold_rows()), inclusive=True)
    assert [r.cuisine for r in out.orderBy("rank").collect()] == ["Greek", "Thai", "Cafe", "Deli"]


def test_every_negative_review_subtracts_whatever_its_position(spark):
    rows = [("X", "Negative", 20), ("X", "Positive", 10), ("X", "Negative", 5)]
    for order in (rows, rows[::-1], rows[1:] + rows[:1]):
        for parts in (1, 2, 3):
            df = reviews_df(spark, order).repartition(parts)
            got = cuisine_stats(df).collect()
            assert [tuple(r) for r in got] == [("X", 3, 2, -15)]


def test_null_and_odd_labels_are_not_negative_and_null_points_are_left_out(spark):
    rows = [
        ("A", None, 4),
        ("A", "negative", 4),
        ("A", "Negative ", 4),
        ("A", "Negative", 4),
        ("A", "Positive", None),
        (None, "Positive", 1),
        (None, "Negative", 2),
    ]
    got = {r.cuisine: tuple(r)[1:] for r in cuisine_stats(reviews_df(spark, rows)).collect()}
    assert got == {"A": (4, 1, 8), None: (2, 1, -1)}


def test_small_sample_is_dropped_for_too_few_reviews(spark):
    # One cuisine of one review among 37 groups and 253 reviews: the mean is
    # about 6.8 reviews, so it cannot pass.
    stats = spark.createDataFrame(
        [("Thai", 1, 0, 9)] + [(f"c{i}", 7, 0, 7) for i in range(36)],
        "cuisine string, review_count bigint, negative_count bigint, net_points bigint",
    )
    out = rank_stats(stats, inclusive=True)
    assert out.where(F.col("cuisine") == "Thai").count() == 0


def test_positions_follow_dates_and_then_every_other_column(spark):
    rows = [("b", 5), (None, 5), ("a", 9), ("a", 5), ("a", 5), ("z", None)]
    df = spark.createDataFrame(rows, "name string, date long").repartition(3)
    found = with_positions(df, ["date", "name"]).orderBy("pos").collect()
    assert [tuple(r) for r in found] == [
        ("z", None, 1), (None, 5, 2), ("a", 5, 3), ("a", 5, 4), ("b", 5, 5), ("a", 9, 6),
    ]


def test_empty_input_gives_empty_ranking(spark):
    out = rank_cuisines(reviews_df(spark, []))
    assert out.count() == 0
    assert out.columns == [
        "cuisine", "review_count", "negative_count", "net_points", "avg_points", "rank",
    ]


def test_result_does_not_depend_on_partitioning(spark, data_root):
    df = spark.read.schema(REVIEWS).parquet(f"{data_root}/odd/reviews.parquet")
    one = sorted(map(tuple, rank_cuisines(df.coalesce(1)).collect()))
    many = sorted(map(tuple, rank_cuisines(df.repartition(13)).collect()))
    assert one == many and one


def test_tuple_text_reads_back(spark, scratch_dir):
    rows = threshold_rows() + [(None, "Positive", 50)] * 20
    ranking = rank_cuisines(reviews_df(spark, rows))
    lines = export_ranking_text(ranking, f"{scratch_dir}/text")
    parsed = [ast.literal_eval(r.line) for r in lines.orderBy("line_no").collect()]
    expected = [
        (r.cuisine, (r.review_count, r.negative_count, r.net_points, r.avg_points))
        for r in ranking.orderBy("rank").collect()
    ]
    assert parsed == expected and parsed[0][0] is None
    written = [r.value for r in spark.read.text(f"{scratch_dir}/text").collect()]
    assert sorted(written) == sorted(r.line for r in ranking_text_lines(ranking).collect())


def test_rank_plan_is_one_scan_without_python(spark, data_root):
    df = spark.read.schema(REVIEWS).parquet(f"{data_root}/sf0.001/reviews.parquet")
    plan = rank_cuisines(df)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert plan.count("FileScan parquet") == 1
