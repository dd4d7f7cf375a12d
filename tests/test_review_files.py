"""Review-file lines: validation, quarantine, parsing and folder reading."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from platewise.functions.json_lines import encode_review, parsed_review
from platewise.jobs import reviews
from platewise.schemas import REVIEW_COLUMNS, REVIEW_LINES, REVIEWS
from platewise.sources.review_files import (
    classify_lines,
    invalid_lines,
    parse_lines,
    read_review_folder,
    valid_reviews_from_lines,
)

# Made-up review lines, including deliberately broken ones.
GOOD = '{"restaurant_id": "1", "name": "Lotus", "borough": "North", "cuisine": "Thai", "date": 5, "evaluation": "Positive", "points": 9}'
LINES = [
    ("a_00.json", 1, GOOD),
    ("a_00.json", 2, "{oops"),
    ("a_00.json", 3, '{"cuisine": "Thai", "points": 1.5}'),
    ("a_00.json", 4, '{"cuisine": "Thai", "points": "3"}'),
    ("a_00.json", 5, '{"cuisine": "Thai", "points": null}'),
    ("a_00.json", 6, '{"cuisine": "Thai"}'),
    ("a_00.json", 7, ""),
    ("a_00.json", 8, "  \r"),
    ("a_00.json", 9, '{"cuisine": "Caf\\u00e9", "evaluation": "negative", "points": 2, "extra": [1, 2]}\r'),
    ("a_00.json", 10, '{"points": 4}'),
    ("a_00.json", 11, "[1, 2]"),
    ("a_00.json", 12, GOOD),
    ("a_00.json.tmp", 1, GOOD),
    ("_SUCCESS", 1, ""),
]


def lines_df(spark):
    return spark.createDataFrame([(f, n, None, v) for f, n, v in LINES], REVIEW_LINES)


def test_valid_lines_and_reasons(spark):
    classified = classify_lines(lines_df(spark))
    valid = valid_reviews_from_lines(classified).orderBy("line_no").collect()
    assert [r.line_no for r in valid] == [1, 9, 10, 12]
    assert valid[1].cuisine == "Café" and valid[1].evaluation == "negative"
    assert valid[2].cuisine is None and valid[2].points == 4
    reasons = {r.line_no: r.reason for r in invalid_lines(classified).collect()}
    assert reasons == {
        2: "malformed",
        3: "points_not_integer",
        4: "points_not_integer",
        5: "points_missing",
        6: "points_missing",
        11: "malformed",
    }
    json_lines = [x for x in LINES if x[0].endswith(".json")]
    assert len(valid) + len(reasons) + 2 == len(json_lines)


def test_parse_keeps_every_line(spark):
    parsed = {(r.file_name, r.line_no): r for r in parse_lines(lines_df(spark)).collect()}
    assert len(parsed) == len(LINES)
    assert parsed[("a_00.json", 2)].ok is False and parsed[("a_00.json", 2)].cuisine is None
    assert parsed[("a_00.json", 3)].ok is True and parsed[("a_00.json", 3)].points is None
    assert parsed[("a_00.json", 7)].ok is False
    assert parsed[("a_00.json.tmp", 1)].points == 9


def test_encoded_line_decodes_to_the_row_with_nulls(spark):
    rows = [
        ("1", None, "North", "Café", 7, None, None, 0, None),
        ("2", 'Quote " and \\ back', None, None, None, "Negative", -1, 1, None),
    ]
    df = spark.createDataFrame(rows, REVIEWS).withColumn("line", encode_review())
    for r in df.collect():
        decoded = json.loads(r.line)
        assert list(decoded) == REVIEW_COLUMNS
        assert tuple(decoded.values()) == tuple(r[c] for c in REVIEW_COLUMNS)
    back = df.select(parsed_review("line").alias("p")).select("p.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        (tuple(r[:7]) for r in rows), key=str
    )


def test_folder_reader_numbers_lines_and_ignores_other_files(spark, scratch_dir):
    folder = f"{scratch_dir}/feed"
    os.makedirs(folder)
    big = [f'{{"cuisine": "c{i % 7}", "points": {i}}}' for i in range(20000)]
    files = {"r_00.json": big, "r_01.json": ["", GOOD, "{oops"]}
    for name, content in files.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("\n".join(content) + "\n")
    for name in ("r_02.json.tmp", ".r_00.json.crc", "_SUCCESS"):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(GOOD + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_review_folder(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    seen = {(r.file_name, r.line_no): r.value for r in got}
    expected = {
        (name, i + 1): value for name, content in files.items() for i, value in enumerate(content)
    }
    assert seen == expected


def test_lines_of_the_stored_table_split_evenly(spark, data_root):
    lines = spark.read.schema(REVIEW_LINES).parquet(f"{data_root}/odd/review_lines.parquet")
    classified = classify_lines(lines)
    n_json = lines.where(F.col("file_name").endswith(".json")).count()
    n_blank = lines.where(
        F.col("file_name").endswith(".json") & F.col("value").rlike(r"^\s*$")
    ).count()
    assert (
        valid_reviews_from_lines(classified).count() + invalid_lines(classified).count() + n_blank
        == n_json
    )


# Lines made up for the test: none of them is one JSON object.
@pytest.mark.parametrize(
    "line",
    ['{"points":9} trailing', '{"points":1}{"points":2}', "{'points':9}", '{"points":9,"x":NaN}', "[{}]", "5"],
)
def test_only_one_json_object_is_a_review(spark, line):
    lines = spark.createDataFrame([("a_00.json", 1, None, line)], REVIEW_LINES)
    assert [r.reason for r in classify_lines(lines).collect()] == ["malformed"]


def test_date_range_reaches_the_scan(spark, data_root):
    plan = reviews.filter_date_range(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    pushed = re.search(r"PushedFilters: \[([^\n]*)", plan)[1]
    assert "GreaterThanOrEqual(date" in pushed and "LessThan(date" in pushed
