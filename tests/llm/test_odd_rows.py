"""Every corpus job takes odd rows: nulls, empty and very long texts, repeated rows,
extra columns named like its own, and tables without rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platewise.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"
#: Names that the jobs use for columns of their own, and one in another case.
CLASHING = (
    "Toxicity", "quality", "votes", "n_words", "n_hit", "item_ids", "n_shingles", "component_id", "set", "id", "x",
    "shard", "slot", "piece", "length", "rank", "lower", "shingles", "fingerprint", "run", "digest", "node", "host", "rule", "phrase", "words", "secrets",
)
LONG = "a long text goes on and on " * 20_000
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
TEXTS = [None, "", " \n ", "word", "é \U0001f600", LONG, LONG, WORDS, WORDS, "!" * 500, None]
DOCUMENT_JOBS = [
    jobs.licensed_documents, jobs.rated_documents, jobs.similar_documents, jobs.toxic_documents,
    jobs.contaminated_documents, jobs.fingerprinted_documents, jobs.sharded_documents, jobs.packed_documents, jobs.secret_documents,
]
PAGE_JOBS = [jobs.judge_pages, jobs.archived_pages]


def with_clashes(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING})


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    rows = [(i, text, None, None, None) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[3], rows[7]], DOCUMENTS)
    pages = [(1, None, None), (2, "no address", ""), (3, "http://", "x"), (3, "http://", "x"), (4, "http://a.net/es/", LONG)]
    with_clashes(docs).write.parquet(f"{folder}/documents.parquet")
    with_clashes(spark.createDataFrame(pages, PAGES)).write.parquet(f"{folder}/pages.parquet")
    labels = [(3, None, 1), (4, 1, None), (7, 1, 0), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("a", None), (None, WORDS), ("b", ""), ("c", WORDS), ("c", WORDS)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_folder(spark, odd_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in os.listdir(odd_folder):
        spark.read.parquet(f"{odd_folder}/{name}").limit(0).write.parquet(f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("job", DOCUMENT_JOBS + PAGE_JOBS, ids=lambda f: f.__name__)
def test_every_odd_row_has_its_result(spark, odd_folder, job):
    found = job(spark, odd_folder)
    key = found.columns[0]
    got = sorted(r[0] for r in found.select(key).collect())
    if job is jobs.licensed_documents:
        assert got == []
    elif job in PAGE_JOBS:
        assert got == [1, 2, 3, 3, 4]
    elif job is jobs.packed_documents:  # long texts are cut into pieces
        assert sorted(set(got)) == list(range(len(TEXTS)))
        assert got.count(3) == 2 and got.count(0) == 1
    else:
        assert got == sorted([*range(len(TEXTS)), 3, 7])


@pytest.mark.parametrize("job", DOCUMENT_JOBS + PAGE_JOBS, ids=lambda f: f.__name__)
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_odd_rows_have_defined_values(spark, odd_folder):
    same = {r.doc_id: r for r in jobs.similar_documents(spark, odd_folder).collect()}
    assert [same[i].component_id for i in range(len(TEXTS))] == [0, 1, 2, 3, 4, 5, 5, 7, 7, 9, 10]
    assert [same[i].n_shingles for i in (0, 1, 2, 3)] == [0, 0, 0, 1]
    shared = {r.doc_id: r for r in jobs.contaminated_documents(spark, odd_folder).collect()}
    assert [i for i, r in shared.items() if r.contaminated] == [7, 8]
    assert (shared[7].n_words, shared[7].n_hit, shared[7].n_items) == (14, 14, 1)
    assert (shared[0].n_words, shared[0].n_hit) == (0, 0)


@pytest.mark.parametrize("folder", ["odd_folder", "empty_folder"])
def test_stages_keep_the_columns_of_odd_documents(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = jobs.table(spark, folder, "documents")
    before = sorted({r[0] for r in docs.select("doc_id").collect()})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names, name
        assert {r[0] for r in kept.select("doc_id").collect()} <= set(before)
        extra = kept.select(F.array_distinct(F.array(*CLASHING)).alias("values")).distinct().collect()
        assert [r["values"] for r in extra] in ([], [["extra"]]), name
    name, pack = corpus_pipeline.STAGES[-1]
    assert sorted({r[0] for r in pack(spark, docs, folder).select("doc_id").collect()}) == before


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(4, one), (1, one), (1, one), (None, one), (None, two), (None, two), (2, three), (2, one), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (None, two), (2, three), (3, None), (3, None)], key=str)
