"""From raw documents to packed training sequences, in stages.

Each stage works on all documents that the one before it kept.  ``run`` writes
every stage's result as Parquet to the shared checkpoint folder and reads it
again, so a lost executor or a restart never reaches back past one stage.

Documents may have further columns of any name; all stages but the last return
them unchanged.  A null text counts as an empty one, and without documents every
stage returns none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.contamination import find_contamination
from platewise.llm.jobs import table
from platewise.llm.packing import pack_documents
from platewise.llm.quality import fit_quality, score_quality
from platewise.llm.similar_sets import similar_classes
from platewise.llm.toxicity import fit_toxicity, score_toxicity
from platewise.session import run_folder


def whole(docs: DataFrame) -> DataFrame:
    """Each document's other columns as one value beside its text, so that none of them
    can be taken for one that an operator adds."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("document"), "text")


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return found.select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return unpacked(score_toxicity(whole(docs), model).where("toxicity < 0.5"), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of at least middling quality."""
    return unpacked(score_quality(whole(docs), fit_quality(docs)).where("quality >= 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id.  Documents
    without words are no one's duplicate.  Ids may be null or repeated, so every row is
    known by its place in ``docs``.  These are stored documents, whose rows have the same
    places each time they are read."""
    numbered = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    groups = similar_classes(numbered, key="row", text="document.text", shingle_words=5, percent=80)
    doc_id = F.col("document.doc_id")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")
    first = groups.join(numbered.select("row", order.alias("order")), "row").groupBy("component_id").agg(F.min("order").alias("order"))
    return numbered.join(first.select("order.row"), "row", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items too."""
    found = find_contamination(whole(docs), table(spark, sf_dir, "benchmark"))
    return unpacked(found.where("n_hit = 0 or 20 * n_hit < n_words"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
