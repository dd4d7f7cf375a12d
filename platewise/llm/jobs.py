"""Ready-to-run corpus jobs: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the tables as ``<name>.parquet``: ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.collocations import find_collocations
from platewise.llm.contamination import find_contamination
from platewise.llm.fingerprints import neighbour_fingerprints
from platewise.llm.licenses import find_licenses
from platewise.llm.packing import pack_documents
from platewise.llm.quality import fit_quality, score_quality
from platewise.llm.secrets import SHAPES, find_secrets
from platewise.llm.sharding import assign_shards, shard_of
from platewise.llm.similar_sets import similar_classes
from platewise.llm.toxicity import fit_toxicity, score_toxicity
from platewise.llm.url_filters import Rule, filter_pages
from platewise.llm.warc import capture_index, write_archives
from platewise.session import run_folder

#: Which sites' pages the corpus takes.
SITE_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)
SHARDS = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates: texts linked by a Jaccard
    similarity of at least 0.85 between their sets of 4-word shingles."""
    docs = table(spark, data_dir, "documents")
    return similar_classes(docs, shingle_words=4, percent=85)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, fitting rule and verdict."""
    return filter_pages(table(spark, data_dir, "pages"), SITE_RULES)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices that documents hold, with how much of each is there."""
    return find_licenses(table(spark, data_dir, "documents"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality from 0 to 1, and whether it is good enough to keep."""
    docs = table(spark, data_dir, "documents")
    rated = score_quality(docs, fit_quality(docs), keep=["doc_id"])
    return rated.withColumn("good", F.col("quality") >= 0.5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the captures found there."""
    archives = run_folder(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), archives)
    return capture_index(spark, archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "timestamp"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity.  A fifth of the documents, by a checksum of their
    ids, is held out: their labels are not learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    score = F.col("toxicity")
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in benchmark items.

    A document counts as contaminated when passages of 13 words or more that it
    shares with items make up at least a twentieth of its words.
    """
    found = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint beside that of its text after an edit."""
    return neighbour_fingerprints(table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and its slot there; ``grown_shard`` is where it would
    be with one more shard."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(docs, "doc_id", [1.0] * SHARDS, slot="slot")
    grown = shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, data_dir, "documents"), tokenizer)


def secret_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each known shape each document holds, and where all its
    secrets lie, as kind:start:end."""
    found = find_secrets(table(spark, data_dir, "documents"), keep=["doc_id"])

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda x: x["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in SHAPES],
        F.sha2(listed(of_kinds(*SHAPES)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of 2 to 4 words that most belong together."""
    return find_collocations(table(spark, data_dir, "documents"))
