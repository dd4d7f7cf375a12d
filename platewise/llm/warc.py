"""WARC archives of web pages, and the index of their captures.

Pages are written as WARC 1.1 records by Spark's own writer, to whatever file
system the path names; a page whose payload was seen before becomes a revisit
record.  Reading an archive back gives its captures as a sorted run.  Runs are
merged by a tree of losers into histories ordered by address and time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
_RECORD = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURES = {
    "archive": pa.string(),
    "url_key": pa.string(),
    "timestamp": pa.string(),
    "id": pa.int64(),
    "record_type": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to": pa.int64(),
}
_SCHEMA = ", ".join(f"{k} {'long' if v == pa.int64() else 'string'}" for k, v in _CAPTURES.items())
_ORDER = ("url_key", "timestamp", "id")


def base32_sha1(text: Column) -> Column:
    """The SHA-1 digest as archives write it, without a prefix."""
    digits = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for every page into new gzipped archives at ``path``.

    Of pages with equal payloads, the one with the smallest key is the response
    that the others revisit.  A null payload is empty; a null url is replaced by
    the record's id; ``captured`` is the date of all captures.
    """
    source = pages.select(
        F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")
    ).withColumn("digest", base32_sha1(F.col("html")))
    first = source.groupBy("digest").agg(F.min("id").alias("first"))
    again = ~F.col("id").eqNullSafe(F.col("first"))
    name = F.concat(F.lit(_RECORD), F.coalesce(F.col("id").cast("string"), F.lit("")))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(CRLF + CRLF),
    )
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    original = F.concat(F.lit(f"WARC-Profile: {_REVISIT}{CRLF}WARC-Refers-To: <{_RECORD}"), F.col("first").cast("string"), F.lit(f">{CRLF}"))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "),
        F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{CRLF}WARC-Record-ID: <"),
        name,
        F.lit(f">{CRLF}WARC-Date: {captured}{CRLF}WARC-Target-URI: "),
        F.regexp_replace(F.coalesce(F.col("url"), name), r"[\x00-\x20\x7F]", "%20"),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit(CRLF),
        F.when(again, original).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(CRLF + CRLF),
    )
    records = source.join(first, "digest").select(F.concat(head, block, F.lit(CRLF)).alias("value"))
    records.write.option("lineSep", CRLF).option("compression", "gzip").option("maxRecordsPerFile", 20_000).text(path)


def url_key(url: str) -> str:
    """An address with its host's labels reversed, so that sites sort together."""
    host, rest = re.match(r"(?s)(?:.*?://)?([^/?#]*)([^#]*)", url).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + rest


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := file.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(record_id: str) -> int | None:
    number = record_id.strip("<>").removeprefix(_RECORD)
    return int(number) if number else None


def read_records(data: bytes) -> Iterator[dict]:
    """The records of a gzipped archive; a payload that does not have its digest
    is an error."""
    with gzip.open(io.BytesIO(data)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            head = _headers(file)
            block = io.BytesIO(file.read(int(head["content-length"])))
            block.readline()
            size = int(_headers(block)["content-length"])
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            payload = block.read()
            if head["warc-type"] == "response" and (
                len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
            ):
                raise ValueError(f"damaged payload in record {head['warc-record-id']}")
            refers = head.get("warc-refers-to")
            yield {
                "url_key": url_key(head["warc-target-uri"]),
                "timestamp": re.sub(r"\D", "", head["warc-date"]),
                "id": _page(head["warc-record-id"]),
                "record_type": head["warc-type"],
                "payload_bytes": size,
                "payload_digest": digest,
                "refers_to": _page(refers) if refers else None,
            }


def _rank(row: dict) -> tuple:
    return row["url_key"], row["timestamp"], row["id"] is not None, row["id"] or 0


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(_CAPTURES.items())))


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = [r | {"archive": path.as_py()} for r in read_records(content.as_py())]
            yield _batch(sorted(rows, key=_rank))


def merge_runs(runs: Iterable[Iterable[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a tree of losers.

    Each inner node holds the run that lost there; after the winner's next row
    comes in, only the matches on its path to the root are played again.
    """
    sources = [iter(run) for run in runs]
    count = len(sources)
    end = (True,)
    heads: list[dict | None] = [next(s, None) for s in sources]
    keys = [(False, _rank(h), i) if h else end for i, h in enumerate(heads)]
    winners = [0] * count + list(range(count))
    losers = [0] * max(1, count)
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    best = winners[1] if count > 1 else 0
    while count and heads[best] is not None:
        yield heads[best]
        heads[best] = head = next(sources[best], None)
        keys[best] = (False, _rank(head), best) if head else end
        node = (best + count) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    held = []
    for row in merge_runs([list(run) for _, run in groupby(rows, key=itemgetter("archive"))]):
        held.append(row)
        if len(held) == 10_000:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives at ``path``, ordered by address, time and id.

    Every partition of the result holds one range of that order.  A range is
    bounded by its number of captures, even where one address has most of them.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = files.mapInArrow(_read_runs, _SCHEMA)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = runs.repartitionByRange(parts, *_ORDER).sortWithinPartitions("archive", *_ORDER)
    return ranges.mapInArrow(_merge_partition, _SCHEMA)
