"""Assignment of records to weighted shards by rendezvous hashing.

Every shard bids for every key, and the best bid wins.  A bid depends on the
key, the shard and the shard's weight alone, so adding a shard takes rows only
into the new one, and removing one moves only its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.positions import with_positions


def _cost(key: Column, shard: int, weight: float) -> Column:
    """The lowest cost wins: a shard's share of the keys follows its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
    return -F.log((bits + 0.5) / float(1 << 53)) / F.lit(float(weight))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that a key belongs to; nulls share a shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    bids = [F.struct(_cost(key, i, w), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Sequence[float],
    slot: str | None = None,
) -> DataFrame:
    """Add ``shard``, and if ``slot`` names it a column that numbers the rows of
    each shard from 0 without gaps, in the order of ``key``.

    Equal keys share a shard, so a key that is to spread the load must be
    nearly unique; null keys count as equal.  Existing columns of these names
    are replaced.
    """
    placed = records.withColumn("shard", shard_of(F.col(key), weights))
    if slot is None:
        return placed
    order = [key, *(c for c in placed.columns if c not in (key, "shard", slot))]
    return with_positions(placed.drop(slot), order, group=["shard"], name=slot).withColumn(
        slot, F.col(slot) - 1
    )


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write each record into its shard's folder of a new Parquet dataset."""
    assign_shards(records, key, weights).write.partitionBy("shard").parquet(path)
