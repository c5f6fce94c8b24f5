"""Assignment of records to weighted shards by rendezvous hashing.

Every (record key, shard) pair has a pseudo-random draw; the record goes to the shard with the best
draw for the shard's weight.  A new shard can only win records over, and a removed one only gives
its own away, so few records move when the shard list changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import let, numbered


def _draw(key: Column, shard: Column, weight: Column) -> Column:
    """Exponential draw of a shard for a key; the smaller the better, with rate ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (0 to ``len(weights) - 1``) of a key; a shard gets records in proportion to its weight.

    Null keys count as one key.  Equal draws go to the smaller shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    shards = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])
    best = let(key, lambda k: F.array_min(F.transform(
        shards, lambda s: F.struct(_draw(k, s["id"], s["weight"]).alias("draw"), s["id"].alias("id")))))
    return best["id"]


def shard_records(df: DataFrame, key: str, weights: Sequence[float], slot: str | None = None) -> DataFrame:
    """``df`` with column ``shard``, and with each record's place in its shard if ``slot`` names a column.

    Rows with one key, also repeated ones, share a shard.  Places are gapless from 0.  An empty table
    stays empty.  Existing columns with these names are replaced.
    """
    df = df.drop("shard", *([slot] if slot else []))
    sharded = df.withColumn("shard", rendezvous_shard(F.col(key), weights))
    return numbered(sharded, ["shard"], slot) if slot else sharded
