"""Stable placement of documents on shards through a permutation-filled table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns: each claims the first slot on its list that is
still free, until the table is full.  All shards then own the same number of
slots, give or take one, and adding or removing a shard moves few slots.  The
table has a fixed size, so it is broadcast, and placing a document is one hash
and one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.sources.tables import read_table

TABLE_SIZE = 65_537
SHARDS = 64


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each slot; ``size`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shard names must be distinct, at least one and at most one per slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    starts, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        starts.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    owner, claimed, place = [-1] * size, 0, starts
    while claimed < size:
        for shard in range(min(len(shards), size - claimed)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + steps[shard]) % size
            owner[place[shard]] = shard
            claimed += 1
    return owner


def assign_shards(docs: DataFrame, key: Column, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row by its key.

    Rows with equal keys share a shard; a NULL key counts as a key of its own.
    Existing columns called ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*[F.lit(name) for name in shards])
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    placed = docs.drop("shard", "slot").withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(size).cast("long")).cast("int")
    )
    return placed.join(F.broadcast(table), "slot", "left").select(*docs.drop("shard", "slot").columns, "shard", "slot")


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, of 64 shards."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return assign_shards(docs, F.col("doc_id"), [f"shard-{i:03d}" for i in range(SHARDS)])
