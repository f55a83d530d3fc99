"""Place rows on named shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table.  The
shards take turns, each claiming the first free slot of its order, until the table is full.
A row's key is hashed to a slot, so placement is one lookup in a small broadcast table.
Shards differ by one slot at most, and when a shard is added or removed, most slots keep
their owner, so most rows stay where they are.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Slots of the lookup table: a prime, and many times the number of shards.
TABLE_SLOTS = 65_537

#: Shards of the document corpus.
CORPUS_SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def claim_slots(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The owner of every slot, as an index into ``shards``.

    Shard names must be distinct.  A shard's order of preference is an arithmetic walk over
    the table; as ``slots`` is prime, the walk meets every slot once.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and at least one is needed")
    if slots < max(2, len(shards)) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"slots must be a prime of at least the number of shards, not {slots}")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """The lookup table as rows ``_slot, shard``; ``slots`` rows, whatever the data's size."""
    owners = json.dumps([shards[i] for i in claim_slots(shards, slots)])
    return spark.range(1).select(
        F.posexplode(F.from_json(F.lit(owners), "array<string>")).alias("_slot", "shard"))


def place_rows(df: DataFrame, key: Sequence[str], shards: Sequence[str], *,
               slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``shard``, the name of the shard that holds the row; every row is kept.

    Rows with equal keys share a shard.  Rows whose key is null throughout have nothing to
    share, so they are spread by their other columns instead of filling one shard.  A column
    ``shard`` in ``df`` is replaced.
    """
    df = df.drop("shard")
    rest = [c for c in df.columns if c not in key] or list(key)
    quoted = lambda names: [F.col(f"`{c}`") for c in names]
    known = F.greatest(*[c.isNotNull() for c in quoted(key)], F.lit(False))
    by = F.when(known, F.xxhash64(*quoted(key))).otherwise(F.xxhash64(*quoted(rest)))
    table = F.broadcast(slot_table(df.sparkSession, shards, slots))
    return (df.withColumn("_slot", F.pmod(by, F.lit(slots)).cast("int"))
            .join(table, "_slot").drop("_slot"))


def place_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard, placed by ``doc_id``."""
    return place_rows(read_table(spark, folder, "documents"), ["doc_id"], CORPUS_SHARDS)
