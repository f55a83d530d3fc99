"""Joins against small lookup tables, broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DatetimeType, MapType, NumericType, StructType

from tidemark.sources.tables import persist

# A lookup is broadcast only when its values take at most this many bytes (measured, not assumed).
MAX_BROADCAST_BYTES = 128_000_000
# What a value takes besides its text, or in all if it has a fixed width.
VALUE_BYTES = 16


def size_in_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take, summed in one pass over it."""
    width = F.lit(VALUE_BYTES * len(df.columns)).cast("long")
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(F.struct(c))
        if not isinstance(field.dataType, (NumericType, BooleanType, DatetimeType)):
            width = width + F.coalesce(F.octet_length(c), F.lit(0))
    return df.agg(F.sum(width)).first()[0] or 0


def stored_lookup(lookup: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Persist a lookup table and measure the bytes of its rows."""
    stored = persist(lookup, path)
    return stored, size_in_bytes(stored)


def semi_filter(big: DataFrame, keys: DataFrame, on: list[str], *, anti: bool = False,
                max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows of ``big`` whose ``on`` values are (or, with ``anti``, are not) among ``keys``.

    ``keys`` is measured first; within ``max_bytes`` it is broadcast, so ``big`` is filtered
    where it lies and a heavy value on it never gathers in one task.  Above the bound the
    semi join shuffles and adaptive execution splits skewed partitions.
    """
    stored = keys.select(*on).distinct().checkpoint(eager=True)
    side = F.broadcast(stored) if size_in_bytes(stored) <= max_bytes else stored
    return big.join(side, on, "left_anti" if anti else "left_semi")


# Heavy keys are split over this many tasks when a lookup is too large to broadcast.
DEFAULT_SALTS = 16


def join_lookup(fact: DataFrame, lookup: DataFrame, size: int, on: list[str], *,
                how: str = "left", max_bytes: int = MAX_BROADCAST_BYTES,
                heavy_keys: list | None = None, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``fact`` to a lookup with one row per ``on`` value.

    The lookup is broadcast when its measured ``size`` in bytes is within ``max_bytes``, so the fact
    side is not shuffled and a heavy key on it cannot stall a task.  Above the bound the
    join shuffles; with ``heavy_keys`` (values of a single ``on`` column, e.g. from
    :func:`tidemark.operators.profile.heavy_hitters`) those keys are salted so each is
    split over ``salts`` tasks, and adaptive execution splits any other skew.
    """
    if size <= max_bytes:
        return fact.join(F.broadcast(lookup), on, how)
    if not heavy_keys or len(on) != 1:
        return fact.join(lookup, on, how)
    return salted_join(fact, lookup, on[0], heavy_keys, salts=salts, how=how)


def salted_join(fact: DataFrame, lookup: DataFrame, key: str, heavy_keys: list, *,
                salts: int = DEFAULT_SALTS, how: str = "left") -> DataFrame:
    """Join on ``key`` with every heavy key split over ``salts`` partitions.

    Fact rows of a heavy key get a salt from a hash of their own content (deterministic,
    so a retried task sends each row to the same place); the lookup rows of heavy keys are
    copied once per salt.  Other keys keep salt 0.  Each fact row still meets exactly one
    lookup row, so no row is multiplied or lost.
    """
    hot = F.col(key).isin(list(heavy_keys))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts))
    salted_fact = fact.withColumn("_salt", F.when(hot, spread).otherwise(F.lit(0)))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.withColumn("_salt", F.explode(copies))
    return salted_fact.join(salted_lookup, [key, "_salt"], how).drop("_salt")
