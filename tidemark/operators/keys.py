"""Keyed loads and integrity checks.

Every operator here is an aggregate or a semi/anti join, so it partitions by key and
never builds pairs.  Where a count per foreign-key value is enough, the child side is
aggregated first (partial aggregation combines a heavy key on the map side) and only
the per-value counts meet the parent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import key_string, nulls_last
from tidemark.operators.joins import MAX_BROADCAST_BYTES, join_lookup, semi_filter, stored_lookup
from tidemark.sources.tables import persist


def pick_row(df: DataFrame, key: Sequence[str], order: Sequence[str | Column] | None = None) -> DataFrame:
    """One whole row per key: the smallest by ``order`` (ascending, nulls last).

    Without ``order`` the remaining columns in table order decide, so the choice is
    deterministic.  Implemented as ``min(struct)`` per key, a partial aggregate, so a key
    with many rows is reduced before the shuffle.  Columns are never mixed across rows.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    order = list(order) if order is not None else rest
    sort_fields = [nulls_last(o).alias(f"_s{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*sort_fields, *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(*key).agg(best)
    return picked.select(*[F.col(c) for c in key], *[F.col(f"_best.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed; nulls compare equal."""
    return df.distinct()


def pick_among_repeats(df: DataFrame, key: Sequence[str], path: str, order: Sequence[str | Column] | None = None,
                       *, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """:func:`pick_row`, or :func:`distinct_rows` without a ``key``, for tables with few repeats.

    Only hashes of the keys are shuffled.  Rows whose hash comes once are kept where they lie; the
    others are compared by their real keys, so that keys sharing a hash stay apart, and the picked
    ones are stored below ``path``.  With more repeated hashes than ``max_bytes`` all rows are compared.
    """
    def pick(rows: DataFrame) -> DataFrame:
        return persist(pick_row(rows, key, order) if key else distinct_rows(rows), f"{path}/picked")

    hashed = df.withColumn("_hash", F.xxhash64(*(key or df.columns)))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    stored, size = stored_lookup(repeated, f"{path}/repeated")
    if not size:
        return df
    if size > max_bytes:
        return pick(df)
    single = join_lookup(hashed, stored, size, ["_hash"], how="left_anti", max_bytes=max_bytes)
    others = join_lookup(hashed, stored, size, ["_hash"], how="left_semi", max_bytes=max_bytes)
    return single.select(*df.columns).unionByName(pick(others.select(*df.columns)))


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: Sequence[str],
                     order: Sequence[str | Column] | None = None) -> DataFrame:
    """Rows to append: one per incoming key that the target does not hold.

    Existing rows always win; appending the result and running again adds nothing.
    With an empty ``key`` the whole row is the key (keyless tables); nulls compare equal.
    """
    if key:
        fresh = pick_row(incoming, key, order)
        return fresh.join(target.select(*key), list(key), "left_anti")
    both = incoming.withColumn("_held", F.lit(False)).unionByName(
        target.select(*incoming.columns, F.lit(True).alias("_held")))
    return both.groupBy(*incoming.columns).agg(F.max("_held").alias("_held")).where(~F.col("_held")).drop("_held")


def backfill_parent(parent: DataFrame, child: DataFrame, column: str,
                    parent_columns: Sequence[str]) -> DataFrame:
    """A parent row for every non-null child value the parent lacks; other columns null."""
    wanted = child.where(F.col(column).isNotNull()).select(column).distinct()
    missing = wanted.join(parent.where(F.col(column).isNotNull()).select(column), column, "left_anti")
    schema = dict((f.name, f.dataType) for f in parent.schema.fields)
    return missing.select(*[F.col(c) if c == column else F.lit(None).cast(schema[c]).alias(c)
                            for c in parent_columns])


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or with a null part.

    Returns ``key_value`` (parts joined by ``|``, null when a part is null), ``rows`` and
    ``distinct_rows``.  Keys alone are counted first; only rows whose key is repeated or
    incomplete are compared whole.
    """
    keyed = df.select(key_string(*key).alias("_key"), *df.columns)
    repeated = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1")
    suspects = semi_filter(keyed, repeated, ["_key"]).unionByName(keyed.where(F.col("_key").isNull()))
    per_row = suspects.groupBy(*keyed.columns).agg(F.count("*").alias("_n"))
    return per_row.groupBy(F.col("_key").alias("key_value")).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count("*").alias("distinct_rows"))


def orphan_counts(child: DataFrame, column: str, parent: DataFrame,
                  parent_column: str | None = None) -> DataFrame:
    """One row: ``child_rows``, ``orphans`` (a null value counts) and ``orphans_non_null``.

    The child is first counted per value, so heavy values are combined map-side and the
    join only meets distinct values.  Repeated parent rows do not change the counts.
    """
    parent_column = parent_column or column
    per_value = child.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_column).alias("_v")).where(F.col("_v").isNotNull()) \
        .distinct().withColumn("_hit", F.lit(True))
    joined = per_value.join(keys, "_v", "left")
    orphan = F.col("_hit").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
        F.coalesce(F.sum(F.when(orphan & F.col("_v").isNotNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("orphans_non_null"),
    )


def missing_parents(child: DataFrame, column: str, parent: DataFrame,
                    parent_column: str | None = None) -> DataFrame:
    """The distinct non-null values of ``column`` in ``child`` that match no parent key."""
    parent_column = parent_column or column
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).select(column).distinct().join(keys, column, "left_anti")


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame,
                           parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key (repeats kept).

    The missing values are found among the child's distinct values first (a partial
    aggregate, so heavy values are combined map-side); the child rows holding them are
    then picked out with a measured semi join instead of joining every child row.
    """
    missing = missing_parents(child, column, parent, parent_column)
    return semi_filter(child.where(F.col(column).isNotNull()), missing, [column])
