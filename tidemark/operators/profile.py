"""Profiles that size a job before it runs: heavy keys and column cardinalities.

``heavy_hitters`` finds frequent keys in one pass with bounded memory, by Spark's own
frequent-items sketch.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, *, min_share: float, capacity: int = 10_000) -> DataFrame:
    """Keys of ``column`` whose estimated share of all rows is at least ``min_share``.

    Returns ``key, est_rows, est_share``; nulls count as rows but are never reported.  The
    sketch tracks ``capacity`` keys, and its estimates are off by a few rows in ``capacity``.
    """
    most = min(capacity, int(1 / min_share) + 2) if min_share > 0 else capacity
    found = df.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(`{column}`, {most}, {capacity})").alias("top"))
    keys = found.select("rows", F.explode("top").alias("k"))
    return keys.select(F.col("k.item").alias("key"), F.col("k.count").alias("est_rows"),
                       (F.col("k.count") / F.col("rows")).alias("est_share")) \
        .where(F.col("key").isNotNull() & (F.col("est_share") >= min_share))


def top_keys(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``column`` (null is a value), with rank and share.

    Ranked by rows descending, ties by value ascending with null last.  The counts are a
    partial aggregate; only the ``k`` survivors are ranked.
    """
    total = df.count()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc_nulls_last(column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc_nulls_last(column)))
    return top.select(rank.cast("int").alias("rank"), column, "rows",
                      (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"))


def approx_distinct(df: DataFrame, column: F.Column, rsd: float = 0.01) -> DataFrame:
    """One-row estimate of the distinct non-null values of an expression (HyperLogLog++)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("approx_distinct"))


def quantile_by_group(df: DataFrame, group: list[str], value: str, *, share: float = 0.5, error: float = 0.005) -> DataFrame:
    """``group``, ``n`` and ``quantile``, the value at position ``share * n``, rounded up, within ``error``.

    The error is relative to the value.  Values are counted in buckets whose bounds grow by a
    constant factor, with a bucket for zero and mirrored ones for negative values.  The counts
    simply add up, so a group with very many rows is combined before the shuffle, and later
    windows meet a few thousand buckets of a group at most.  Nulls don't count.
    """
    growth = (1 + error) / (1 - error)
    size = F.ceil(F.log(F.abs(value)) / F.lit(log(growth)))
    buckets = df.where(F.col(value).isNotNull()).groupBy(
        *group, F.signum(value).cast("int").alias("_sign"), F.when(F.col(value) != 0, size).alias("_size")).agg(F.count("*").alias("_n"))
    rising = Window.partitionBy(*group).orderBy("_sign", F.col("_sign") * F.col("_size"))
    counted = buckets.select("*", F.sum("_n").over(rising).alias("_upto"), F.sum("_n").over(Window.partitionBy(*group)).alias("n"))
    reached = counted.where(F.col("_upto") >= F.ceil(F.col("n") * F.lit(share)))
    # The middle of a bucket is at most the error away from both of its bounds.
    middle = F.when(F.col("_sign") == 0, 0.0).otherwise(
        F.col("_sign") * 2 * F.pow(F.lit(growth), F.col("_size")) / F.lit(growth + 1))
    first = F.min_by(middle, "_upto")
    return reached.groupBy(*group, "n").agg(first.alias("quantile"))


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name, rows, nulls, blanks, distinct_values`` for each column, in one scan.

    Every row gives a cell for each column; equal cells are counted where they are read, so
    only different values are shuffled.  Blanks are texts without anything but spaces.  An
    empty table has a row of zeros for each column.
    """
    cell = lambda c, t: F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"), F.lit(t == "string").alias("is_text"))
    cells = df.select(F.inline(F.array(*(cell(c, t) for c, t in df.dtypes))))
    none = df.sparkSession.createDataFrame([(c, None, False, 0) for c in df.columns], "column_name string, value string, is_text boolean, n long")
    values = cells.groupBy("column_name", "value", "is_text").agg(F.count("*").alias("n")).unionByName(none)
    total = lambda when: F.sum(F.when(when, F.col("n")).otherwise(0))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), total(F.col("value").isNull()).alias("nulls"),
        total(F.col("is_text") & (F.trim("value") == "")).alias("blanks"), F.count("value").alias("distinct_values"))


def key_splits(keys: DataFrame, key: str, splits: int, *, sample: int = 20_000) -> list:
    """Ascending bounds that part ``keys``, which has each key once, into ranges of similar size.

    The ``sample`` keys with the smallest hashes stand for all; up to that many the ranges are
    as even as can be.  With fewer keys than ``splits`` there is a range for each.
    """
    drawn = keys.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).select(key).limit(sample)
    found = sorted(r[0] for r in drawn.collect())
    splits = min(splits, len(found))
    return [found[i * len(found) // splits] for i in range(1, splits)]
