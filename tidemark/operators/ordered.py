"""Order-dependent operators that stay parallel when one group is huge.

A window partitioned by a key sends all of that key's rows to one task.  For change
logs the groups are keys (one may hold a large share of all records) or whole topic
partitions (which are large by nature).  These operators split each group into
ranges of the order column (``bucket = order // bucket_size``), do the window work
inside a range, and stitch ranges together through a small per-range summary: one
row per non-empty range, so the only unsplit window runs over ``rows / bucket_size``
summary rows.  Group columns must not be null: the plain equality on them lets the stitching
reuse the window's partitioning, so the rows are shuffled once.  Offsets are dense within a topic partition, so a range never holds
more than ``bucket_size`` rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 20

_B = "_range"


def next_in_group(df: DataFrame, group: list[str], order: str, values: list[str], *,
                  bucket_size: int = DEFAULT_BUCKET, prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><v>``: the value of ``v`` on the group's next row by ``order``.

    Null on a group's last row.  ``order`` must be unique within a group.
    """
    d = df.withColumn(_B, F.floor(F.col(order) / F.lit(bucket_size)))
    w = Window.partitionBy(*group, _B).orderBy(order)
    inner = d.select(
        "*",
        F.lead(F.lit(True)).over(w).alias("_has_next"),
        *[F.lead(v).over(w).alias(f"_in_{v}") for v in values],
    )
    heads = d.groupBy(*group, _B).agg(F.min(F.struct(order, *values)).alias("_head"))
    wg = Window.partitionBy(*group).orderBy(_B)
    heads = heads.select(*group, _B, F.lead("_head").over(wg).alias("_next_head"))
    out = inner.join(heads, [*group, _B], "left").select(
        *df.columns,
        *[F.when(F.col("_has_next"), F.col(f"_in_{v}"))
           .otherwise(F.col(f"_next_head.{v}")).alias(f"{prefix}{v}") for v in values],
    )
    return out


def max_before(df: DataFrame, group: list[str], order: str, value: str, *,
               bucket_size: int = DEFAULT_BUCKET, out: str = "max_before") -> DataFrame:
    """Add ``out``: the largest ``value`` among the group's rows with a smaller ``order``.

    Null on a group's first row.  A parallel prefix maximum: within-range running
    maxima combined with the maxima of all earlier ranges of the group.
    """
    d = df.withColumn(_B, F.floor(F.col(order) / F.lit(bucket_size)))
    w = Window.partitionBy(*group, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = d.withColumn("_in_max", F.max(value).over(w))
    ranges = d.groupBy(*group, _B).agg(F.max(value).alias("_range_max"))
    wg = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group, _B, F.max("_range_max").over(wg).alias("_earlier_max"))
    return inner.join(ranges, [*group, _B], "left").select(
        *df.columns, F.greatest(F.col("_in_max"), F.col("_earlier_max")).alias(out))
