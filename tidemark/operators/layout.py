"""Physical layout of lake tables: partitioned writes, partition backfills, compaction.

Partitioned writes use the ``rebalance`` hint: adaptive execution groups rows by the
partition column, splits a heavy partition value across several tasks and merges small
ones, so files stay near the advisory size without one task per value.
``maxRecordsPerFile`` is the hard bound on rows per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def partitioned_write(df: DataFrame, path: str, by: str, *, max_rows_per_file: int,
                      mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by the low-cardinality column ``by`` with bounded files."""
    df.hint("rebalance", by).write.mode(mode).option("maxRecordsPerFile", max_rows_per_file) \
        .partitionBy(by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: str, values: Sequence[str], *, max_rows_per_file: int) -> None:
    """Replace the partitions ``values`` of ``path`` with the rows of ``df``, which has no others.

    A partition without rows in ``df`` ends up empty; those not named are neither read nor
    rewritten.  ``df`` must not read from ``path``.  Values are plain text, such as months.
    """
    stored = df.checkpoint()  # used twice
    stored.hint("rebalance", by).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .option("maxRecordsPerFile", max_rows_per_file).partitionBy(by).parquet(path)
    written = {r[0] for r in stored.select(by).distinct().collect()}  # one for each partition
    for value in set(values) - written:
        stored.limit(0).drop(by).write.mode("overwrite").parquet(f"{path}/{by}={value}")


def compact_files(spark: SparkSession, source: str, target: str, *,
                  max_rows_per_file: int = 1_000_000, target_file_bytes: int | None = None,
                  fmt: str = "parquet") -> None:
    """Rewrite the files under ``source`` as few large files under a new ``target``.

    One pass: the ``rebalance`` hint lets adaptive execution pack the input into
    partitions of the advisory size (``target_file_bytes`` when given), and
    ``maxRecordsPerFile`` caps rows per file.  The source is never overwritten.
    """
    src = source.rstrip("/")
    dst = target.rstrip("/")
    if dst == src or dst.startswith(src + "/") or src.startswith(dst + "/"):
        raise ValueError("compaction must write to a new location outside the source")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    if target_file_bytes:
        spark.conf.set(key, str(target_file_bytes))
    try:
        spark.read.format(fmt).load(source).hint("rebalance").write.mode("errorifexists") \
            .format(fmt).option("maxRecordsPerFile", max_rows_per_file).save(target)
    finally:
        spark.conf.set(key, before)
