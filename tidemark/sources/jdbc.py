"""Snapshot reads of a relational table as change records.

A captured table's existing rows are read in parallel, split into ranges of a numeric
or date key column, and emitted as snapshot records (``op = 'r'``).  The database and
its driver jar are the caller's; nothing here starts a server.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_partitioned(spark: SparkSession, url: str, table: str, *, column: str, lower, upper,
                     partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel range queries on ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def key_ranges(column: str, bounds: Sequence[str]) -> list[str]:
    """Conditions that part a text key at the ascending ``bounds``, each row meeting one.

    Null keys go with the first range.
    """
    quoted = ["'" + b.replace("'", "''") + "'" for b in bounds]
    if not quoted:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(quoted, quoted[1:])]
    return [f"{column} < {quoted[0]} OR {column} IS NULL", *inner, f"{column} >= {quoted[-1]}"]


def read_key_ranges(spark: SparkSession, url: str, table: str, *, column: str, bounds: Sequence[str],
                    properties: dict | None = None) -> DataFrame:
    """Read ``table`` in parallel by ranges of a text key, which has no numeric bounds to split."""
    return spark.read.jdbc(url, table, predicates=key_ranges(column, bounds), properties=properties or {})


def snapshot_records(rows: DataFrame) -> DataFrame:
    """Existing rows as snapshot change records: ``op = 'r'`` followed by the row."""
    return rows.select(F.lit("r").alias("op"), *rows.columns)
