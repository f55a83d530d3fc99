"""File and table layout jobs: CSV round trip, catalog table life cycle, partitioned
writes and partition backfill."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.functions.columns import month_string
from tidemark.operators import layout as L
from tidemark.session import run_dir
from tidemark.sources import catalog as G
from tidemark.sources.csv import read_csv, write_csv
from tidemark.sources.tables import read_extract

MAX_ROWS_PER_FILE = 250_000
BACKFILL_MONTHS = ("2023-03", "2023-04")


def csv_load_roundtrip(spark: SparkSession, folder: str, table: str = "order_reviews") -> DataFrame:
    """Write an extract as CSV with a header and load it back by declared schema."""
    path = f"{run_dir(spark, 'csv')}/{table}"
    write_csv(read_extract(spark, folder, table), path)
    return read_csv(spark, path, S.EXTRACTS[table].schema)


CSV_LOAD_ROUNDTRIP_SQL = "SELECT * FROM order_reviews"


def with_ship_month(items: DataFrame) -> DataFrame:
    return items.withColumn("ship_month", month_string("shipping_limit_date"))


def partition_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).groupBy("ship_month").agg(F.count(F.lit(1)).alias("rows"))


def write_items_by_month(spark: SparkSession, folder: str) -> str:
    path = f"{run_dir(spark, 'items_by_month')}/order_items"
    L.partitioned_write(with_ship_month(read_extract(spark, folder, "order_items")), path,
                        "ship_month", max_rows_per_file=MAX_ROWS_PER_FILE)
    return path


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Order items written by ``ship_month`` (``yyyy-MM``), files under 250,000 rows;
    returns the rows per partition read back."""
    return partition_rows(spark, write_items_by_month(spark, folder))


PARTITIONED_WRITE_SQL = """
SELECT strftime(shipping_limit_date, '%Y-%m') AS ship_month, count(*) AS rows
FROM order_items GROUP BY ship_month"""


def partition_backfill(spark: SparkSession, folder: str,
                       months: tuple[str, ...] = BACKFILL_MONTHS) -> DataFrame:
    """Replace some month partitions with the distinct rows of those months."""
    path = write_items_by_month(spark, folder)
    fresh = with_ship_month(read_extract(spark, folder, "order_items")) \
        .where(F.col("ship_month").isin(list(months))).distinct()
    L.overwrite_partitions(fresh, path, "ship_month", months, max_rows_per_file=MAX_ROWS_PER_FILE)
    return partition_rows(spark, path)


PARTITION_BACKFILL_SQL = """
SELECT ship_month, count(*) AS rows FROM (
  SELECT strftime(shipping_limit_date, '%Y-%m') AS ship_month FROM order_items
  WHERE ship_month IS NULL OR ship_month NOT IN ('2023-03', '2023-04')
  UNION ALL
  SELECT ship_month FROM (SELECT DISTINCT *, strftime(shipping_limit_date, '%Y-%m') AS ship_month
                          FROM order_items) WHERE ship_month IN ('2023-03', '2023-04')
) GROUP BY ship_month"""


def lake_table_roundtrip(spark: SparkSession, folder: str, table: str = "order_payments") -> DataFrame:
    """A catalog table's life cycle over an extract.

    Creates a namespace and a typed table, appends the extract, reads the table back by
    name, then drops the table and the namespace (cascade).  Returns the rows read back
    by name, kept at the run's own location.
    """
    base = run_dir(spark, "lake_table")
    namespace = f"lake_{uuid.uuid4().hex[:12]}"
    name = f"{namespace}.{table}"
    G.create_namespace(spark, namespace)
    G.create_table(spark, name, S.EXTRACTS[table].schema, location=f"{base}/table")
    G.append(read_extract(spark, folder, table), name)
    listed = [r["tableName"] for r in G.list_tables(spark, namespace).collect()]
    if table not in listed:
        raise RuntimeError(f"{name} missing from the catalog listing")
    G.scan(spark, name).write.mode("errorifexists").parquet(f"{base}/read_back")
    G.drop_namespace(spark, namespace)
    return spark.read.parquet(f"{base}/read_back")


LAKE_TABLE_ROUNDTRIP_SQL = "SELECT * FROM order_payments"
