"""Profiles that plan skew handling and partition layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.functions.columns import utc_date
from tidemark.operators import profile as P
from tidemark.session import run_dir
from tidemark.sources.jdbc import key_ranges
from tidemark.sources.tables import persist, read_extract, read_log

# Heavy keys are reported from this estimated share on; with the default sketch the
# estimate is within 0.1% of all rows, so every key above 5% is found and none below 4%.
HEAVY_SHARE = 0.045


def key_skew_profile(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten heaviest seller keys of the order items, with their share of rows."""
    return P.top_keys(read_extract(spark, folder, "order_items"), "seller_id", k)


KEY_SKEW_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, seller_id ASC NULLS LAST) AS INTEGER) AS rank,
       seller_id, rows, rows / (SELECT count(*) FROM order_items) AS share
FROM (SELECT seller_id, count(*) AS rows FROM order_items GROUP BY seller_id)
ORDER BY rows DESC, seller_id ASC NULLS LAST LIMIT 10"""


def skew_key_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy seller keys of the order items found in one pass with bounded memory."""
    hits = P.heavy_hitters(read_extract(spark, folder, "order_items"), "seller_id",
                           min_share=HEAVY_SHARE)
    return hits.select(F.col("key").alias("seller_id"), "est_rows", "est_share")


def partition_cardinality_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of candidate partition columns (HyperLogLog++, 1% rsd)."""
    headers = read_extract(spark, folder, "order_headers")
    items = read_extract(spark, folder, "order_items")
    log = read_log(spark, folder)

    def table(df: DataFrame, name: str, cols: dict) -> DataFrame:
        one = df.agg(*[F.approx_count_distinct(c, 0.01).cast("double").alias(n)
                       for n, c in cols.items()])
        return one.unpivot([], list(cols), "column_name", "approx_distinct") \
            .select(F.lit(name).alias("table_name"), "column_name", "approx_distinct")

    parts = [
        table(headers, "order_headers", {
            "order_status": F.col("order_status"),
            "order_purchase_timestamp_date": F.to_date("order_purchase_timestamp")}),
        table(items, "order_items", {
            "seller_id": F.col("seller_id"),
            "shipping_limit_date_month": F.date_format("shipping_limit_date", "yyyy-MM")}),
        table(log, "change_log", {
            "topic": F.col("topic"), "timestamp_date": utc_date(F.col("timestamp"))}),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


PARTITION_CARDINALITY_EXACT_SQL = """
SELECT 'order_headers' AS table_name, 'order_status' AS column_name,
       count(DISTINCT order_status) AS approx_distinct FROM order_headers
UNION ALL SELECT 'order_headers', 'order_purchase_timestamp_date',
       count(DISTINCT CAST(order_purchase_timestamp AS DATE)) FROM order_headers
UNION ALL SELECT 'order_items', 'seller_id', count(DISTINCT seller_id) FROM order_items
UNION ALL SELECT 'order_items', 'shipping_limit_date_month',
       count(DISTINCT strftime(shipping_limit_date, '%Y-%m')) FROM order_items
UNION ALL SELECT 'change_log', 'topic', count(DISTINCT topic) FROM change_log
UNION ALL SELECT 'change_log', 'timestamp_date',
       count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) FROM change_log"""

SKEW_KEY_EXACT_SQL = """
SELECT seller_id, count(*) AS rows, count(*) / (SELECT count(*) FROM order_items) AS share
FROM order_items WHERE seller_id IS NOT NULL GROUP BY seller_id"""


def extract_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, blank texts and different values of every column of the raw extracts."""
    parts = [P.column_profile(read_extract(spark, folder, name)).select(F.lit(name).alias("table_name"), "*") for name in S.EXTRACTS]
    return reduce(DataFrame.unionByName, parts)


EXTRACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
        {f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if t == S.STRING else 0} AS blanks,
        count(DISTINCT {c}) AS distinct_values FROM {name}"""
    for name, spec in S.EXTRACTS.items() for c, t in spec.columns)


def text_key_read_splits(spark: SparkSession, folder: str, splits: int = 8) -> DataFrame:
    """Ranges of order ids of similar size, with the keys and rows in each.

    ``predicate`` is the range as a condition for a parallel database read; the database must
    compare text by code point.
    """
    counts = persist(read_extract(spark, folder, "order_headers").groupBy("order_id").agg(F.count("*").alias("n")),
                     f"{run_dir(spark, 'read_splits')}/keys")
    bounds = P.key_splits(counts, "order_id", splits)
    ranges = zip(range(1, len(bounds) + 2), [None, *bounds], [*bounds, None], key_ranges("order_id", bounds))
    named = spark.createDataFrame(list(ranges), "split int, lower_key string, upper_key string, predicate string")
    split = reduce(lambda n, b: n + F.coalesce(F.col("order_id") >= b, F.lit(False)).cast("int"), bounds, F.lit(1))
    found = counts.groupBy(split.alias("split")).agg(F.count("order_id").alias("key_count"), F.sum("n").alias("row_count"))
    return named.join(found, "split").select("split", "lower_key", "upper_key", "key_count", "row_count", "predicate")
