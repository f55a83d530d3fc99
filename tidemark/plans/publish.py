"""Publishing and landing change records: topic reads and writes, routing, JSON
encoding, and the exactly-once bronze landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import spec as S
from tidemark.operators import envelopes as E
from tidemark.operators.changes import once_per_position
from tidemark.session import new_run_id, run_dir
from tidemark.sources import log as G
from tidemark.sources.tables import extract_path, read_extract, read_log


def topic_read(spark: SparkSession, folder: str, table: str = "orders") -> DataFrame:
    """All records of one change topic from the earliest offset, undecoded."""
    return G.read_topic(spark, extract_path(folder, "change_log"), S.topic_of(table))


TOPIC_READ_SQL = "SELECT * FROM change_log WHERE topic = 'retail.oltp.orders'"


def topic_write(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each log position once to its topic and partition; read the written log back in order."""
    records = once_per_position(read_log(spark, folder))
    sink = f"{run_dir(spark, 'topics')}/log"
    G.write_topics(records, sink)
    written = spark.read.parquet(sink).orderBy("topic", "partition", "offset")
    return written.select("topic", "partition", "key", "value")


TOPIC_WRITE_SQL = 'SELECT DISTINCT topic, "partition", key, value, "offset" FROM change_log'


def publish_changes(envelopes: DataFrame, table: str, sink: str, *, partitions: int = 3,
                    pattern: str = S.CAPTURE_PATTERN) -> None:
    """Capture, flatten, encode and publish change envelopes of one table.

    Only captured tables pass; deletes become key-only rows flagged ``"true"`` with no
    tombstone after them; key and value are UTF-8 JSON; each record goes to the table's
    topic in a partition that depends on its key alone.
    """
    spec = S.EXTRACTS[table] if table in S.EXTRACTS else S.OPERATIONAL[table]
    key = list(spec.key)
    flat = E.delete_rewrite(E.captured_envelopes(envelopes, pattern), key)
    value_cols = flat.columns
    encoded = E.encode_records(flat, key, value_cols)
    records = encoded.select(
        F.lit(S.topic_of(_topic_table(table))).alias("topic"),
        G.partition_for(F.col("key"), partitions).alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), "key", "value")
    G.write_topics(records, sink)


def _topic_table(table: str) -> str:
    return {"order_headers": "orders"}.get(table, table)


def read_published(spark: SparkSession, sink: str, table: str) -> DataFrame:
    """Published records of a table read back and decoded: topic, key columns, partition,
    the row's columns and the string ``deleted`` flag."""
    spec = S.EXTRACTS[table] if table in S.EXTRACTS else S.OPERATIONAL[table]
    value_schema = T.StructType(list(spec.schema.fields) + [T.StructField("__deleted", T.StringType())])
    key_schema = T.StructType([spec.schema[k] for k in spec.key])
    log = spark.read.parquet(sink)
    decoded = log.select(
        "topic", "partition",
        E.from_json_value(F.col("key").cast("string"), key_schema).alias("k"),
        E.from_json_value(F.col("value").cast("string"), value_schema).alias("v"))
    return decoded.select(
        "topic", *[F.col(f"k.{c}").alias(f"key_{c}") for c in spec.key], "partition",
        *[F.col(f"v.{c}").alias(c) for c in spec.column_names],
        F.col("v.__deleted").alias("deleted"))


def bronze_ingest(spark: SparkSession, log: DataFrame, bronze_path: str) -> None:
    """Land ``log`` in the bronze table at ``bronze_path`` under a new run id."""
    G.land_bronze(log, bronze_path, new_run_id())


def bronze_change_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the change log in bronze, then land it again: each position once."""
    path = f"{run_dir(spark, 'bronze')}/change_log"
    for _ in range(2):
        bronze_ingest(spark, read_log(spark, folder), path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "key", "value",
                                           "timestamp")


BRONZE_CHANGE_INGEST_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM change_log"""


def cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    """Topic, primary-key columns and a key-determined partition for each payment row."""
    payments = read_extract(spark, folder, "order_payments").distinct()
    routed = E.route(payments, S.topic_of("order_payments"), S.EXTRACTS["order_payments"].key)
    return routed.select("topic", "key_order_id", "key_payment_sequential", "partition")


def cdc_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows encoded as JSON change values and decoded back with the declared schema."""
    orders = read_extract(spark, folder, "order_headers")
    schema = S.EXTRACTS["order_headers"].schema
    text = orders.select(E.to_json_value(orders).alias("value"))
    return text.select(E.from_json_value(F.col("value"), schema).alias("r")).select("r.*")


CDC_JSON_ROUNDTRIP_SQL = "SELECT * FROM order_headers"

TOPIC_WRITE_COLUMNS_SQL = """
SELECT topic, "partition", key, value
FROM (SELECT DISTINCT topic, "partition", "offset", key, value FROM change_log)"""
