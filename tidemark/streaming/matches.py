"""Match the records of two change topics while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import changes as C
from tidemark.streaming.changes import read_log_stream

#: How long after an order its payments are looked for.
PAYMENT_WINDOW = "7 days"
#: How far a record's time may lie behind the newest of its topic.
LATENESS = "72 hours"


def topic_changes(log: DataFrame, table: str, delay: str = LATENESS) -> DataFrame:
    """A topic's valid records but deletes, as a stream with a watermark; each position comes once."""
    changes = C.valid_changes(C.topic_records(log, table), table).where(~F.col("is_delete"))
    return changes.withWatermark("record_ts", delay).dropDuplicatesWithinWatermark(["partition", "offset"])


def match_payments(orders: DataFrame, payments: DataFrame, window: str = PAYMENT_WINDOW) -> DataFrame:
    """Each pair of a new order's record and a record of its payment, made up to ``window`` later.

    Both sides come from :func:`topic_changes`.  The bounds on time tell Spark how long a record
    can still find a partner; with the watermarks, it discards older ones.
    """
    new = orders.where(F.col("order_status") == "created").select(
        F.col("order_id").alias("ordered_id"), F.col("offset").alias("order_offset"), F.col("record_ts").alias("ordered_at"))
    paid = payments.select("order_id", "payment_sequential", F.col("offset").alias("payment_offset"),
                           F.col("record_ts").alias("paid_at"), "payment_value")
    in_time = F.col("paid_at").between(F.col("ordered_at"), F.col("ordered_at") + F.expr(f"INTERVAL {window}"))
    return new.join(paid, (F.col("ordered_id") == F.col("order_id")) & in_time).select(
        "order_id", "payment_sequential", "order_offset", "payment_offset", "ordered_at", "paid_at", "payment_value")


def payment_match_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, *, delay: str = LATENESS,
                         max_files_per_trigger: int | None = 1, fmt: str = "parquet",
                         order_options: dict | None = None, payment_options: dict | None = None) -> StreamingQuery:
    """Append matched orders and payments to ``sink``, each pair once, also after a restart.

    For ``fmt="kafka"`` the options of each side name its topic; files are read by both sides,
    each taking its own topic.
    """
    read = lambda options: read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger, fmt=fmt, options=options)
    matched = match_payments(topic_changes(read(order_options), "orders", delay),
                             topic_changes(read(payment_options), "order_payments", delay))
    return (matched.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
