"""Alerts about orders on which nothing happens, raised while the change log streams in."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.columns import MICROS_PER_DAY
from tidemark.operators import changes as C
from tidemark.streaming.changes import bucket, read_log_stream
from tidemark.streaming.matches import LATENESS

#: Statuses of orders that wait to be shipped.
UNSHIPPED = ["created", "approved", "invoiced", "processing"]
#: Days without a change after which an order counts as stalled.
PATIENCE_DAYS = 5

ALERT = "order_id string, order_offset long, order_status string, since long"
RECORD = ["order_id", "offset", "at", "waiting", "order_status"]
#: Records of a bucket of orders whose days of patience still run, by offset.  ``waiting`` is false if they need no alert.
OPEN = "orders array<string>, offsets array<long>, since array<long>, waiting array<boolean>, statuses array<string>"


def stalled_orders(log: DataFrame, *, days: int = PATIENCE_DAYS, delay: str = LATENESS) -> DataFrame:
    """Each record of an unshipped order that no other record followed within ``days``.

    ``log`` is a stream.  An alert comes once the newest log time, less ``delay``, has passed the
    last of those days; it needs no other record of the order.  Then the record's state goes.
    """
    patience = days * MICROS_PER_DAY

    def watch(key: tuple, records: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        still = defaultdict(list)
        for order, *record in zip(*state.get) if state.exists else ():
            still[order].append(record)
        if not state.hasTimedOut:
            some = pd.concat(records).sort_values("offset")
            for order, *record in zip(*(some[c].tolist() for c in RECORD)):
                if not still[order] or record[0] > still[order][-1][0]:  # else it was delivered again
                    still[order] = [r for r in still[order] if record[1] >= r[1] + patience] + [record]
        now = state.getCurrentWatermarkMs() * 1000
        watched = [(order, *record) for order, own in still.items() for record in own]
        over = [r for r in watched if r[2] + patience <= now]
        left = [r for r in watched if r[2] + patience > now]
        if left:
            state.update(tuple(map(list, zip(*left))))
            state.setTimeoutTimestamp(min(-(-(r[2] + patience) // 1000) for r in left))
        elif state.exists:
            state.remove()
        alerts = [(order, offset, status, since) for order, offset, since, waiting, status in over if waiting]
        if alerts:
            yield pd.DataFrame(alerts, columns=["order_id", "order_offset", "order_status", "since"])

    waiting = ~F.col("is_delete") & F.coalesce(F.col("order_status").isin(UNSHIPPED), F.lit(False))
    orders = C.valid_changes(C.topic_records(log, "orders"), "orders").withWatermark("record_ts", delay).select(
        bucket("order_id"), "order_id", "offset", "record_ts", F.unix_micros("record_ts").alias("at"), waiting.alias("waiting"), "order_status")
    alerts = orders.groupBy("bucket").applyInPandasWithState(watch, ALERT, OPEN, "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.withColumn("since", F.timestamp_micros("since"))


def stalled_order_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, *, days: int = PATIENCE_DAYS, delay: str = LATENESS,
                         max_files_per_trigger: int | None = 1, fmt: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """Append alerts to ``sink``, each once, also after a restart; runs what is available."""
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger, fmt=fmt, options=options)
    return (stalled_orders(stream, days=days, delay=delay).writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
