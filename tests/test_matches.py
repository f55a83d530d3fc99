"""Orders meet their payments in two streams, within a week and once."""

import datetime as dt
import json

from tidemark import spec as S
from tidemark.streaming.matches import payment_match_stream

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def record(table, offset, days, **row):
    key = {k: row[k] for k in S.change_spec(table).key}
    value = row | {"__deleted": row.get("__deleted", "false")}
    return (bytearray(json.dumps(key).encode()), bytearray(json.dumps(value).encode()), S.topic_of(table), 0, offset,
            START + dt.timedelta(days=days), 0)


def order(offset, days, order_id, status="created", **more):
    return record("orders", offset, days, order_id=order_id, order_status=status, **more)


def payment(offset, days, order_id, number=1, value="5.00", **more):
    return record("order_payments", offset, days, order_id=order_id, payment_sequential=number, payment_value=value, **more)


def test_pairs_within_a_week_are_found_once(spark, tmp_path):
    # Made-up records in three deliveries; a second later is too late, and b was paid too early.
    second = 1 / 86_400
    deliveries = [
        [order(0, 0, "a"), order(1, 1, "b"), order(2, 1, "c", "approved"), payment(0, 0, "a"), payment(1, 1 - second, "b")],
        [order(0, 0, "a"), payment(0, 0, "a"), payment(2, 7, "a", 2), payment(3, 7 + second, "a", 3), payment(4, 2, "c"),
         payment(5, 2, "b", value="x"), payment(6, 3, "b", __deleted="true"), order(3, 7, "d")],
        [order(4, 90, "e"), payment(7, 14, "d"), payment(8, 90, "e"), payment(8, 90, "e")],
        [order(5, 120, "f"), payment(9, 120, "g")],
        [order(6, 121, "f"), payment(10, 121, "g")],
    ]
    source, sink, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    for rows in deliveries:  # a restart for each
        spark.createDataFrame(rows, S.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = payment_match_stream(spark, source, sink, checkpoint, max_files_per_trigger=None)
        query.awaitTermination()
    out = sorted((r["order_id"], r["payment_sequential"], r["order_offset"], r["payment_offset"], str(r["payment_value"]))
                 for r in spark.read.parquet(sink).collect())
    assert out == [("a", 1, 0, 0, "5.00"), ("a", 2, 0, 2, "5.00"), ("d", 1, 3, 7, "5.00"), ("e", 1, 4, 8, "5.00")]
    # Only records of the last week can still find a partner; all older ones are gone.
    states = query.recentProgress[-1].stateOperators
    assert sum(s.numRowsTotal for s in states if "Join" in s.operatorName) <= 4
