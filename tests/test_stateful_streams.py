"""Streams that keep state: sales boards take back what changes, alerts come without another record."""

import datetime as dt
import glob

import pytest

from tests.test_matches import START, order, record
from tidemark import spec as S
from tidemark.streaming import changes
from tidemark.streaming.alerts import stalled_order_stream
from tidemark.streaming.boards import sales_board, sales_board_stream


def item(offset, order_id, seller="s", price="2.50", day=0, **more):
    created = int((START + dt.timedelta(days=day)).timestamp() * 1_000_000) if day is not None else None
    return record("order_items", offset, offset / 10, order_id=order_id, order_item_id=1, seller_id=seller, price=price,
                  freight_value=None, created_at=created, **more)


def deliver(spark, rows, source):
    spark.createDataFrame(rows, S.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)


@pytest.fixture(params=[None, 1, 3])
def buckets(request, monkeypatch):
    """As many buckets of state as usual, or so few that keys share them."""
    if request.param:
        monkeypatch.setattr(changes, "STATE_BUCKETS", request.param)
    return request.param


def test_the_board_is_right_after_every_batch(spark, tmp_path, buckets):
    # Made-up records: prices are corrected, items change hands, go and come back, and positions repeat.
    gone = record("order_items", 4, 1, order_id="b", order_item_id=1, __deleted="true")
    steps = [
        ([item(0, "a"), item(1, "b", price="9007199254740993.01"), item(2, "c", None, day=None)],
         [(0, "s", 2, "9007199254740995.51"), (None, None, 1, "2.50")]),
        ([item(0, "a"), item(3, "a", price="0.07"), gone, item(1, "b", price="9007199254740993.01")],
         [(0, "s", 1, "0.07"), (None, None, 1, "2.50")]),
        ([item(5, "a", "t", "1.00"), item(6, "b", "t", None, day=1)],
         [(0, "t", 1, "1.00"), (1, "t", 1, "0.00"), (None, None, 1, "2.50")]),
        ([gone, item(5, "a", "t", "1.00")], [(0, "t", 1, "1.00"), (1, "t", 1, "0.00"), (None, None, 1, "2.50")]),
    ]
    source, board, checkpoint = (str(tmp_path / x) for x in ("in", "board", "checkpoint"))
    assert sales_board(spark, board).count() == 0
    for rows, want in steps:  # a restart for each
        deliver(spark, rows, source)
        sales_board_stream(spark, source, board, checkpoint, fold_batches=2).awaitTermination()
        out = [((r["sale_date"] - START.date()).days if r["sale_date"] else None, r["seller_id"], r["items"], str(r["revenue"]))
               for r in sales_board(spark, board).collect()]
        assert sorted(out, key=str) == sorted(want, key=str)
        assert {str(r["freight"]) for r in sales_board(spark, board).collect()} == {"0.00"}
    assert glob.glob(f"{board}/stream=*/generation=1/batch=-1")


def test_each_stalled_order_is_told_once(spark, tmp_path, buckets):
    # Made-up records; a second before the fifth day is in time, the fifth day itself is too late.
    second = 1 / 86_400
    deliveries = [
        [order(0, 0, "a"), order(1, 0, "b"), order(2, 0, "c", "shipped"), order(3, 1, "d"), order(4, 1, "e", None)],
        [order(0, 0, "a"), order(5, 5 - second, "a", "approved"), order(6, 5, "b", "shipped"), record("orders", 7, 5, order_id="d", __deleted="true")],
        [order(1, 0, "b"), order(8, 30, "f")],
        [order(0, 0, "a"), order(5, 5 - second, "a", "approved"), order(9, 60, "f", "shipped")],
    ]
    source, sink, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    for rows in deliveries:
        deliver(spark, rows, source)
        query = stalled_order_stream(spark, source, sink, checkpoint)
        query.awaitTermination()
    out = sorted((r["order_id"], r["order_offset"], r["order_status"]) for r in spark.read.parquet(sink).collect())
    assert out == [("a", 5, "approved"), ("b", 1, "created"), ("f", 8, "created")]
    assert query.recentProgress[-1].stateOperators[0].numRowsTotal == 1  # the order that may still change


def test_many_keys_share_few_states(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "STATE_BUCKETS", 4)
    source = str(tmp_path / "in")
    deliver(spark, [item(i, f"o{i}") for i in range(40)] + [order(i, 0, f"o{i}") for i in range(40)], source)
    for query in (sales_board_stream(spark, source, str(tmp_path / "board"), str(tmp_path / "a")),
                  stalled_order_stream(spark, source, str(tmp_path / "out"), str(tmp_path / "b"))):
        query.awaitTermination()
        assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) == 4
    assert sales_board(spark, str(tmp_path / "board")).agg({"items": "sum"}).first()[0] == 40
