"""Operators on small rows built here, including odd ones (nulls, repeats, bad values).

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tidemark import spec as S
from tidemark.operators import changes as C
from tidemark.operators import envelopes as E
from tidemark.operators import keys as K
from tidemark.operators import rows as R
from tidemark.plans.changes import schema_history
from tidemark.sources.catalog import use_catalog
from tidemark.sources.csv import read_csv, write_csv
from tidemark.sources.jdbc import key_ranges
from tidemark.sources.log import land_bronze, partition_for


def _record(topic_table, key, value, offset, partition=0):
    raw = None if value is None else (value if isinstance(value, str) else json.dumps(value))
    return (json.dumps(key).encode(), None if raw is None else raw.encode(),
            S.topic_of(topic_table), partition, offset, dt.datetime(2024, 1, 1, 0, 0, offset), 0)


def test_decode_statuses(spark):
    good = {"order_id": "o1", "order_item_id": 1, "price": "10.50", "freight_value": "1.00",
            "shipping_limit_date": 1_700_000_000_000_000, "__deleted": "false"}
    rows = [
        _record("order_items", {"order_id": "o1", "order_item_id": 1}, good, 0),
        _record("order_items", {"order_id": "o1", "order_item_id": 1}, dict(good, price="12,50"), 1),
        _record("order_items", {"order_id": "o1", "order_item_id": 1}, '{"order_id":"o1","pri', 2),
        _record("order_items", {"order_id": "o1", "order_item_id": 1}, "[1, 2]", 3),
        _record("order_items", {"order_id": "o1", "order_item_id": 1}, {"order_id": "o1"}, 4),
        _record("order_items", {"order_id": "o1", "order_item_id": 1},
                {"order_id": "o1", "order_item_id": 1, "__deleted": "true"}, 5),
        _record("order_items", {"order_id": "o1", "order_item_id": 1}, None, 6),
        _record("order_items", {"order_id": "o1", "order_item_id": 1},
                dict(good, shipping_limit_date="2023-02-30"), 7),
    ]
    log = spark.createDataFrame(rows, S.LOG_SCHEMA)
    out = {r["offset"]: r for r in C.decode_changes(log, "order_items").collect()}
    assert [out[o]["status"] for o in range(6)] == [
        "valid", "bad_type", "malformed", "malformed", "malformed", "valid"]
    assert out[7]["status"] == "bad_type" and 6 not in out
    assert out[0]["price"] == pytest.approx(10.5) and out[0]["key_value"] == "o1|1"
    assert out[0]["shipping_limit_date"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert out[5]["is_delete"] and out[5]["price"] is None


def test_latest_state_key_reuse_and_stale_updates(spark):
    def order(status):
        return {"order_id": "k", "order_status": status, "__deleted": "false"}
    deleted = {"order_id": "k", "__deleted": "true"}
    rows = [_record("orders", {"order_id": "k"}, v, o) for o, v in
            enumerate([order("created"), order("approved"), deleted, order("created"), deleted])]
    log = spark.createDataFrame(rows, S.LOG_SCHEMA)
    assert C.current_state(log, "orders").count() == 0
    revived = log.unionByName(spark.createDataFrame(
        [_record("orders", {"order_id": "k"}, order("shipped"), 9)], S.LOG_SCHEMA))
    state = C.current_state(revived, "orders").collect()
    assert [(r["order_status"], r["source_offset"]) for r in state] == [("shipped", 9)]
    # a stale update (lower offset) merged later loses to the stored delete marker
    stored = C.latest_by_key(C.valid_changes(log, "orders"), ["order_id"],
                             C.state_columns("orders"), keep_deletes=True)
    stale = C.valid_changes(log.where("offset = 1"), "orders")
    assert C.visible(C.merge_state(stored, stale, "orders")).count() == 0


def test_pick_row_orders_nulls_last_and_never_mixes(spark):
    df = spark.createDataFrame(
        [("k", None, "z"), ("k", "b", None), ("k", "b", "a"), ("j", None, None)],
        "key string, a string, b string")
    got = sorted(map(tuple, K.pick_row(df, ["key"], ["a", "b"]).collect()))
    assert got == [("j", None, None), ("k", "b", "a")]


@pytest.mark.parametrize("case", ["few repeats", "many repeats", "one hash for all keys"])
@pytest.mark.parametrize("key", [["key"], []])
def test_pick_among_repeats_picks_the_same_rows(spark, tmp_path, monkeypatch, case, key):
    df = spark.createDataFrame(
        [("k", None, "z"), ("k", "b", None), ("k", "b", "a"), ("k", "b", "a"), ("j", None, None), ("j", None, None),
         ("i", "c", None)], "key string, a string, b string")
    want = K.pick_row(df, key, ["b", "a"]) if key else df.distinct()
    if case == "one hash for all keys":
        monkeypatch.setattr(K.F, "xxhash64", lambda *cols: F.lit(1).cast("long"))
    bound = {"max_bytes": 0} if case == "many repeats" else {}
    got = K.pick_among_repeats(df, key, str(tmp_path / "repeats"), ["b", "a"], **bound)
    assert spark_rows(got) == spark_rows(want)


def test_primary_key_violations_group_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), (None, 1, "x"), ("b", None, "x"),
         ("c", 2, "x")], "k1 string, k2 int, v string")
    got = {r["key_value"]: (r["rows"], r["distinct_rows"])
           for r in K.primary_key_violations(df, ["k1", "k2"]).collect()}
    assert got == {"a|1": (3, 2), None: (2, 2)}


def test_category_orphans_and_backfill(spark):
    """Three products: known, unknown and null category (2 / 1 orphans, then 1 / 0)."""
    cats = spark.createDataFrame([("toys", "toys")], "product_category_name string, e string")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "garden"), ("p3", None)],
                                     "product_id string, product_category_name string")
    before = K.orphan_counts(products, "product_category_name", cats).first()
    assert (before["orphans"], before["orphans_non_null"]) == (2, 1)
    extra = K.backfill_parent(cats, products, "product_category_name", cats.columns)
    assert spark_rows(extra) == spark_rows(spark.createDataFrame([("garden", None)], cats.schema))
    after = K.orphan_counts(products, "product_category_name", cats.unionByName(extra)).first()
    assert (after["orphans"], after["orphans_non_null"]) == (1, 0)
    again = K.backfill_parent(cats.unionByName(extra), products, "product_category_name", cats.columns)
    assert again.count() == 0


def test_keyless_insert_is_idempotent(spark):
    """An exact repeat and a null zip go; two points of one zip both stay; rerun adds none."""
    geo = spark.createDataFrame([("01234", 1.0), ("01234", 1.0), ("01234", 2.0), (None, 3.0)],
                                "zip string, lat double").where(F.col("zip").isNotNull())
    empty = spark.createDataFrame([], geo.schema)
    first = K.insert_if_absent(empty, geo, [])
    assert sorted(map(tuple, first.collect())) == [("01234", 1.0), ("01234", 2.0)]
    assert K.insert_if_absent(first, geo, []).count() == 0


def test_update_and_delete_keep_unknown_conditions(spark):
    df = spark.createDataFrame([(1, "devolver já"), (None, "devolver"), (1, None), (2, "devolver")],
                               "score int, msg string")
    kept = R.delete_where(df, (F.col("score") == 1) & F.col("msg").contains("devolver"))
    assert kept.count() == 3
    upd = R.update_where(df, F.col("score") == 1, {"msg": F.lit("x")})
    assert sorted(map(tuple, upd.collect()), key=repr) == sorted(
        [(1, "x"), (None, "devolver"), (1, "x"), (2, "devolver")], key=repr)


def test_assignment_cast_fails_rather_than_wrapping(spark):
    df = spark.createDataFrame([(7,), (None,)], "w int")
    assert [r[0] for r in R.assignment_cast(df, {"w": S.MONEY}).collect()] == [
        pytest.approx(7), None]
    too_big = spark.createDataFrame([(10**17,)], "w long")
    with pytest.raises(Exception):
        R.assignment_cast(too_big, {"w": S.MONEY}).collect()


def test_insert_update_delete_give_c_u_d_and_empty_state(spark):
    schema = "order_id string, order_status string"
    empty = spark.createDataFrame([], schema)
    one = spark.createDataFrame([("o1", "created")], schema)
    shipped = spark.createDataFrame([("o1", "shipped")], schema)
    ops = [E.snapshot_changes(a, b, ["order_id"], table="orders").first()["op"]
           for a, b in [(empty, one), (one, shipped), (shipped, empty)]]
    assert ops == ["c", "u", "d"]
    flat = E.delete_rewrite(E.snapshot_changes(shipped, empty, ["order_id"], table="orders"),
                            ["order_id"]).first()
    assert (flat["order_id"], flat["order_status"], flat["__deleted"]) == ("o1", None, "true")
    uncaptured = E.snapshot_changes(empty, one, ["order_id"], table="product_categories")
    assert E.captured_envelopes(uncaptured, S.CAPTURE_PATTERN).count() == 0


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    rows = [
        ("r1", "o1", 5, None, "", dt.datetime(2023, 1, 1, 1, 2, 3, 456789), None),
        ("r2", "o2", None, " lead, trail ", 'line1\r\nline2\nq"uote"\\"', dt.datetime(2023, 1, 1), None),
        ("#r3", "", 1, "ñ emoji \U0001f641", '"', None, dt.datetime(2024, 2, 2, 0, 0, 0, 1)),
        ("01234", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, S.EXTRACTS["order_reviews"].schema)
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), S.EXTRACTS["order_reviews"].schema)
    assert spark_rows(back) == spark_rows(df)


def test_csv_bad_value_fails_the_load(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("review_id,order_id,review_score\nr1,o1,five\n")
    schema = "review_id string, order_id string, review_score int"
    with pytest.raises(Exception):
        read_csv(spark, str(path), spark.createDataFrame([], schema).schema).collect()


# Made-up values: each looks like a record but isn't one JSON object with a string flag.
NOT_RECORDS = ["{'order_id':'a','__deleted':'false'}", '{"order_id":"a","__deleted":"false"} xyz',
               '{"order_id":"a","__deleted":"false"}{"order_id":"b","__deleted":"false"}',
               '{"order_id":"a","__deleted":"false"},{"order_id":"b","__deleted":"false"}',
               '{"order_id":"a","__deleted":"false"}]', '{"order_id":"a","__deleted":"false"}] xyz',
               '{"order_id":"a","__deleted":"false"},{"__end_of_text":"1"}]',
               '[{"order_id":"a","__deleted":"false"}]', '{"order_id":"a","__deleted":false}',
               '{"order_id":"a","note":"\\"__deleted\\":\\"x","__deleted":false}', "null", "", "1"]


def test_only_single_json_objects_are_records(spark, tmp_path):
    values = [*NOT_RECORDS, ' {"order_id":"a" , "__deleted" : "false"} ']
    log = spark.createDataFrame([_record("orders", {"order_id": "a"}, v, o) for o, v in enumerate(values)], S.LOG_SCHEMA)
    want = ["malformed"] * len(NOT_RECORDS) + ["valid"]
    assert [r["status"] for r in C.decode_changes(log, "orders").orderBy("offset").collect()] == want
    assert [r["status"] for r in C.decode_captured_once(log).orderBy("offset").collect()] == want
    log.write.parquet(str(tmp_path / "change_log.parquet"))
    assert [(r["fields"], r["records"]) for r in schema_history(spark, str(tmp_path)).collect()] == [(["order_id"], 1)]


def test_landing_on_a_foreign_table_fails_and_adds_nothing(spark, tmp_path):
    log = spark.createDataFrame([_record("orders", {"order_id": "a"}, {"__deleted": "false"}, o) for o in (0, 1, 1)], S.LOG_SCHEMA)
    bronze = str(tmp_path / "bronze")
    land_bronze(log, bronze, "first")
    land_bronze(log, bronze, "second")
    assert spark.read.parquet(bronze).count() == 2
    other = str(tmp_path / "other")
    spark.read.parquet(bronze).withColumnRenamed("offset", "position").write.parquet(other)
    with pytest.raises(AnalysisException):
        land_bronze(log, other, "third")
    assert spark.read.parquet(other).count() == 2


def test_a_key_has_one_partition_wherever_it_is_published(spark, tmp_path):
    rows = spark.createDataFrame([(f"o{i % 50}", i % 3, i) for i in range(300)], "order_id string, payment_sequential int, v int")
    key = ["order_id", "payment_sequential"]
    routed = {(r["key_order_id"], r["key_payment_sequential"], r["partition"]) for r in E.route(rows, "t", key).collect()}
    encoded = E.encode_records(rows, key, ["v"]).withColumn("partition", partition_for(F.col("key")))
    assert len(routed) == 150 == len({x[:2] for x in routed})
    assert routed == {(r["order_id"], r["payment_sequential"], r["partition"]) for r in encoded.collect()}


def test_catalog_can_be_chosen(spark):
    use_catalog(spark, "spark_catalog")
    assert spark.catalog.currentCatalog() == "spark_catalog"


def test_text_key_ranges_meet_every_row_once(spark):
    keys = [None, "", "a", "b", "b'c", "m", "z", "zz"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    for bounds in ([], ["m"], ["b", "b'c", "z"]):
        found = [r["k"] for c in key_ranges("k", bounds) for r in df.where(c).collect()]
        assert sorted(found, key=str) == sorted(keys, key=str)


def test_once_per_position(spark):
    rows = [_record("orders", {"order_id": "a"}, {"order_id": "a", "__deleted": "false"}, o)
            for o in [0, 1, 1, 2, 2, 2]]
    log = spark.createDataFrame(rows, S.LOG_SCHEMA)
    assert sorted(r["offset"] for r in C.once_per_position(log).collect()) == [0, 1, 2]


def test_csv_extract_edges_bind_by_position(spark, tmp_path):
    # made-up extract: byte-order mark, misspelt header, quoted newline, doubled quote,
    # empty field next to a quoted empty string, and a zip with a leading zero
    text = ('﻿product_category_name,product_category_name_englsh\r\n'
            'cama_mesa,"bed ""and"" table\nlinen"\r\n'
            '01234,\r\n'
            'vazio,""\r\n')
    path = tmp_path / "categories.csv"
    path.write_bytes(text.encode("utf-8"))
    df = read_csv(spark, str(path), S.EXTRACTS["product_categories"].schema)
    got = sorted(map(tuple, df.collect()))
    assert got == [("01234", None), ("cama_mesa", 'bed "and" table\nlinen'), ("vazio", "")]


def test_align_batches_union_of_columns(spark):
    from tidemark.operators.evolution import align_batches
    # made-up batches written under two schema versions
    v1 = spark.createDataFrame([("c1", "sp")], "customer_id string, customer_state string")
    v2 = spark.createDataFrame([("c2", "rj", "gold"), ("c3", None, None)],
                               "customer_id string, customer_state string, loyalty_level string")
    out = align_batches([v1, v2])
    assert out.columns == ["customer_id", "customer_state", "loyalty_level"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [("c1", "sp", None), ("c2", "rj", "gold"), ("c3", None, None)], key=repr)


def test_approx_distinct_within_bound(spark):
    from tidemark.operators.profile import approx_distinct
    df = spark.range(0, 50_000).select((F.col("id") % 7919).alias("v"))
    est = approx_distinct(df, F.col("v")).first()[0]
    assert abs(est - 7919) <= 0.05 * 7919
