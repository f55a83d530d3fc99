"""Jobs on the change history against reference SQL and hand-written rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.operators import changes as C
from tidemark.plans import changes as P
from tidemark.plans import history as H
from tests.conftest import SIZES, assert_same, folder
from tests.test_matches import START, order, record


@pytest.mark.parametrize("sf", SIZES)
@pytest.mark.parametrize("job,sql", [
    (H.orders_with_customer_version, H.ORDERS_WITH_CUSTOMER_VERSION_SQL),
    (H.erase_deleted_customers, H.ERASE_DELETED_CUSTOMERS_SQL),
    (H.source_lake_reconcile, H.SOURCE_LAKE_RECONCILE_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs(spark, duck, sf, job, sql):
    assert_same(job(spark, folder(sf)), duck(sf), sql)


def customer(offset, days, customer_id="c", city="x", **more):
    return record("customers", offset, days, customer_id=customer_id, customer_city=city, **more)


def write_log(spark, path, rows):
    spark.createDataFrame(rows, S.LOG_SCHEMA).write.mode("overwrite").parquet(f"{path}/change_log.parquet")
    return str(path)


def micros(days):
    return int((START + dt.timedelta(days=days)).timestamp() * 1_000_000)


def test_orders_take_the_version_of_their_time(spark, tmp_path):
    # Made-up customer: known on day 1, moved on day 5, deleted on day 8, back on day 10.
    records = [customer(0, 1, city="first"), customer(1, 5, city="second"), customer(2, 8, __deleted="true"), customer(3, 10, city="third")]
    days = {"a": 0, "b": 1, "c": 4.9, "d": 5, "e": 8, "f": 9, "g": 10, "h": 500}
    orders = [order(i, 20, o, customer_id="c", order_purchase_timestamp=micros(d)) for i, (o, d) in enumerate(days.items())]
    orders += [order(20, 20, "no time", customer_id="c"), order(21, 20, "unknown", customer_id="z", order_purchase_timestamp=micros(5)),
               order(22, 20, "nobody", order_purchase_timestamp=micros(5))]
    want = {"a": None, "b": "first", "c": "first", "d": "second", "e": None, "f": None, "g": "third", "h": "third",
            "no time": None, "unknown": None, "nobody": None}
    path = write_log(spark, tmp_path / "log", records + orders)
    for search_range in (H.SEARCH_RANGE, 86_400_000_000):
        out = H.orders_with_customer_version(spark, path, search_range).collect()
        assert len(out) == len(want) and {r["order_id"]: r["customer_city"] for r in out} == want
    # Later records of the customer change no order made before them.
    path = write_log(spark, tmp_path / "more", records + orders + [customer(4, 600, city="fourth"), customer(5, 700, __deleted="true")])
    assert {r["order_id"]: r["customer_city"] for r in H.orders_with_customer_version(spark, path).collect()} == want


def test_erasing_twice_replaces_nothing(spark, tmp_path):
    broken = list(customer(3, 3, "gone"))
    broken[1] = bytearray(b'{"customer_id":"gone","customer_city":"cut o')
    rows = [customer(0, 0, "gone"), customer(1, 1, "back"), customer(2, 2, "back", __deleted="true"), tuple(broken),
            customer(4, 4, "gone", __deleted="true"), customer(5, 5, "back", city="y"), customer(5, 5, "back", city="y")]
    path = write_log(spark, tmp_path, rows)
    out = H.erase_deleted_customers(spark, path)
    assert {r["offset"]: (r["value"] is None, r["erased"]) for r in out.collect()} == {
        0: (True, True), 1: (False, False), 2: (False, False), 3: (True, True), 4: (False, False), 5: (False, False)}
    again = out.drop("erased").withColumn("topic", F.lit(S.topic_of("customers"))).withColumn("timestampType", F.lit(0))
    assert H.erase_deleted(again, "customers").where("erased").count() == 0
    state = lambda log: sorted(map(tuple, C.current_state(log, "customers").collect()))
    assert state(again) == state(spark.read.parquet(f"{path}/change_log.parquet")) != []


def test_one_equal_row_is_enough(spark):
    source = spark.createDataFrame([("a", 1, None), ("a", 2, "x"), ("b", 1, None), ("c", None, None), ("d", 1, "x"), ("d", 1, "x")], "k string, v int, w string")
    copy = spark.createDataFrame([("x", "a", 2), (None, "b", 1), ("y", "d", 1), (None, "e", None)], "w string, k string, v long")
    out = {r["k"]: r["outcome"] for r in H.compare_tables(source, copy, ["k"]).collect()}
    assert out == {"a": "matching", "b": "matching", "c": "only_source", "d": "differing", "e": "only_copy"}


def test_erased_history_gives_the_same_customers(spark, tmp_path):
    H.erase_deleted_customers(spark, folder("sf0.01")).drop("erased").withColumn("topic", F.lit(S.topic_of("customers"))) \
        .withColumn("timestampType", F.lit(0)).select(*S.LOG_COLUMNS).write.parquet(f"{tmp_path}/change_log.parquet")
    rows = lambda path: sorted(map(str, P.customers_current_from_log(spark, path).collect()))
    assert rows(str(tmp_path)) == rows(folder("sf0.01"))
