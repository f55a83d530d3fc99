"""Curated reports, shared orders and the start of a lake, against reference SQL and made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import SIZES, assert_same, folder
from tidemark.operators import changes as C
from tidemark.plans import lakehouse, reports, sharing
from tidemark.plans.changes import AS_OF, replay_as_of
from tidemark.sources.tables import read_extract, read_log


@pytest.mark.parametrize("sf", SIZES)
@pytest.mark.parametrize("job,sql", [
    (reports.sales_cube, reports.SALES_CUBE_SQL),
    (reports.daily_order_backlog, reports.DAILY_ORDER_BACKLOG_SQL),
    (sharing.share_anonymised_orders, sharing.SHARE_ANONYMISED_ORDERS_SQL),
    (lakehouse.lake_bootstrap, lakehouse.LAKE_BOOTSTRAP_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs(spark, duck, sf, job, sql):
    assert assert_same(job(spark, folder(sf)), duck(sf), sql)


def test_cube_counts_orders_and_people_once(spark):
    lines = spark.createDataFrame([
        ("2023-01", "SP", "toys", "o1", "ann", 2, 5), ("2023-01", "SP", None, "o1", "ann", 1, None),
        ("2023-02", "SP", "toys", "o2", "ann", 1, 7), ("2023-02", None, "toys", "o3", None, 4, None)],
        "purchase_month string, customer_state string, category_english string, order_id string, person string, items long, revenue long")
    out = {tuple(r[:6]): tuple(map(int, r[6:])) for r in reports.cube_totals(lines).select(
        *reports.CUBE_DIMENSIONS.values(), *reports.CUBE_DIMENSIONS, "items", "orders", "customers", "revenue").collect()}
    assert out[True, True, True, None, None, None] == (8, 3, 1, 12)
    assert out[True, False, True, None, "SP", None] == (4, 2, 1, 12)
    assert out[True, False, True, None, None, None] == (4, 1, 0, 0)  # the unknown state
    assert out[True, True, False, None, None, None] == (1, 1, 1, 0)  # the unknown category
    assert out[False, True, True, "2023-01", None, None] == (3, 1, 1, 5)
    assert len(out) == 1 + 2 + 2 + 2 + 3 + 3 + 3 + 4


def test_backlog_agrees_with_a_replay(spark):
    day = (AS_OF - dt.timedelta(days=1)).date()
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    backlog = reports.daily_order_backlog(spark, folder("sf0.01")).where(F.col("snapshot_date") == F.lit(day))
    assert rows(backlog.select("order_status", "orders")) == rows(replay_as_of(spark, folder("sf0.01")).groupBy("order_status").count()) != []


def test_late_records_and_deletes_in_the_backlog(spark):
    day = lambda n: dt.date(2023, 1, n)
    last = [("a", day(1), (1, False, "new")), ("a", day(3), (5, False, "sent")), ("a", day(4), (3, False, "paid")), ("a", day(5), (6, True, None)),
            ("b", day(2), (2, False, None)), ("c", day(3), (4, True, None))]
    df = spark.createDataFrame(last, "order_id string, day date, newest struct<offset: long, is_delete: boolean, order_status: string>")
    out = sorted(((r[0].day, r[1], r[2]) for r in reports.daily_backlog(df, day(6)).collect()), key=str)
    assert out == sorted([(1, "new", 1), (2, "new", 1), (3, "sent", 1), (4, "sent", 1), *((n, None, 1) for n in range(2, 7))], key=str)


def test_areas_hide_each_person_among_others(spark, tmp_path):
    homes = [("12345", f"p{i}") for i in range(3)] * 2 + [("12344", "p3"), ("12300", "p0"), ("12999", "q1"), ("99999", "q2"), (None, "q3"), ("12345", None), ("1234", "p4")]
    df = spark.createDataFrame(homes, "zip string, person string")
    out = {r["zip"]: r["area"] for r in sharing.crowded_areas(df, str(tmp_path), crowd=3).collect()}
    assert out == {"12345": "12345", "12344": "123", "1234": "123", "12300": "123"}
    out = {r["zip"]: r["area"] for r in sharing.crowded_areas(df, str(tmp_path / "two"), crowd=2).collect()}
    assert out == {"12345": "12345", "12344": "1234", "1234": "1234", "12300": "12", "12999": "12"}


def test_every_shared_area_holds_ten_people(spark):
    out = sharing.share_anonymised_orders(spark, folder("sf0.01"), secret="another")
    people = out.where("area is not null").groupBy("area").agg(F.count_distinct("person_ref").alias("n"))
    assert people.count() > 0 and people.where(F.col("n") < sharing.CROWD).count() == 0
    assert spark.sql("SHOW TABLES IN shared").count() > 0


def test_a_lake_started_from_extracts_takes_the_log_in_parts(spark):
    log = read_log(spark, folder("sf0.001"))
    changes = C.valid_changes(C.topic_records(log, "order_items"), "order_items")
    start = lakehouse.extract_state(read_extract(spark, folder("sf0.001"), "order_items"), "order_items")
    keys = lambda state: sorted(map(tuple, C.visible(state).select("order_id", "order_item_id", "source_offset").collect()))
    at_once = C.merge_state(start, changes, "order_items")
    newer = C.merge_state(start.unionByName(start), changes.where("offset % 2 = 1"), "order_items")
    assert keys(C.merge_state(newer, changes.where("offset % 2 = 0"), "order_items")) == keys(at_once) != []
