"""Staging, keyed loads, integrity checks and row-level jobs against reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import ODD, SIZES, assert_same, folder, spark_rows
from tidemark.plans import layout as Y
from tidemark.plans import loads as L
from tidemark.plans import publish as U
from tidemark.plans import rows as R


CASES = [
    (L.staging_extract_load, L.STAGING_EXTRACT_LOAD_SQL),
    (L.staging_reload, L.STAGING_RELOAD_SQL),
    (L.table_append, L.TABLE_APPEND_SQL),
    (L.oltp_model_load, L.OLTP_MODEL_LOAD_SQL),
    (L.oltp_integrity_report, L.OLTP_INTEGRITY_REPORT_SQL),
    (L.primary_key_check, L.PRIMARY_KEY_CHECK_SQL),
    (L.foreign_key_check, L.FOREIGN_KEY_CHECK_SQL),
    (L.insert_if_absent, L.INSERT_IF_ABSENT_SQL),
    (L.dedup_reviews, L.DEDUP_REVIEWS_SQL),
    (L.distinct_geolocations, L.DISTINCT_GEOLOCATIONS_SQL),
    (L.backfill_categories, L.BACKFILL_CATEGORIES_SQL),
    (R.project_columns, R.PROJECT_COLUMNS_SQL),
    (R.assignment_cast, R.ASSIGNMENT_CAST_SQL),
    (R.filter_key_eq, R.FILTER_KEY_EQ_SQL),
    (R.update_where, R.UPDATE_WHERE_SQL),
    (R.delete_where, R.DELETE_WHERE_SQL),
    (R.order_rule_quarantine, R.ORDER_RULE_QUARANTINE_SQL),
    (Y.csv_load_roundtrip, Y.CSV_LOAD_ROUNDTRIP_SQL),
    (Y.partitioned_write, Y.PARTITIONED_WRITE_SQL),
    (Y.partition_backfill, Y.PARTITION_BACKFILL_SQL),
    (U.topic_read, U.TOPIC_READ_SQL),
    (U.bronze_change_ingest, U.BRONZE_CHANGE_INGEST_SQL),
    (U.cdc_json_roundtrip, U.CDC_JSON_ROUNDTRIP_SQL),
    (Y.lake_table_roundtrip, Y.LAKE_TABLE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("sf", SIZES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, duck, sf, job, sql):
    assert_same(job(spark, folder(sf)), duck(sf), sql)


@pytest.mark.parametrize("sf", SIZES)
def test_topic_write_keeps_positions(spark, duck, sf):
    out = U.topic_write(spark, folder(sf))
    assert_same(out, duck(sf), U.TOPIC_WRITE_SQL, ["topic", "partition", "key", "value"])


def test_rerun_adds_nothing(spark, duck):
    out = {r["table_name"]: r for r in L.oltp_rerun_reconcile(spark, folder("sf0.01")).collect()}
    loaded = {x[0]: x[1] for x in duck("sf0.01").sql(L.OLTP_MODEL_LOAD_SQL).fetchall()}
    assert set(out) == set(loaded)
    for name, row in out.items():
        assert row["added_on_rerun"] == 0
        assert row["loaded_rows"] == row["reloaded_rows"] == loaded[name]
        assert row["staged_rows"] > 0


def test_load_audit_counts(spark, duck):
    before = dt.datetime.now(dt.timezone.utc)
    audit = L.load_audit(spark, folder("sf0.01")).collect()
    model = {x[0]: x[1] for x in duck("sf0.01").sql(L.OLTP_MODEL_LOAD_SQL).fetchall()}
    staged = {x[0]: x[1] for x in duck("sf0.01").sql(L.STAGING_EXTRACT_LOAD_SQL).fetchall()}
    names = {"categories": "product_categories", "orders": "order_headers"}
    assert len({r["run_id"] for r in audit}) == 1 and len({r["loaded_at"] for r in audit}) == 1
    for r in audit:
        assert r["rows_read"] == staged[names.get(r["table_name"], r["table_name"])]
        assert r["rows_written"] == model[r["table_name"]]
        assert r["rows_dropped"] == r["rows_read"] - r["rows_written"] - r["rows_rejected"]
        assert r["loaded_at"].replace(tzinfo=dt.timezone.utc) >= before - dt.timedelta(seconds=1)


def test_insert_if_absent_twice_appends_nothing(spark):
    from tidemark.operators import keys as K
    items = spark.read.parquet(folder("sf0.01") + "/order_items.parquet")
    key = ["order_id", "order_item_id"]
    target = K.pick_row(items, key, L.ITEM_ORDER)
    assert K.insert_if_absent(target, items, key, L.ITEM_ORDER).count() == 0


def test_audit_defaults_one_time(spark):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    out = R.audit_defaults(spark, folder(ODD))
    times = out.select("created_at", "updated_at").distinct().collect()
    assert len(times) == 1 and times[0][0] == times[0][1]
    assert start <= times[0][0] <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert out.count() == spark.read.parquet(folder(ODD) + "/customers.parquet").count()


def test_left_join_keeps_every_item(spark):
    out = R.left_join_items_products(spark, folder(ODD))
    items = spark.read.parquet(folder(ODD) + "/order_items.parquet")
    assert out.count() == items.count()
    assert spark_rows(out, ["order_id", "order_item_id", "product_id", "price"]) == \
        spark_rows(items, ["order_id", "order_item_id", "product_id", "price"])
    products = spark.read.parquet(folder(ODD) + "/products.parquet").distinct()
    single = products.groupBy("product_id").count().where("count = 1").select("product_id")
    want = products.join(single, "product_id").select(
        "product_id", F.col("product_category_name").alias("c"), F.col("product_weight_g").alias("w"))
    got = out.join(want, "product_id")
    assert got.where(~F.col("product_category_name").eqNullSafe(F.col("c"))
                     | ~F.col("product_weight_g").eqNullSafe(F.col("w"))).count() == 0


def test_cdc_route_partition_depends_on_key(spark):
    out = U.cdc_route(spark, folder(ODD))
    per_key = out.groupBy("key_order_id", "key_payment_sequential").agg(
        F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert out.where("partition < 0 OR partition > 2").count() == 0
    assert out.count() == spark.read.parquet(folder(ODD) + "/order_payments.parquet").distinct().count()


def test_catalog_lifecycle(spark, tmp_path):
    import uuid

    from tidemark.sources import catalog as G
    ns = f"lake_{uuid.uuid4().hex[:8]}"
    G.create_namespace(spark, ns)
    name = f"{ns}.smoke"
    G.create_table(spark, name, spark.createDataFrame([], "id int, status string").schema,
                   location=str(tmp_path / "smoke"))
    G.append(spark.createDataFrame([(7, "packed"), (9, None)], "id int, status string"), name)
    assert sorted(map(tuple, G.scan(spark, name).collect())) == [(7, "packed"), (9, None)]
    assert "smoke" in [r["tableName"] for r in G.list_tables(spark, ns).collect()]
    G.drop_namespace(spark, ns)
    assert ns not in [r[0] for r in G.list_namespaces(spark).collect()]


def test_avro_roundtrip_or_skip(spark):
    from pyspark.sql.avro.functions import to_avro

    from tidemark.operators import envelopes as E
    rows = spark.read.parquet(folder("sf0.001") + "/order_payments.parquet").select(
        "order_id", "payment_sequential", "payment_type")
    try:
        rows.select(to_avro(F.col("order_id"))).limit(1).collect()
    except Exception as err:
        pytest.skip(f"Avro module not on the classpath: {type(err).__name__}")
    value_schema = (
        '{"type":"record","name":"v","fields":['
        '{"name":"order_id","type":["string","null"]},'
        '{"name":"payment_sequential","type":["int","null"]},'
        '{"name":"payment_type","type":["string","null"]}]}')
    key_schema = (
        '{"type":"record","name":"k","fields":['
        '{"name":"order_id","type":["string","null"]},'
        '{"name":"payment_sequential","type":["int","null"]}]}')
    enc = E.to_avro_records(rows, ["order_id", "payment_sequential"], key_schema, value_schema, 1, 2)
    back = E.from_avro_records(enc, {2: value_schema})
    assert spark_rows(back) == spark_rows(rows)
