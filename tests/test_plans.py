"""Plan shape of the main operators: no pairs, no Python rows, windows always partitioned,
filters and projections at the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import folder
from tidemark.operators import changes as C
from tidemark.operators import keys as K
from tidemark.operators.ordered import max_before, next_in_group
from tidemark.plans import changes as P
from tidemark.plans import publish as U
from tidemark.plans import loads as L
from tidemark.plans import model as M
from tidemark.sources.tables import read_extract, read_log

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def frames(spark):
    d = folder("sf0.01")
    log = read_log(spark, d)
    customers = C.valid_changes(C.topic_records(log, "customers"), "customers")
    positions = log.select("topic", "partition", "offset", "timestamp")
    return {
        "current_state": C.current_state(log, "orders"),
        "decode_captured_once": C.decode_captured_once(log),
        "next_in_group": next_in_group(customers, ["customer_id"], "offset", ["record_ts"]),
        "max_before": max_before(positions, ["topic", "partition"], "offset", "timestamp"),
        "orphan_counts": K.orphan_counts(read_extract(spark, d, "order_items"), "seller_id",
                                         read_extract(spark, d, "sellers")),
        "primary_key": K.primary_key_violations(read_extract(spark, d, "order_items"),
                                                ["order_id", "order_item_id"]),
        "order_facts": M.order_facts(spark, d),
        "zip_lookup": M.zip_lookup(read_extract(spark, d, "geolocations")),
        "order_status_history": P.order_status_history(spark, d),
        "schema_history": P.schema_history(spark, d),
        "topic_offset_audit": P.topic_offset_audit(spark, d),
        "integrity": L.oltp_integrity_report(spark, d),
    }


@pytest.fixture(scope="module")
def plans(spark):
    return {name: plan_text(df) for name, df in frames(spark).items()}


def test_no_pairs_and_no_python(plans):
    for name, text in plans.items():
        for bad in FORBIDDEN:
            assert bad not in text, f"{name}: {bad}"


def test_windows_are_partitioned(plans):
    assert re.findall(r"Arguments: \[.*?\], \[(.*?)\], \[", plans["next_in_group"])
    for name, text in plans.items():
        for spec in re.findall(r"Arguments: \[.*?\], \[(.*?)\], \[", text):
            assert spec.strip(), f"{name}: window without partitioning"


def test_topic_filter_and_projection_reach_the_scan(plans):
    text = plans["current_state"]
    assert "EqualTo(topic,retail.oltp.orders)" in text
    read_schema = re.search(r"ReadSchema: (struct<.*?>)\n", text).group(1)
    assert "timestampType" not in read_schema and "partition" not in read_schema


def test_latest_per_key_is_partially_aggregated(plans):
    text = plans["current_state"]
    assert "partial_max" in text and "Window" not in text


def test_range_windows_shuffle_their_rows_once(spark):
    d = folder("sf0.01")
    customers = C.valid_changes(C.topic_records(read_log(spark, d), "customers"), "customers")
    positions = read_log(spark, d).select("topic", "partition", "offset", "timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (next_in_group(customers, ["customer_id"], "offset", ["record_ts"]),
                   max_before(positions, ["topic", "partition"], "offset", "timestamp")):
            buf = io.StringIO()
            with contextlib.redirect_stdout(buf):
                df.explain()
            tree = buf.getvalue()
            large = [line for line in tree[tree.index("SortMergeJoin"):].splitlines()[1:] if line.lstrip().startswith(":")]
            assert sum("Exchange" in line for line in large) == 1, tree
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [P.silver_change_decode, P.change_record_quarantine, U.topic_write])
def test_jobs_read_the_log_once(spark, job):
    assert len(re.findall(r"Location: .*change_log", plan_text(job(spark, folder("sf0.01"))))) <= 1


def test_model_load_shuffles_no_whole_rows(spark, tmp_path, monkeypatch):
    write, written = L._write_counted, {}

    def noted(df, path):
        written[path.removeprefix(f"{tmp_path}/")] = plan_text(df)
        return write(df, path)

    monkeypatch.setattr(L, "_write_counted", noted)
    L.load_model(spark, folder("sf0.001"), str(tmp_path))
    for table in ("geolocations", "customers", "sellers", "products", "orders", "order_items", "order_payments",
                  "order_reviews"):
        assert "hashpartitioning" not in written[table], written[table]
