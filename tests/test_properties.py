"""Properties of the change operators on small generated logs.

Logs are made up for the tests: a few keys, inserts, updates and deletes at random
offsets, with redelivered records.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.operators import changes as C
from tidemark.operators import envelopes as E
from tidemark.operators.ordered import max_before, next_in_group

KEYS = ["a", "b", "c", "d"]
STATUS = ["created", "approved", "shipped", None]

record = st.tuples(st.sampled_from(KEYS), st.booleans(), st.sampled_from(STATUS))


def _log(spark, records):
    rows = []
    for offset, (key, deleted, status) in enumerate(records):
        value = {"order_id": key, "__deleted": "true"} if deleted else {
            "order_id": key, "customer_id": "c-" + key, "order_status": status,
            "order_purchase_timestamp": 1_700_000_000_000_000 + offset, "__deleted": "false"}
        rows.append((json.dumps({"order_id": key}).encode(), json.dumps(value).encode(),
                     S.topic_of("orders"), 0, offset, None, 0))
    return spark.createDataFrame(rows, S.LOG_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(record, min_size=1, max_size=25), st.integers(1, 4), st.data())
def test_any_batching_merges_to_the_one_shot_state(spark, records, batches, data):
    log = _log(spark, records)
    whole = C.current_state(log, "orders")
    order = data.draw(st.permutations(list(range(batches))))
    state = None
    for b in order:
        part = C.valid_changes(C.topic_records(log.where(F.col("offset") % batches == b), "orders"),
                               "orders")
        # a redelivered batch is applied twice
        for _ in range(2):
            state = C.merge_state(state, part, "orders") if state is not None else \
                C.latest_by_key(part, ["order_id"], C.state_columns("orders"), keep_deletes=True)
            state = state.cache()
    assert _rows(C.visible(state)) == _rows(whole)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(STATUS)), max_size=6),
       st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(STATUS)), max_size=6))
def test_snapshot_changes_turn_old_into_new(spark, old_rows, new_rows):
    schema = "order_id string, order_status string"
    old = spark.createDataFrame(list(dict(old_rows).items()), schema)
    new = spark.createDataFrame(list(dict(new_rows).items()), schema)
    env = E.snapshot_changes(old, new, ["order_id"], table="orders")
    flat = E.delete_rewrite(env, ["order_id"])
    applied = {r["order_id"]: r["order_status"] for r in old.collect()}
    for r in flat.collect():
        if r["__deleted"] == "true":
            applied.pop(r["order_id"])
        else:
            applied[r["order_id"]] = r["order_status"]
    assert applied == dict(new_rows)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(KEYS), st.integers(0, 50)), min_size=1, max_size=30),
       st.integers(1, 8))
def test_range_windows_equal_plain_windows(spark, rows, bucket):
    from pyspark.sql import Window
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "g string, o long, v long")
    w = Window.partitionBy("g").orderBy("o")
    want_next = df.withColumn("next_v", F.lead("v").over(w))
    want_max = df.withColumn("max_before", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    assert _rows(next_in_group(df, ["g"], "o", ["v"], bucket_size=bucket)) == _rows(want_next)
    assert _rows(max_before(df, ["g"], "o", "v", bucket_size=bucket)) == _rows(want_max)
