"""Stored state of streams, partition backfills, rejected rows and repeated keys."""

import glob

from pyspark.sql import functions as F

from tests.conftest import folder
from tidemark.operators import keys as K
from tidemark.operators import layout as L
from tidemark.plans import loads
from tidemark.plans.changes import orders_current_from_log
from tidemark.sources.tables import read_log
from tidemark.streaming import changes as T


def test_state_is_folded_after_some_batches(spark, tmp_path):
    state, log = str(tmp_path / "state"), read_log(spark, folder("sf0.001"))
    batch = lambda b: log.where(F.col("offset") % 7 == b)
    for b in range(7):
        T.merge_batch(batch(b), b, "orders", state, fold_batches=3)
    rows = lambda: sorted(map(str, T.current_rows(spark, state, "orders").collect()))
    want = sorted(map(str, orders_current_from_log(spark, folder("sf0.001")).collect()))
    assert rows() == want != []
    # Readers take the folded state and the batches since, not the parts before it.
    read = T.latest_state(spark, state, "orders").inputFiles()
    assert read and all("/generation=2/" in f for f in read) and len(glob.glob(f"{state}/stream=*/generation=0/*")) == 3
    T.merge_batch(batch(6), 6, "orders", state, fold_batches=3)  # replayed, with and without a fold
    assert rows() == want
    T.merge_batch(batch(0), 0, "orders", state, "another stream", fold_batches=3)
    assert rows() == want


def test_a_partition_without_fresh_rows_ends_up_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "v int, m string")
    L.partitioned_write(df, path, "m", max_rows_per_file=10)
    L.overwrite_partitions(spark.createDataFrame([(20, "b")], "v int, m string"), path, "m", ["b", "c", "d"], max_rows_per_file=10)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (20, "b")]


def test_repeated_and_incomplete_keys(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("b", None, "x"), (None, None, "x"), (None, None, "x")]
    out = K.primary_key_violations(spark.createDataFrame(rows, "k string, n int, v string"), ["k", "n"]).collect()
    assert sorted(map(tuple, out), key=str) == [("a|1", 3, 2), (None, 3, 2)]


def test_rejected_rows_are_kept_aside(spark, tmp_path):
    stats = {s["table_name"]: s for s in loads.load_model(spark, folder("sf0.01"), str(tmp_path / "model"))}
    assert stats["orders"]["rows_rejected"] > 0
    assert spark.read.parquet(f"{tmp_path}/model/orders").count() == stats["orders"]["rows_written"]
