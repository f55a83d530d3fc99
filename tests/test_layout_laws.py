"""Layout laws: files per partition and their size, untouched partitions, log order."""

import datetime as dt
import glob
import os
import time

from pyspark.sql import functions as F

from tests.conftest import folder
from tidemark.operators import layout as L
from tidemark.plans import changes as P
from tidemark.plans import layout as Y
from tidemark.plans import publish as U
from tidemark.sources import log as G
from tidemark.sources.tables import read_extract, read_log


def test_partitioned_write_bounds_rows_per_file(spark, tmp_path):
    items = Y.with_ship_month(read_extract(spark, folder("sf0.01"), "order_items"))
    path = str(tmp_path / "items")
    L.partitioned_write(items, path, "ship_month", max_rows_per_file=50)
    per_file = spark.read.parquet(path).groupBy(F.input_file_name().alias("f"), "ship_month").count()
    assert per_file.agg(F.max("count")).first()[0] <= 50
    assert per_file.select("f", "ship_month").distinct().groupBy("f").count().where("count > 1").count() == 0
    assert spark.read.parquet(path).count() == items.count()


def test_refresh_rewrites_only_touched_days(spark, tmp_path):
    # made-up records over three days; one late record on the second day
    rows = [("orders", dt.date(2024, 1, d), late) for d, late in
            [(1, False), (1, False), (2, False), (2, True), (3, False)]]
    records = spark.createDataFrame(rows, "table_name string, change_date date, is_late boolean")
    table = str(tmp_path / "daily")
    P.write_daily_counts(records.where(~F.col("is_late")), table)
    before = {d: os.path.getmtime(f) for d in os.listdir(table) if d.startswith("change_date")
              for f in glob.glob(f"{table}/{d}/*.parquet")}
    time.sleep(1.1)
    P.refresh_days(records, records.where("is_late"), table)
    after = {d: [os.path.getmtime(f) for f in glob.glob(f"{table}/{d}/*.parquet")]
             for d in os.listdir(table) if d.startswith("change_date")}
    assert after["change_date=2024-01-01"] == [before["change_date=2024-01-01"]]
    assert after["change_date=2024-01-03"] == [before["change_date=2024-01-03"]]
    got = {(r["change_date"].day, r["changes"]) for r in spark.read.parquet(table).collect()}
    assert got == {(1, 2), (2, 2), (3, 1)}


def test_topics_read_back_in_offset_order(spark):
    log = read_log(spark, folder("sf0.01")).select("topic", "partition", "offset", "key", "value").distinct()
    want, got = {}, {}
    for r in log.orderBy("offset").collect():
        want.setdefault((r["topic"], r["partition"]), []).append((r["key"], r["value"]))
    for r in U.topic_write(spark, folder("sf0.01")).collect():
        got.setdefault((r["topic"], r["partition"]), []).append((r["key"], r["value"]))
    assert got == want


def test_records_without_offsets_are_written_by_many_tasks(spark, tmp_path):
    records = spark.range(5000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(None).cast("long").alias("offset"),
                                       F.col("id").cast("string").cast("binary").alias("key"), F.lit(b"{}").alias("value"))
    G.write_topics(records, str(tmp_path / "log"))
    assert len(glob.glob(f"{tmp_path}/log/*/*/*.parquet")) > 4
