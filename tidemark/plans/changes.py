"""Jobs over the change log: current state, replay, merge, decode and audits.

Each job reads ``<folder>/change_log.parquet`` (and extracts where stated), does its
work with Spark operators and writes its result table below the session's shared
folder (``spark.checkpoint.dir``); the returned DataFrame reads that table back.

``*_SQL`` constants state the same results in DuckDB SQL over tables registered under
their extract names; the test-suite compares both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import spec as S
from tidemark.functions.columns import before_instant, utc_date
from tidemark.operators import changes as C
from tidemark.operators.joins import semi_filter
from tidemark.operators.ordered import DEFAULT_BUCKET, max_before, next_in_group
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_log

# Replay cut: the state of the tables as of this UTC moment.
AS_OF = dt.datetime(2023, 7, 1)
# A record is late when it is this much older than an earlier-offset record.
LATENESS = dt.timedelta(hours=1)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The decode of one topic is shared text.
# ---------------------------------------------------------------------------
def _duck_convert(name: str, dtype) -> str:
    raw = f"json_extract_string(vj, '$.{name}')"
    from pyspark.sql import types as T

    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.TimestampNTZType):
        return f"make_timestamp(TRY_CAST({raw} AS BIGINT))"
    if isinstance(dtype, T.IntegerType):
        return f"TRY_CAST({raw} AS INTEGER)"
    return f"TRY_CAST({raw} AS DECIMAL(18,2))"


def decoded_topic_sql(table: str, extra_text: tuple[str, ...] = ()) -> str:
    """DuckDB SQL: one row per non-null record of a captured topic with status and typed columns."""
    from pyspark.sql import types as T

    spec = S.change_spec(table)
    keys = ", ".join(
        f"{'TRY_CAST(' if not isinstance(spec.type_of(k), T.StringType) else ''}"
        f"json_extract_string(k, '$.{k}')"
        f"{' AS INTEGER)' if not isinstance(spec.type_of(k), T.StringType) else ''} AS {k}"
        for k in spec.key
    )
    key_value = " || '|' || ".join(f"json_extract_string(k, '$.{k}')" for k in spec.key)
    typed = ", ".join(
        f"{_duck_convert(c, t)} AS {c}"
        for c, t in spec.columns if c not in spec.key
    )
    extras = "".join(f", json_extract_string(vj, '$.{c}') AS {c}"
                     for c in extra_text)
    bad = " OR ".join(
        f"(json_extract_string(vj, '$.{c}') IS NOT NULL AND {_duck_convert(c, t)} IS NULL)"
        for c, t in spec.columns if not isinstance(t, T.StringType)
    )
    return f"""
    SELECT topic, "partition", "offset", "timestamp" AS record_ts, {keys},
           {key_value} AS key_value,
           CASE WHEN NOT is_obj OR del IS NULL OR del NOT IN ('true', 'false') THEN 'malformed'
                WHEN {bad} THEN 'bad_type' ELSE 'valid' END AS status,
           coalesce(del = 'true', false) AS is_delete, {typed}{extras}, v AS value_text
    FROM (
      SELECT *, json_extract_string(vj, '$.__deleted') AS del FROM (
        SELECT *, CASE WHEN is_obj THEN v END AS vj FROM (
          SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj
          FROM (SELECT topic, "partition", "offset", "timestamp", decode(key) AS k,
                       decode(value) AS v
                FROM change_log WHERE topic = '{S.topic_of(table)}' AND value IS NOT NULL)
        )
      )
    )"""


def current_sql(table: str, extra_where: str = "") -> str:
    spec = S.change_spec(table)
    cols = ", ".join(spec.column_names)
    keys = ", ".join(spec.key)
    return f"""
    SELECT {cols}, "offset" AS source_offset FROM (
      SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY "offset" DESC) AS rn
      FROM ({decoded_topic_sql(table)}) WHERE status = 'valid' {extra_where}
    ) WHERE rn = 1 AND NOT is_delete"""


ORDERS_CURRENT_FROM_LOG_SQL = current_sql("orders")
ORDER_ITEMS_CURRENT_FROM_LOG_SQL = current_sql("order_items")
CUSTOMERS_CURRENT_FROM_LOG_SQL = current_sql("customers")
ORDERS_AS_OF_SQL = current_sql(
    "orders", "AND record_ts < TIMESTAMPTZ '2023-07-01 00:00:00+00'")


# ---------------------------------------------------------------------------
# Current state
# ---------------------------------------------------------------------------
def _current(spark: SparkSession, folder: str, table: str) -> DataFrame:
    state = C.current_state(read_log(spark, folder), table)
    return persist(state, f"{run_dir(spark, f'{table}_current')}/current")


def orders_current_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders rebuilt from the log: latest valid record per order, deletes removed."""
    return _current(spark, folder, "orders")


def order_items_current_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Current order items rebuilt from the log on the composite key."""
    return _current(spark, folder, "order_items")


def customers_current_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers from a log with key reuse and a transient extra column.

    Records of every schema version count; only the operational columns are kept.
    """
    return _current(spark, folder, "customers")


def state_as_of(log: DataFrame, table: str, moment: dt.datetime, *, keep_deletes=False) -> DataFrame:
    """A captured table's state from the records committed before ``moment`` (UTC)."""
    spec = S.change_spec(table)
    changes = C.valid_changes(C.topic_records(log, table), table).where(
        before_instant(F.col("record_ts"), moment))
    return C.latest_by_key(changes, list(spec.key), C.state_columns(table),
                           keep_deletes=keep_deletes)


def replay_as_of(spark: SparkSession, folder: str, moment: dt.datetime = AS_OF) -> DataFrame:
    """The orders table as of a past moment, replayed from its change log."""
    return state_as_of(read_log(spark, folder), "orders", moment)


def cdc_merge(spark: SparkSession, folder: str, moment: dt.datetime = AS_OF) -> DataFrame:
    """Merge the changes from ``moment`` on into the stored state as of ``moment``.

    The stored state keeps offsets and delete markers; the merged state is written to a
    new location, never over the state being read.
    """
    log = read_log(spark, folder)
    base = run_dir(spark, "orders_merge")
    state = persist(state_as_of(log, "orders", moment, keep_deletes=True), f"{base}/state=0")
    batch = C.valid_changes(C.topic_records(log, "orders"), "orders").where(
        ~before_instant(F.col("record_ts"), moment))
    merged = persist(C.merge_state(state, batch, "orders"), f"{base}/state=1")
    return C.visible(merged)


def incremental_merge_batches(spark: SparkSession, folder: str, batches: int = 10) -> DataFrame:
    """Maintain order state by merging the log in ``batches`` out-of-order batches.

    Batch ``b`` holds the records with ``offset % batches == batches - 1 - b``; every
    batch is merged into the state the previous one left, and each state is written
    to its own folder.  The end state equals a one-shot rebuild.
    """
    log = read_log(spark, folder)
    base = run_dir(spark, "orders_batches")
    decoded = C.valid_changes(C.topic_records(log, "orders"), "orders").withColumn(
        "batch", F.lit(batches - 1) - F.pmod(F.col("offset"), F.lit(batches)))
    staged = persist(decoded, f"{base}/incoming", partition_by=["batch"])
    state = None
    for b in range(batches):
        batch = staged.where(F.col("batch") == b).drop("batch")
        merged = (C.merge_state(state, batch, "orders") if state is not None
                  else C.latest_by_key(batch, ["order_id"], C.state_columns("orders"),
                                       keep_deletes=True))
        state = persist(merged, f"{base}/state={b}")
    return C.visible(state)


# ---------------------------------------------------------------------------
# Decode and quarantine
# ---------------------------------------------------------------------------
def captured_positions(log: DataFrame) -> DataFrame:
    """Every non-null captured record with its decode status, once per position (one scan)."""
    return C.once_per_position(C.decode_captured_once(log))


def silver_change_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode landed change records into one typed table per captured table.

    The log is scanned once: every captured record's status is written to a table
    partitioned by ``table_name``; typed rows of each table are then decoded from its own
    partition, and invalid records go to the quarantine table with their reason.
    Returns one row per valid position.
    """
    log = read_log(spark, folder)
    base = run_dir(spark, "silver")
    stored = persist(captured_positions(log), f"{base}/decoded", partition_by=["table_name"])
    stored.where(F.col("status") != C.VALID).select(
        "topic", "partition", "offset", F.col("status").alias("reason"), "value_text"
    ).write.mode("errorifexists").parquet(f"{base}/quarantine")
    valid = stored.where(F.col("status") == C.VALID)
    for table in S.CAPTURED:
        rows = valid.where(F.col("table_name") == table).select(
            F.encode("key_text", "UTF-8").alias("key"), F.encode("value_text", "UTF-8").alias("value"),
            "topic", "partition", "offset", F.col("record_ts").alias("timestamp"))
        typed = C.decode_changes(rows, table).drop("status")
        typed.write.mode("errorifexists").parquet(f"{base}/silver/{table}")
    return valid.select("table_name", "partition", "offset", "is_delete", "key_value", "record_ts")


def change_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Captured change records that cannot be decoded, with the reason, written aside."""
    bad = captured_positions(read_log(spark, folder)).where(F.col("status") != C.VALID)
    out = bad.select("topic", "partition", "offset", F.col("status").alias("reason"), "value_text")
    return persist(out, f"{run_dir(spark, 'quarantine')}/change_records")


SILVER_CHANGE_DECODE_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{t}' AS table_name, "partition", "offset", is_delete, key_value, record_ts
        FROM ({decoded_topic_sql(t)}) WHERE status = 'valid'"""
    for t in S.CAPTURED
)
CHANGE_RECORD_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT topic, "partition", "offset", status AS reason, value_text
        FROM ({decoded_topic_sql(t)}) WHERE status <> 'valid'"""
    for t in S.CAPTURED
)


# ---------------------------------------------------------------------------
# Log-level jobs
# ---------------------------------------------------------------------------
def cdc_drop_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Every log record with a value; the tombstones after deletes are dropped."""
    return C.drop_tombstones(read_log(spark, folder))


CDC_DROP_TOMBSTONES_SQL = "SELECT * FROM change_log WHERE value IS NOT NULL"


def cdc_table_filter(spark: SparkSession, folder: str, pattern: str = S.CAPTURE_PATTERN) -> DataFrame:
    """Positions of records whose ``schema.table`` matches the capture pattern exactly."""
    return C.captured_only(read_log(spark, folder), pattern).select("topic", "partition", "offset")


CDC_TABLE_FILTER_SQL = f"""
SELECT topic, "partition", "offset" FROM change_log
WHERE regexp_full_match(regexp_extract(topic, '^[^.]*\\.(.*)$', 1), '{S.CAPTURE_PATTERN}')"""


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, redeliveries, offset range, gaps, tombstones, time span."""
    log = read_log(spark, folder)
    per_position = log.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("value").isNull().cast("int")).alias("tomb"),
        F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    agg = per_position.groupBy("topic", "partition").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("positions"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.sum("tomb").alias("tombstones"), F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))
    return agg.select(
        "topic", "partition", F.col("rows").cast("bigint").alias("rows"), "positions",
        (F.col("rows") - F.col("positions")).cast("bigint").alias("redelivered"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("positions")).alias("gaps"),
        F.col("tombstones").cast("bigint").alias("tombstones"), "first_ts", "last_ts")


TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS positions,
       count(*) - count(DISTINCT "offset") AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS tombstones,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM change_log GROUP BY topic, "partition"
"""


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each order first entered each status, from its valid non-delete records."""
    log = read_log(spark, folder)
    recs = C.valid_changes(C.topic_records(log, "orders"), "orders").where(~F.col("is_delete"))
    once = recs.select("partition", "offset", "order_id", "order_status", "record_ts").distinct()
    return once.groupBy("order_id", "order_status").agg(
        F.min("record_ts").alias("entered_at"), F.count(F.lit(1)).alias("records"),
        F.max("offset").alias("last_offset"))


ORDER_STATUS_HISTORY_SQL = f"""
SELECT order_id, order_status, min(record_ts) AS entered_at, count(*) AS records,
       max("offset") AS last_offset
FROM (SELECT DISTINCT "partition", "offset", order_id, order_status, record_ts
      FROM ({decoded_topic_sql('orders')}) WHERE status = 'valid' AND NOT is_delete)
GROUP BY order_id, order_status"""


def schema_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct value field set per topic as a numbered version, by first sighting.

    A field set that returns after a change keeps its first number.  The per-topic
    numbering window runs over distinct field sets only, never over records.
    """
    log = read_log(spark, folder).where(F.col("value").isNotNull())
    text = F.col("value").cast("string")
    recs = log.select("topic", "partition", "offset", "timestamp", text.alias("text"),
                      C.json_object(text, T.MapType(T.StringType(), T.StringType())).alias("row"))
    recs = recs.where(C.delete_flag(F.col("text"), F.col("row")["__deleted"]) == "false").select(
        "topic", "partition", "offset", "timestamp",
        F.array_sort(F.array_remove(F.map_keys("row"), "__deleted")).alias("fields"))
    once = recs.groupBy("topic", "partition", "offset", "fields").agg(F.min("timestamp").alias("ts"))
    sets = once.groupBy("topic", "fields").agg(F.min("ts").alias("first_seen"),
                                                F.count(F.lit(1)).alias("records"))
    w = F.row_number().over(Window.partitionBy("topic").orderBy("first_seen", "fields"))
    return sets.select("topic", w.cast("int").alias("version"), "fields", "first_seen", "records")


def schema_align(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records of every schema version as one table with the union of columns."""
    log = read_log(spark, folder)
    recs = C.decode_changes(C.topic_records(log, "customers"), "customers",
                            extra_text=("loyalty_level",))
    recs = recs.where((F.col("status") == C.VALID) & ~F.col("is_delete"))
    cols = C.state_columns("customers") + ["loyalty_level"]
    return recs.select(*cols, F.col("offset").alias("source_offset"), "partition").distinct() \
        .drop("partition")


SCHEMA_ALIGN_SQL = f"""
SELECT DISTINCT {', '.join(C.state_columns('customers'))}, loyalty_level, "offset" AS source_offset
FROM ({decoded_topic_sql('customers', ('loyalty_level',))})
WHERE status = 'valid' AND NOT is_delete"""


def customers_scd2_history(spark: SparkSession, folder: str,
                           bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Validity intervals of every customer version; a delete closes the open interval."""
    log = read_log(spark, folder)
    recs = C.valid_changes(C.topic_records(log, "customers"), "customers")
    cols = [c for c in S.EXTRACTS["customers"].column_names]
    base = run_dir(spark, "customers_history")
    once = persist(recs.select(*cols, "partition", "offset", "record_ts", "is_delete").distinct(),
                   f"{base}/records")
    linked = next_in_group(once, ["customer_id"], "offset", ["record_ts"], bucket_size=bucket_size)
    out = linked.where(~F.col("is_delete")).select(
        *cols, F.col("offset").alias("source_offset"), F.col("record_ts").alias("valid_from"),
        F.col("next_record_ts").alias("valid_to"),
        F.col("next_record_ts").isNull().alias("is_current"))
    return persist(out, f"{base}/history")


CUSTOMERS_SCD2_HISTORY_SQL = f"""
SELECT {', '.join(S.EXTRACTS['customers'].column_names)}, "offset" AS source_offset,
       record_ts AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current
FROM (
  SELECT *, lead(record_ts) OVER (PARTITION BY customer_id ORDER BY "offset") AS nxt
  FROM (SELECT DISTINCT * EXCLUDE (value_text) FROM ({decoded_topic_sql('customers')})
        WHERE status = 'valid')
) WHERE NOT is_delete"""


def restrict_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Captured deletes of customers and orders that children still reference.

    Child rows are first narrowed to the deleted keys with a measured semi join, then
    counted per key, so the final join pairs keys with counts and never multiplies rows.
    """
    from tidemark.sources.tables import read_extract

    log, base = read_log(spark, folder), run_dir(spark, "restricted_deletes")
    parts = []
    children = {
        "customers": [("order_headers", "customer_id")],
        "orders": [("order_items", "order_id"), ("order_payments", "order_id"),
                   ("order_reviews", "order_id")],
    }
    for table, kids in children.items():
        key = S.change_spec(table).key[0]
        deletes = persist(C.decode_changes(C.topic_records(log, table), table).where(
            (F.col("status") != C.MALFORMED) & F.col("is_delete")).select(
            "topic", "partition", "offset", F.col(key).alias("deleted_key")).distinct(), f"{base}/{table}")
        for child, fk in kids:
            referencing = semi_filter(
                read_extract(spark, folder, child).select(F.col(fk).alias("deleted_key")),
                deletes.select("deleted_key"), ["deleted_key"])
            counts = referencing.groupBy("deleted_key").agg(F.count(F.lit(1)).alias("child_rows"))
            parts.append(deletes.join(counts, "deleted_key").select(
                "topic", "partition", "offset", "deleted_key", F.lit(child).alias("child_table"),
                "child_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _restrict_sql() -> str:
    parts = []
    for table, key, kids in [("customers", "customer_id", [("order_headers", "customer_id")]),
                             ("orders", "order_id", [("order_items", "order_id"),
                                                     ("order_payments", "order_id"),
                                                     ("order_reviews", "order_id")])]:
        for child, fk in kids:
            parts.append(f"""
            SELECT d.topic, d."partition", d."offset", d.{key} AS deleted_key,
                   '{child}' AS child_table, c.n AS child_rows
            FROM (SELECT DISTINCT topic, "partition", "offset", {key}
                  FROM ({decoded_topic_sql(table)}) WHERE status <> 'malformed' AND is_delete) d
            JOIN (SELECT {fk}, count(*) AS n FROM {child} GROUP BY {fk}) c ON c.{fk} = d.{key}""")
    return " UNION ALL ".join(parts)


RESTRICT_DELETE_SQL = _restrict_sql()


# ---------------------------------------------------------------------------
# Lateness
# ---------------------------------------------------------------------------
def flag_late(log: DataFrame, lateness: dt.timedelta = LATENESS, *,
              bucket_size: int = DEFAULT_BUCKET, staging: str | None = None) -> DataFrame:
    """Positions of the log with ``is_late``: older than ``lateness`` before the newest
    record with a lower offset in the same topic partition.  Parallel within a partition.

    With ``staging`` the distinct positions are written there first, so the two branches
    of the range stitching read a table instead of scanning the log twice."""
    once = log.select("topic", "partition", "offset", "timestamp").distinct()
    if staging:
        once = persist(once, staging)
    with_max = max_before(once, ["topic", "partition"], "offset", "timestamp",
                          bucket_size=bucket_size, out="newest_before")
    slack = int(lateness.total_seconds() * 1_000_000)
    late = F.coalesce(
        F.unix_micros(F.col("timestamp")) < F.unix_micros(F.col("newest_before")) - F.lit(slack),
        F.lit(False))
    return with_max.select("topic", "partition", "offset", "timestamp", late.alias("is_late"))


def late_data_split(spark: SparkSession, folder: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Flag late records and write on-time and late records to separate tables."""
    base = run_dir(spark, "late_split")
    flagged = flag_late(read_log(spark, folder), bucket_size=bucket_size,
                        staging=f"{base}/positions")
    stored = persist(flagged, f"{base}/flagged")
    stored.where(~F.col("is_late")).drop("is_late").write.mode("errorifexists").parquet(f"{base}/on_time")
    stored.where(F.col("is_late")).drop("is_late").write.mode("errorifexists").parquet(f"{base}/late")
    on_time = spark.read.parquet(f"{base}/on_time").withColumn("is_late", F.lit(False))
    late = spark.read.parquet(f"{base}/late").withColumn("is_late", F.lit(True))
    return on_time.unionByName(late).select("topic", "partition", "offset", "is_late")


LATE_DATA_SPLIT_SQL = """
SELECT topic, "partition", "offset",
       coalesce(epoch_us("timestamp") < epoch_us(prev_max) - 3600000000, false) AS is_late
FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log)
)"""


def _daily_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("table_name", "change_date").agg(F.count(F.lit(1)).alias("changes"))


def _by_day(counts: DataFrame) -> DataFrame:
    """Whole days per task.  With an explicit number of tasks, small ones aren't merged into one."""
    return counts.repartition(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "change_date")


def write_daily_counts(records: DataFrame, table: str) -> None:
    """Build the daily change-count table at a new ``table`` path from ``records``
    (``table_name, change_date``), one file per day partition."""
    _by_day(_daily_counts(records)).write.mode("errorifexists") \
        .partitionBy("change_date").parquet(table)


def refresh_days(records: DataFrame, days: DataFrame, table: str) -> None:
    """Recount the given ``days`` from ``records`` and overwrite only their partitions."""
    redo = _daily_counts(records.join(days.select("change_date").distinct(), "change_date",
                                      "left_semi"))
    _by_day(redo).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("change_date").parquet(table)


def late_change_partition_refresh(spark: SparkSession, folder: str,
                                  bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """A daily change-count table kept right by recomputing only days with late records.

    The table is built from on-time records, partitioned by ``change_date``; then the days
    that hold a late record are recounted from all their records and only those
    partitions are overwritten (dynamic partition overwrite).
    """
    log = read_log(spark, folder)
    base = run_dir(spark, "daily_changes")
    flags = flag_late(log, bucket_size=bucket_size, staging=f"{base}/positions").select(
        "topic", "partition", "offset", "is_late")
    valid = captured_positions(log).where(F.col("status") == C.VALID).select(
        "table_name", "topic", "partition", "offset", utc_date(F.col("record_ts")).alias("change_date"))
    records = persist(valid.join(flags, ["topic", "partition", "offset"], "left"), f"{base}/records")
    table = f"{base}/daily"
    write_daily_counts(records.where(~F.col("is_late")), table)
    refresh_days(records, records.where(F.col("is_late")), table)
    return spark.read.parquet(table).select("table_name", "change_date", "changes")


LATE_CHANGE_PARTITION_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(timezone('UTC', record_ts) AS DATE) AS change_date
        FROM (SELECT DISTINCT "partition", "offset", record_ts
              FROM ({decoded_topic_sql(t)}) WHERE status = 'valid')"""
    for t in S.CAPTURED
)
LATE_CHANGE_PARTITION_REFRESH_SQL = (
    f"SELECT table_name, change_date, count(*) AS changes FROM ({LATE_CHANGE_PARTITION_REFRESH_SQL})"
    " GROUP BY table_name, change_date")


SCHEMA_HISTORY_SQL = """
SELECT topic,
       CAST(row_number() OVER (PARTITION BY topic ORDER BY first_seen, fields) AS INTEGER) AS version,
       fields, first_seen, records
FROM (
  SELECT topic, fields, min(ts) AS first_seen, count(*) AS records
  FROM (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts,
           list_sort(list_filter(json_keys(vj), lambda x: x <> '__deleted')) AS fields
    FROM (
      SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS vj
      FROM (SELECT *, decode(value) AS v FROM change_log WHERE value IS NOT NULL)
    )
    WHERE vj IS NOT NULL AND json_extract_string(vj, '$.__deleted') = 'false'
  )
  GROUP BY topic, fields
)"""


def key_reuse_audit(spark: SparkSession, folder: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Keys of captured tables that were deleted, with how often they came back.

    Per key over its valid records (positions once, by offset): ``records``, ``deletes``,
    ``revivals`` (deletes followed by a newer non-delete record), ``lives`` (runs of
    existence) and ``present`` (the latest record is not a delete).  The "next record"
    step splits a much-reused key over offset ranges, so it does not stall one task.
    """
    log = read_log(spark, folder)
    base = run_dir(spark, "key_reuse")
    recs = captured_positions(log).where(F.col("status") == C.VALID).select(
        "table_name", "key_value", "partition", "offset", "is_delete")
    recs = persist(recs, f"{base}/records")
    linked = next_in_group(recs, ["table_name", "key_value"], "offset", ["is_delete"],
                           bucket_size=bucket_size)
    revival = F.col("is_delete") & (F.col("next_is_delete") == F.lit(False))
    per_key = linked.groupBy("table_name", "key_value").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_delete"), 1)).alias("deletes"),
        F.count(F.when(revival, 1)).alias("revivals"),
        F.min(F.struct("offset", "is_delete")).alias("_first"),
        F.max(F.struct("offset", "is_delete")).alias("_last"))
    out = per_key.where(F.col("deletes") > 0).select(
        "table_name", "key_value", "records", "deletes", "revivals",
        (F.col("revivals") + F.when(F.col("_first.is_delete"), 0).otherwise(1)).alias("lives"),
        (~F.col("_last.is_delete")).alias("present"))
    return persist(out, f"{base}/audit")


def _key_reuse_sql() -> str:
    valid = " UNION ALL ".join(
        f"""SELECT DISTINCT '{t}' AS table_name, key_value, "partition", "offset", is_delete
            FROM ({decoded_topic_sql(t)}) WHERE status = 'valid'""" for t in S.CAPTURED)
    return f"""
    SELECT table_name, key_value, count(*) AS records, count(*) FILTER (WHERE is_delete) AS deletes,
           count(*) FILTER (WHERE is_delete AND nxt = false) AS revivals,
           count(*) FILTER (WHERE is_delete AND nxt = false)
             + CASE WHEN arg_min(is_delete, "offset") THEN 0 ELSE 1 END AS lives,
           NOT arg_max(is_delete, "offset") AS present
    FROM (SELECT *, lead(is_delete) OVER (PARTITION BY table_name, key_value ORDER BY "offset") AS nxt
          FROM ({valid}))
    GROUP BY table_name, key_value HAVING count(*) FILTER (WHERE is_delete) > 0"""


KEY_REUSE_AUDIT_SQL = _key_reuse_sql()

# Delay the streaming de-duplication keeps state for; records older than the newest seen
# by more than this may pass unchecked.
DEDUP_DELAY = dt.timedelta(hours=72)


def lateness_profile(spark: SparkSession, folder: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Per topic: how far records arrive behind newer ones, to size lateness and watermarks.

    ``lag`` of a record is how much older it is than the newest record with a lower offset
    in its topic partition (0 when not older).  Reports positions, records late by more
    than an hour, records beyond the 72-hour de-duplication delay, and the largest lag.
    """
    log = read_log(spark, folder)
    base = run_dir(spark, "lateness")
    once = persist(log.select("topic", "partition", "offset", "timestamp").distinct(),
                   f"{base}/positions")
    with_max = max_before(once, ["topic", "partition"], "offset", "timestamp",
                          bucket_size=bucket_size, out="newest_before")
    lag_us = F.greatest(F.unix_micros("newest_before") - F.unix_micros("timestamp"), F.lit(0))
    lag_us = F.coalesce(lag_us, F.lit(0))
    hour, delay = 3_600_000_000, int(DEDUP_DELAY.total_seconds() * 1_000_000)
    return with_max.groupBy("topic").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(lag_us > hour, 1)).alias("late_records"),
        F.count(F.when(lag_us > delay, 1)).alias("beyond_dedup_delay"),
        (F.max(lag_us) / F.lit(1_000_000.0)).alias("max_lag_seconds"))


LATENESS_PROFILE_SQL = """
SELECT topic, count(*) AS positions,
       count(*) FILTER (WHERE lag > 3600000000) AS late_records,
       count(*) FILTER (WHERE lag > 259200000000) AS beyond_dedup_delay,
       max(lag) / 1000000.0 AS max_lag_seconds
FROM (
  SELECT topic, coalesce(greatest(epoch_us(prev_max) - epoch_us("timestamp"), 0), 0) AS lag
  FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log)
  )
) GROUP BY topic"""


def daily_order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase day (UTC) and status: how many orders reached that status in the log.

    Uses valid non-delete orders records.  An order's purchase day is the date of its
    earliest purchase timestamp among them; orders without one are left out.  Both steps
    aggregate by order first, so the join pairs one row per order with its statuses.
    """
    log = read_log(spark, folder)
    recs = C.valid_changes(C.topic_records(log, "orders"), "orders").where(~F.col("is_delete"))
    statuses = recs.groupBy("order_id", "order_status").agg(F.count(F.lit(1)).alias("_n"))
    bought = recs.where(F.col("order_purchase_timestamp").isNotNull()).groupBy("order_id").agg(
        F.to_date(F.min("order_purchase_timestamp")).alias("purchase_date"))
    return statuses.join(bought, "order_id").groupBy("purchase_date", "order_status").agg(
        F.count(F.lit(1)).alias("orders"))


DAILY_ORDER_FUNNEL_SQL = f"""
WITH r AS (SELECT * FROM ({decoded_topic_sql('orders')}) WHERE status = 'valid' AND NOT is_delete),
b AS (SELECT order_id, CAST(min(order_purchase_timestamp) AS DATE) AS purchase_date FROM r
      WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_id)
SELECT b.purchase_date, s.order_status, count(*) AS orders
FROM (SELECT DISTINCT order_id, order_status FROM r) s JOIN b ON b.order_id = s.order_id
GROUP BY b.purchase_date, s.order_status"""
