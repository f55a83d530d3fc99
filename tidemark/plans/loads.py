"""Loading raw extracts into staging and keyed operational tables, with integrity checks.

The operational load visits the tables parents first.  For every table it decides on each
candidate row: rejected, with the broken constraint, already there, or new.  New rows are
appended to the target and counted as they are written; the keys of rejected rows are written
aside.  A rerun finds every key present and appends nothing; keyless geolocations are compared
on all columns.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.functions.columns import key_string
from tidemark.operators import keys as K
from tidemark.operators import rows as R
from tidemark.operators.joins import join_lookup, stored_lookup
from tidemark.session import new_run_id, run_dir
from tidemark.sources.tables import persist, read_extract, read_if_present, write_table

# Which row of a review id survives: earliest creation, then smallest order id.
REVIEW_ORDER = ["review_creation_date", "order_id", "review_score", "review_comment_title",
                "review_comment_message", "review_answer_timestamp"]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def load_time() -> dt.datetime:
    """The run's start as a UTC wall-clock time (microseconds)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ntz_literal(moment: dt.datetime):
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------
def stage_extracts(spark: SparkSession, folder: str, staging_root: str) -> dict[str, str]:
    """Replace the nine staging tables with the extracts read by declared schema.

    Product headers take their operational spelling.  Rows are kept as extracted.
    Returns the staging path of each table.
    """
    paths = {}
    for name in S.EXTRACTS:
        path = f"{staging_root}/{name}"
        write_table(read_extract(spark, folder, name, rename=True), path, mode="overwrite")
        paths[name] = path
    return paths


def staging_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return _union_all([spark.read.parquet(p).agg(F.count(F.lit(1)).alias("staged_rows"))
                       .select(F.lit(n).alias("table_name"), "staged_rows")
                       for n, p in paths.items()])


def staging_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nine extracts into staging (twice, replacing) and report staged rows."""
    root = f"{run_dir(spark, 'staging')}"
    stage_extracts(spark, folder, root)
    paths = stage_extracts(spark, folder, root)
    return staging_counts(spark, paths)


STAGING_EXTRACT_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS staged_rows FROM {n}" for n in S.EXTRACTS)


def staging_reload(spark: SparkSession, folder: str, table: str = "customers") -> DataFrame:
    """Load one extract into its staging table twice; the table holds the latest extract."""
    path = f"{run_dir(spark, 'staging_reload')}/{table}"
    for _ in range(2):
        write_table(read_extract(spark, folder, table), path, mode="overwrite")
    return spark.read.parquet(path)


STAGING_RELOAD_SQL = "SELECT * FROM customers"


def table_append(spark: SparkSession, folder: str, table: str = "order_payments") -> DataFrame:
    """Append an extract to an empty lake table twice; existing rows are never touched."""
    path = f"{run_dir(spark, 'append')}/{table}"
    spec = S.EXTRACTS[table]
    write_table(spark.createDataFrame([], spec.schema), path)
    for _ in range(2):
        write_table(read_extract(spark, folder, table), path, mode="append")
    return spark.read.parquet(path)


TABLE_APPEND_SQL = "SELECT * FROM order_payments UNION ALL SELECT * FROM order_payments"


# ---------------------------------------------------------------------------
# Operational model load
# ---------------------------------------------------------------------------
def _candidates(table: str, extracts: dict[str, DataFrame]) -> DataFrame:
    """Candidate rows of an operational table: typed, with a non-null key that may repeat."""
    spec = S.OPERATIONAL[table]
    cols = [c for c in spec.column_names if c not in ("created_at", "updated_at")]
    typed = extracts[S.SOURCE_OF[table]].select(*[F.col(c).cast(spec.type_of(c)).alias(c) for c in cols])
    typed = R.filter_not_null(typed, spec.key or ["geolocation_zip_code_prefix"])
    if table == "categories":
        typed = typed.unionByName(K.backfill_parent(typed, extracts["products"], "product_category_name", cols))
    return typed


def _flag_rejects(spark: SparkSession, table: str, rows: DataFrame, target_root: str, run_root: str) -> DataFrame:
    """``rows`` with ``reject_reason``: the first foreign key whose parent was not loaded, or null.

    Only the values are compared with the parent's keys.  The lost ones, normally few, are then
    looked up for each row, so that whole rows need not be shuffled for every foreign key.
    """
    flagged, reason = rows, F.lit(None).cast("string")
    for i, fk in enumerate(S.OPERATIONAL[table].foreign_keys):
        parent = spark.read.parquet(f"{target_root}/{fk.parent}")
        lost, size = stored_lookup(K.missing_parents(rows, fk.column, parent), f"{run_root}/lost/{table}/{fk.column}")
        if not size:
            continue
        flagged = join_lookup(flagged, lost.withColumn(f"_lost{i}", F.lit(True)), size, [fk.column])
        reason = F.when(reason.isNull() & F.col(f"_lost{i}"), F.lit(fk.name(table))).otherwise(reason)
    return flagged.select(*rows.columns, reason.alias("reject_reason"))


def _undecided(rows: DataFrame, key: tuple[str, ...], target: DataFrame, path: str) -> DataFrame:
    """The ``rows`` that a load into a filled ``target`` must look at, with ``is_new``.

    These are the rows of keys that the target lacks or that have a row to reject.  They are found
    by the keys alone, so a rerun moves no other column of the rows that are already there.  The
    result is stored, as the rows are decided on before and after the append to the target.
    """
    if not key:
        held = target.withColumn("reject_reason", F.lit(None).cast("string"))
        return persist(K.insert_if_absent(held, rows, []), path).withColumn("is_new", F.lit(True))
    held = target.select(*key, F.lit(True).alias("_held"))
    keys = rows.groupBy(*key).agg(F.max(F.col("reject_reason").isNotNull()).alias("_broken"))
    undecided = keys.join(held, list(key), "left").where(F.col("_held").isNull() | F.col("_broken")) \
        .select(*key, F.col("_held").isNull().alias("is_new"))
    stored, size = stored_lookup(undecided, path)
    return join_lookup(rows, stored, size, list(key), how="inner").select(*rows.columns, "is_new")


def _load_table(spark: SparkSession, table: str, target_root: str, run_root: str,
                loaded_at: dt.datetime, extracts: dict[str, DataFrame]) -> dict:
    """Append a table's new rows to the target; keys of rejected rows are written aside."""
    spec = S.OPERATIONAL[table]
    target_path = f"{target_root}/{table}"
    target = read_if_present(spark, target_path, spec.schema)
    rows = _candidates(table, extracts)
    cols = rows.columns
    rows = _flag_rejects(spark, table, rows, target_root, run_root)
    if target is not None:
        rows = _undecided(rows, spec.key, target, f"{run_root}/undecided/{table}")
    order = REVIEW_ORDER if table == "order_reviews" else None
    decided = K.pick_among_repeats(rows, spec.key, f"{run_root}/repeats/{table}", order)
    if target is None:
        decided = decided.withColumn("is_new", F.lit(True))
    accepted = decided.where(F.col("reject_reason").isNull() & F.col("is_new")).select(*cols)
    if spec.audited:
        at = ntz_literal(loaded_at)
        accepted = accepted.withColumn("created_at", at).withColumn("updated_at", at)
    rejected = decided.where(F.col("reject_reason").isNotNull()).select(*(spec.key or cols), "reject_reason")
    written = _write_counted(accepted.select(*spec.column_names), target_path)
    refused = _write_counted(rejected, f"{run_root}/rejected/{table}")
    return {"table_name": table, "rows_read": extracts[S.SOURCE_OF[table]].count(), "rows_written": written,
            "rows_rejected": refused}


def _write_counted(df: DataFrame, path: str) -> int:
    """Append ``df`` to ``path`` and return the number of rows written."""
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, mode="append")
    return seen.get["rows"]


def load_model(spark: SparkSession, folder: str, target_root: str, *,
               loaded_at: dt.datetime | None = None) -> list[dict]:
    """Load the extracts into the nine operational tables below ``target_root``.

    Returns one measurement per table: rows read, written and rejected in this run.
    """
    loaded_at = loaded_at or load_time()
    run_root = run_dir(spark, "model_load_run")
    extracts = {name: read_extract(spark, folder, name, rename=True) for name in S.EXTRACTS}
    stats = []
    for table in S.LOAD_ORDER:
        stats.append(_load_table(spark, table, target_root, run_root, loaded_at, extracts))
    check_loaded(spark, target_root, f"{run_root}/integrity")
    return stats


def check_loaded(spark: SparkSession, target_root: str, path: str) -> None:
    """Integrity check run after each load: orphan counts of the loaded tables, written to
    ``path``.  A non-null orphan cannot survive the load's rejection step, so one found
    here stops the run."""
    loaded = {t: spark.read.parquet(f"{target_root}/{t}") for t in S.LOAD_ORDER}
    relationships = [(t, fk) for t in S.LOAD_ORDER for fk in S.OPERATIONAL[t].foreign_keys]
    counts = persist(integrity_counts(loaded, relationships), path)
    broken = counts.where(F.col("orphans_non_null") > 0).select("relationship").collect()
    if broken:
        raise RuntimeError(f"loaded tables break foreign keys: {[r[0] for r in broken]}")


def table_counts(spark: SparkSession, target_root: str, column: str = "loaded_rows") -> DataFrame:
    return _union_all([spark.read.parquet(f"{target_root}/{t}").agg(
        F.count(F.lit(1)).alias(column)).select(F.lit(t).alias("table_name"), column)
        for t in S.LOAD_ORDER])


def _stats_frame(spark: SparkSession, stats: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(s["table_name"], int(s["rows_read"]), int(s["rows_written"]), int(s["rows_rejected"]))
         for s in stats],
        "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def oltp_model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the operational model once; loaded and rejected rows per table."""
    root = run_dir(spark, "model")
    stats = _stats_frame(spark, load_model(spark, folder, root))
    return table_counts(spark, root).join(stats, "table_name").select(
        "table_name", "loaded_rows", F.col("rows_rejected").alias("rejected_rows"))


def oltp_rerun_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Run the operational load twice into the same tables and compare the counts."""
    root = run_dir(spark, "model_rerun")
    load_model(spark, folder, root)
    first = persist(table_counts(spark, root, "loaded_rows"), f"{root}_counts/first")
    load_model(spark, folder, root)
    second = persist(table_counts(spark, root, "reloaded_rows"), f"{root}_counts/second")
    staged = _union_all([read_extract(spark, folder, S.SOURCE_OF[t]).agg(
        F.count(F.lit(1)).alias("staged_rows")).select(F.lit(t).alias("table_name"), "staged_rows")
        for t in S.LOAD_ORDER])
    joined = staged.join(first, "table_name", "full").join(second, "table_name", "full")
    return joined.select("table_name", "staged_rows", "loaded_rows", "reloaded_rows",
                         (F.col("reloaded_rows") - F.col("loaded_rows")).alias("added_on_rerun"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of one load run, measured during the load and appended to an audit table."""
    root = run_dir(spark, "model_audit")
    run_id, loaded_at = new_run_id(), load_time()
    stats = _stats_frame(spark, load_model(spark, folder, f"{root}/tables", loaded_at=loaded_at))
    audit = stats.select(
        F.lit(run_id).alias("run_id"), F.lit(loaded_at.isoformat(sep=" ") + "Z").cast("timestamp")
        .alias("loaded_at"), "table_name", "rows_read", "rows_written", "rows_rejected",
        (F.col("rows_read") - F.col("rows_written") - F.col("rows_rejected")).alias("rows_dropped"))
    write_table(audit, f"{root}/audit", mode="append")
    return spark.read.parquet(f"{root}/audit")


def _model_load_sql() -> str:
    """DuckDB: loaded and rejected rows of a first load into empty tables."""
    def picked(src: str, key: list[str], cols: list[str], order: list[str]) -> str:
        nn = " AND ".join(f"{k} IS NOT NULL" for k in key)
        return (f"(SELECT * EXCLUDE (rn) FROM (SELECT {', '.join(cols)}, row_number() OVER "
                f"(PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}) AS rn FROM {src} "
                f"WHERE {nn}) WHERE rn = 1)")

    def rest(name):
        spec = S.EXTRACTS[name]
        return [c for c in spec.column_names if c not in spec.key]

    orders = picked("order_headers", ["order_id"], S.EXTRACTS["order_headers"].column_names,
                    rest("order_headers"))
    items = picked("order_items", ["order_id", "order_item_id"],
                   S.EXTRACTS["order_items"].column_names, rest("order_items"))
    pays = picked("order_payments", ["order_id", "payment_sequential"],
                  S.EXTRACTS["order_payments"].column_names, rest("order_payments"))
    revs = picked("order_reviews", ["review_id"], S.EXTRACTS["order_reviews"].column_names,
                  REVIEW_ORDER)
    return f"""
    WITH cust AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
    sell AS (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL),
    prod AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
    cats AS (SELECT product_category_name FROM product_categories
             WHERE product_category_name IS NOT NULL
             UNION SELECT product_category_name FROM products
             WHERE product_category_name IS NOT NULL),
    o AS (SELECT *, customer_id IS NULL OR customer_id IN (SELECT customer_id FROM cust) AS ok
          FROM {orders}),
    ok_orders AS (SELECT order_id FROM o WHERE ok),
    i AS (SELECT *, order_id IN (SELECT order_id FROM ok_orders)
                    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM prod))
                    AND (seller_id IS NULL OR seller_id IN (SELECT seller_id FROM sell)) AS ok
          FROM {items}),
    p AS (SELECT *, order_id IN (SELECT order_id FROM ok_orders) AS ok FROM {pays}),
    r AS (SELECT *, order_id IS NULL OR order_id IN (SELECT order_id FROM ok_orders) AS ok
          FROM {revs})
    SELECT 'categories' AS table_name, (SELECT count(*) FROM cats) AS loaded_rows, 0 AS rejected_rows
    UNION ALL SELECT 'geolocations', (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocations
        WHERE geolocation_zip_code_prefix IS NOT NULL)), 0
    UNION ALL SELECT 'customers', (SELECT count(*) FROM cust), 0
    UNION ALL SELECT 'sellers', (SELECT count(*) FROM sell), 0
    UNION ALL SELECT 'products', (SELECT count(*) FROM prod), 0
    UNION ALL SELECT 'orders', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM o
    UNION ALL SELECT 'order_items', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM i
    UNION ALL SELECT 'order_payments', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM p
    UNION ALL SELECT 'order_reviews', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM r
    """


OLTP_MODEL_LOAD_SQL = _model_load_sql()


# ---------------------------------------------------------------------------
# Integrity checks over the raw extracts
# ---------------------------------------------------------------------------
def integrity_counts(tables: dict[str, DataFrame], relationships) -> DataFrame:
    """Orphan counts, in both meanings, for ``(child, ForeignKey)`` pairs over ``tables``."""
    parts = []
    for child, fk in relationships:
        counts = K.orphan_counts(tables[child], fk.column, tables[fk.parent])
        parts.append(counts.select(F.lit(fk.name(child)).alias("relationship"), "*"))
    return _union_all(parts)


def oltp_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Children without parents for the seven foreign keys, in both meanings of orphan."""
    extracts = {name: read_extract(spark, folder, name) for name in S.KEYED_EXTRACTS}
    return integrity_counts(extracts, S.RELATIONSHIPS)


OLTP_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{fk.name(child)}' AS relationship, count(*) AS child_rows,
        count(*) FILTER (WHERE c.{fk.column} IS NULL OR c.{fk.column} NOT IN
            (SELECT {fk.column} FROM {fk.parent} WHERE {fk.column} IS NOT NULL)) AS orphans,
        count(*) FILTER (WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} NOT IN
            (SELECT {fk.column} FROM {fk.parent} WHERE {fk.column} IS NOT NULL)) AS orphans_non_null
        FROM {child} c"""
    for child, fk in S.RELATIONSHIPS)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key values of the eight keyed extracts that are repeated or partly null."""
    return _union_all([
        K.primary_key_violations(read_extract(spark, folder, name), S.EXTRACTS[name].key)
        .select(F.lit(name).alias("table_name"), "key_value", "rows", "distinct_rows")
        for name in S.KEYED_EXTRACTS])


def _duck_key(cols) -> str:
    parts = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return f"CASE WHEN {nulls} THEN NULL ELSE {parts} END"


PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, key_value, count(*) AS rows,
               count(DISTINCT row_text) AS distinct_rows
        FROM (SELECT {_duck_key(S.EXTRACTS[n].key)} AS key_value,
                     to_json(struct_pack({', '.join(S.EXTRACTS[n].column_names)})) AS row_text
              FROM {n})
        GROUP BY key_value HAVING count(*) > 1 OR key_value IS NULL"""
    for n in S.KEYED_EXTRACTS)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent, tagged by constraint."""
    parts = []
    for child, fk in S.RELATIONSHIPS:
        bad = K.foreign_key_violations(read_extract(spark, folder, child), fk.column,
                                       read_extract(spark, folder, fk.parent))
        parts.append(bad.select(F.lit(fk.name(child)).alias("constraint_name"),
                                key_string(*S.EXTRACTS[child].key).alias("child_key"),
                                F.col(fk.column).alias("fk_value")))
    return _union_all(parts)


FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{fk.name(child)}' AS constraint_name, {_duck_key(S.EXTRACTS[child].key)} AS child_key,
               {fk.column} AS fk_value
        FROM {child} WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN
            (SELECT {fk.column} FROM {fk.parent} WHERE {fk.column} IS NOT NULL)"""
    for child, fk in S.RELATIONSHIPS)


# ---------------------------------------------------------------------------
# Keyed and keyless single-table loads
# ---------------------------------------------------------------------------
ITEM_ORDER = ["price", "freight_value", "product_id", "seller_id", "shipping_limit_date"]
ITEMS_CUTOFF = dt.datetime(2023, 7, 1)


def insert_if_absent(spark: SparkSession, folder: str, cutoff: dt.datetime = ITEMS_CUTOFF) -> DataFrame:
    """Order items to append to a target holding the items shipped before ``cutoff``.

    Within a key the lowest price, then freight, product, seller and date wins; existing
    keys are never changed and a second run appends nothing.
    """
    items = read_extract(spark, folder, "order_items")
    key = ["order_id", "order_item_id"]
    path = f"{run_dir(spark, 'items_insert')}/target"
    first = items.where(F.col("shipping_limit_date") < ntz_literal(cutoff))
    write_table(K.pick_row(first, key, ITEM_ORDER), path)
    target = spark.read.parquet(path)
    appended = persist(K.insert_if_absent(target, items, key, ITEM_ORDER), f"{path}_appended")
    write_table(appended, path, mode="append")
    return appended


INSERT_IF_ABSENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
        ORDER BY price, freight_value, product_id, seller_id, shipping_limit_date) AS rn
  FROM order_items
) WHERE rn = 1 AND (order_id, order_item_id) NOT IN (
  SELECT (order_id, order_item_id) FROM order_items
  WHERE shipping_limit_date < TIMESTAMP '2023-07-01 00:00:00')"""


def dedup_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One whole review row per review id: earliest creation, then smallest order id."""
    reviews = read_extract(spark, folder, "order_reviews").where(F.col("review_id").isNotNull())
    return K.pick_row(reviews, ["review_id"], REVIEW_ORDER)


DEDUP_REVIEWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {', '.join(REVIEW_ORDER)}) AS rn
  FROM order_reviews WHERE review_id IS NOT NULL
) WHERE rn = 1"""


def distinct_geolocations(spark: SparkSession, folder: str) -> DataFrame:
    """Keyless geolocations: rows without a zip dropped, exact repeats collapsed."""
    geo = read_extract(spark, folder, "geolocations")
    return K.distinct_rows(geo.where(F.col("geolocation_zip_code_prefix").isNotNull()))


DISTINCT_GEOLOCATIONS_SQL = (
    "SELECT DISTINCT * FROM geolocations WHERE geolocation_zip_code_prefix IS NOT NULL")


def backfill_categories(spark: SparkSession, folder: str) -> DataFrame:
    """A category row, English name null, for each unknown non-null product category."""
    cats = read_extract(spark, folder, "product_categories")
    products = read_extract(spark, folder, "products")
    return K.backfill_parent(cats, products, "product_category_name", cats.columns)


BACKFILL_CATEGORIES_SQL = """
SELECT DISTINCT product_category_name, CAST(NULL AS VARCHAR) AS product_category_name_english
FROM products WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (
  SELECT product_category_name FROM product_categories WHERE product_category_name IS NOT NULL)"""


OLTP_RERUN_RECONCILE_SQL = f"""
WITH m AS ({OLTP_MODEL_LOAD_SQL}),
s AS ({" UNION ALL ".join(f"SELECT '{t}' AS t, count(*) AS n FROM {S.SOURCE_OF[t]}"
                          for t in S.LOAD_ORDER)})
SELECT m.table_name, s.n AS staged_rows, m.loaded_rows, m.loaded_rows AS reloaded_rows,
       0 AS added_on_rerun
FROM m JOIN s ON s.t = m.table_name"""
