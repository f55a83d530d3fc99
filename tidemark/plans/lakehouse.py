"""Build the lakehouse from the change log: raw records, clean tables, curated sales.

A lake can also start from full extracts and then follow the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.functions.columns import month_string
from tidemark.operators import changes as C
from tidemark.plans.changes import captured_positions, current_sql, decoded_topic_sql
from tidemark.session import new_run_id, run_dir
from tidemark.sources import catalog as G
from tidemark.sources.tables import persist, read_extract, read_log

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
MONEY_TOTAL = "decimal(28,2)"


def store_table(df: DataFrame, name: str, base: str, **options) -> DataFrame:
    """Write a new catalog table below ``base`` and return it."""
    df.write.mode("errorifexists").option("path", f"{base}/{name}").saveAsTable(name, format="parquet", **options)
    return df.sparkSession.table(name)


def monthly_sales(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders, items and money per purchase month and customer state.

    Items and payments are added up per order before they meet the orders, so neither
    multiplies the other.  Unknown months and states are groups of their own.
    """
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TOTAL).alias(c)
    per_order = items.groupBy("order_id").agg(F.count("*").alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    joined = (orders.select("order_id", "customer_id", month_string("order_purchase_timestamp").alias("purchase_month"))
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
              .join(per_order, "order_id", "left").join(paid, "order_id", "left"))
    return joined.groupBy("purchase_month", "customer_state").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("items"), F.lit(0)).alias("items"), total("revenue"), total("freight"), total("paid"))


def build_lakehouse(spark: SparkSession, log: DataFrame, base: str, build: str, catalog: str = "spark_catalog") -> DataFrame:
    """Write all layers of one build and return its curated sales table.

    Each layer has a namespace; ``build`` ends the names of the tables, so builds of other logs
    or times stay side by side.  Files go below ``base``.
    """
    G.use_catalog(spark, catalog)
    for layer in (BRONZE, SILVER, GOLD):
        G.create_namespace(spark, layer)
    raw = store_table(C.once_per_position(log), f"{BRONZE}.change_log_{build}", base, partitionBy="topic")
    invalid = captured_positions(raw).where(F.col("status") != C.VALID)
    store_table(invalid.select("topic", "partition", "offset", F.col("status").alias("reason"), "value_text"), f"{SILVER}.quarantine_{build}", base)
    clean = {t: store_table(C.current_state(raw, t), f"{SILVER}.{t}_{build}", base) for t in S.CAPTURED}
    sales = monthly_sales(clean["orders"], clean["customers"], clean["order_items"], clean["order_payments"])
    return store_table(sales, f"{GOLD}.monthly_sales_{build}", base)


def lakehouse_sales_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lakehouse from the whole change log; returns sales per month and customer state."""
    return build_lakehouse(spark, read_log(spark, folder), run_dir(spark, "lakehouse"), new_run_id())


LAKEHOUSE_SALES_BUILD_SQL = f"""
WITH i AS (SELECT order_id, count(*) AS n, sum(price) AS p, sum(freight_value) AS f FROM ({current_sql('order_items')}) GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS v FROM ({current_sql('order_payments')}) GROUP BY 1)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, c.customer_state, count(*) AS orders,
       coalesce(sum(i.n), 0) AS items, coalesce(sum(i.p), 0) AS revenue, coalesce(sum(i.f), 0) AS freight, coalesce(sum(p.v), 0) AS paid
FROM ({current_sql('orders')}) o LEFT JOIN ({current_sql('customers')}) c ON c.customer_id = o.customer_id
LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
GROUP BY 1, 2"""


#: Stands for the offset of rows that come from an extract: every record of the log outranks them.
BEFORE_LOG = -1


def extract_state(extract: DataFrame, table: str) -> DataFrame:
    """An extract's rows as the first changes of a captured table; columns it lacks are null."""
    spec = S.change_spec(table)
    known = lambda c: F.col(c) if c in extract.columns else F.lit(None)
    return extract.select(*[known(c).cast(spec.type_of(c)).alias(c) for c in C.state_columns(table)],
                          F.lit(BEFORE_LOG).cast("bigint").alias("source_offset"), F.lit(False).alias("is_delete"))


def lake_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Start the clean tables from the extracts, and catch up with the changes captured since.

    Each table is written with its delete marks, in a partition of their own, so later parts of
    the log can be merged into it by :func:`tidemark.operators.changes.merge_state`.  Invalid
    records are written aside with the reason.  Returns the key and the deciding record of each row.
    """
    log, base = read_log(spark, folder), run_dir(spark, "bootstrap")
    invalid = captured_positions(log).where(F.col("status") != C.VALID)
    invalid.select("topic", "partition", "offset", F.col("status").alias("reason"), "value_text").write.parquet(f"{base}/quarantine")
    rows = []
    for table in S.CAPTURED:
        start = extract_state(read_extract(spark, folder, S.SOURCE_OF[table], rename=True), table)
        changes = C.valid_changes(C.topic_records(log, table), table)
        clean = persist(C.merge_state(start, changes, table), f"{base}/clean/{table}", partition_by=["is_delete"])
        offset = F.when(F.col("source_offset") != BEFORE_LOG, F.col("source_offset"))
        rows.append(C.visible(clean).select(F.lit(table).alias("table_name"), F.concat_ws("|", *S.change_spec(table).key).alias("key_value"),
                                            offset.alias("source_offset")))
    return reduce(DataFrame.unionByName, rows)


def _bootstrap_sql(table: str) -> str:
    key = S.change_spec(table).key
    joined = lambda t: " || '|' || ".join(f"{t}.{k}" for k in key)
    return f"""
    SELECT '{table}' AS table_name, coalesce(l.k, e.k) AS key_value, l.last.o AS source_offset
    FROM (SELECT DISTINCT {joined('x')} AS k FROM {S.SOURCE_OF[table]} x) e
    FULL JOIN (SELECT {joined('r')} AS k, max(struct_pack(o := r."offset", d := r.is_delete)) AS last
               FROM ({decoded_topic_sql(table)}) r WHERE r.status = 'valid' GROUP BY 1) l ON l.k = e.k
    WHERE l.last IS NULL OR NOT l.last.d"""


LAKE_BOOTSTRAP_SQL = " UNION ALL ".join(_bootstrap_sql(t) for t in S.CAPTURED)
