"""Row-level jobs over single extracts: projection, casts, audit columns, updates,
deletes, a lookup join and rule-based quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.operators import keys as K
from tidemark.operators import rows as R
from tidemark.operators.joins import join_lookup, stored_lookup
from tidemark.plans.loads import load_time
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_extract

DIMENSIONS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Products mapped onto the operational column list; misspelt headers renamed and
    absent audit columns added as nulls.  Integer measures keep their type."""
    products = read_extract(spark, folder, "products")
    target = [(S.PRODUCT_RENAMES.get(c, c), t) for c, t in S.EXTRACTS["products"].columns]
    target += list(S.AUDIT_COLUMNS)
    return R.project_columns(products, target, S.PRODUCT_RENAMES)


PROJECT_COLUMNS_SQL = """
SELECT product_id, product_category_name, product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       CAST(NULL AS TIMESTAMP) AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at
FROM products"""


def assignment_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Product weight and dimensions coerced to ``decimal(18,2)``, failing on overflow."""
    products = read_extract(spark, folder, "products").select("product_id", *DIMENSIONS)
    return R.assignment_cast(products, {c: S.MONEY for c in DIMENSIONS})


ASSIGNMENT_CAST_SQL = "SELECT product_id, " + ", ".join(
    f"CAST({c} AS DECIMAL(18,2)) AS {c}" for c in DIMENSIONS) + " FROM products"


def audit_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows with ``created_at`` and ``updated_at`` set to the run's start time."""
    return R.audit_defaults(read_extract(spark, folder, "customers"), load_time())


def heaviest_value(df: DataFrame, column: str):
    """The non-null value with most rows (ties to the smallest); a one-row aggregate."""
    top = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), F.asc(column)).limit(1).collect()
    return top[0][column] if top else None


def filter_key_eq(spark: SparkSession, folder: str) -> DataFrame:
    """First items (``order_item_id = 1``) of the seller with most order items."""
    items = read_extract(spark, folder, "order_items")
    seller = heaviest_value(items, "seller_id")
    return R.filter_key_eq(items, {"seller_id": seller, "order_item_id": 1})


FILTER_KEY_EQ_SQL = """
SELECT * FROM order_items WHERE order_item_id = 1 AND seller_id = (
  SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL
  GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1)"""


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoiced order becomes shipped; other rows and columns unchanged."""
    orders = read_extract(spark, folder, "order_headers")
    return R.update_where(orders, F.col("order_status") == "invoiced",
                          {"order_status": F.lit("shipped")})


UPDATE_WHERE_SQL = """
SELECT * REPLACE (CASE WHEN order_status = 'invoiced' THEN 'shipped' ELSE order_status END
                  AS order_status)
FROM order_headers"""


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with score 1 mentioning 'devolver' removed; unknown conditions stay."""
    reviews = read_extract(spark, folder, "order_reviews")
    cond = (F.col("review_score") == 1) & F.col("review_comment_message").contains("devolver")
    return R.delete_where(reviews, cond)


DELETE_WHERE_SQL = """
SELECT * FROM order_reviews
WHERE NOT coalesce(review_score = 1 AND contains(review_comment_message, 'devolver'), false)"""


def left_join_items_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each order item with its product's category and weight; unknown products kept.

    Products are reduced to one row per id first, so the join never multiplies items.
    The reduced products are persisted and measured; within the bound they are
    broadcast, so a popular product never gathers the items in one task.
    """
    items = read_extract(spark, folder, "order_items")
    products = read_extract(spark, folder, "products").distinct()
    one = K.pick_row(products.select("product_id", "product_category_name", "product_weight_g"),
                     ["product_id"])
    one, size = stored_lookup(one, f"{run_dir(spark, 'item_products')}/products")
    return join_lookup(items, one, size, ["product_id"]).select(
        "order_id", "order_item_id", "product_id", "price", "product_category_name",
        "product_weight_g")


ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved"]


def order_rules():
    """Order row rules in the order they are checked; the first broken one is the reason."""
    buy = F.col("order_purchase_timestamp")
    return [
        ("null_key", F.col("order_id").isNull()),
        ("bad_status", F.col("order_status").isNull() | ~F.col("order_status").isin(ORDER_STATUSES)),
        ("no_purchase_time", buy.isNull()),
        ("approved_before_purchase", F.col("order_approved_at") < buy),
        ("delivered_before_purchase", F.col("order_delivered_customer_date") < buy),
    ]


def order_rule_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Orders checked against row rules: passing rows to a clean table, failing rows with
    their reason to a quarantine table.  Returns ``order_id, reason`` for every row."""
    orders = read_extract(spark, folder, "order_headers")
    base = run_dir(spark, "order_rules")
    checked = persist(orders.withColumn("reason", R.first_failed_rule(order_rules())),
                      f"{base}/checked")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(
        f"{base}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean").select("order_id", F.lit(None).cast("string")
                                                        .alias("reason"))
    bad = spark.read.parquet(f"{base}/quarantine").select("order_id", "reason")
    return clean.unionByName(bad)


ORDER_RULE_QUARANTINE_SQL = f"""
SELECT order_id, CASE
  WHEN order_id IS NULL THEN 'null_key'
  WHEN order_status IS NULL OR order_status NOT IN ({', '.join(f"'{s}'" for s in ORDER_STATUSES)})
    THEN 'bad_status'
  WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time'
  WHEN coalesce(order_approved_at < order_purchase_timestamp, false) THEN 'approved_before_purchase'
  WHEN coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
    THEN 'delivered_before_purchase'
END AS reason
FROM order_headers"""
