"""Curated star model: a zip coordinate lookup, dimensions and facts on business keys.

Children are aggregated to one row per order before they meet the order header, so
joins never multiply rows.  Dimensions are persisted, measured and broadcast to the
fact only within a bound in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.functions.columns import month_string
from tidemark.operators import keys as K
from tidemark.operators.joins import MAX_BROADCAST_BYTES, join_lookup, stored_lookup
from tidemark.operators.profile import heavy_hitters
from tidemark.plans.loads import REVIEW_ORDER
from tidemark.session import run_dir
from tidemark.sources.tables import read_extract

ITEM_PICK = ["price", "freight_value", "product_id", "seller_id", "shipping_limit_date"]
PAYMENT_PICK = ["payment_value", "payment_type", "payment_installments"]


def zip_lookup(geolocations: DataFrame) -> DataFrame:
    """One row per exact zip prefix: distinct points, mean coordinates, modal city and state."""
    points = geolocations.where(F.col("geolocation_zip_code_prefix").isNotNull()).distinct()
    return points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.col("geolocation_lat").cast("double")).alias("lat"),
        F.avg(F.col("geolocation_lng").cast("double")).alias("lng"),
        F.mode("geolocation_city", True).alias("city"),
        F.mode("geolocation_state", True).alias("state"))


def zip_geo_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The geolocation extract as one coordinate lookup row per zip prefix."""
    return zip_lookup(read_extract(spark, folder, "geolocations"))


ZIP_GEO_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT * FROM geolocations WHERE geolocation_zip_code_prefix IS NOT NULL),
city AS (SELECT z, c FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS c,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_city) AS rn
         FROM p WHERE geolocation_city IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
state AS (SELECT z, s FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS s,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_state) AS rn
         FROM p WHERE geolocation_state IS NOT NULL GROUP BY 1, 2) WHERE rn = 1)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
       avg(CAST(geolocation_lat AS DOUBLE)) AS lat, avg(CAST(geolocation_lng AS DOUBLE)) AS lng,
       any_value(city.c) AS city, any_value(state.s) AS state
FROM p LEFT JOIN city ON city.z = geolocation_zip_code_prefix
       LEFT JOIN state ON state.z = geolocation_zip_code_prefix
GROUP BY geolocation_zip_code_prefix"""


def _coordinates(spark: SparkSession, folder: str, base: str):
    lookup = zip_lookup(read_extract(spark, folder, "geolocations")).select(
        "zip_code_prefix", "lat", "lng")
    return stored_lookup(lookup, f"{base}/zip_lookup")


def customers_once(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer id: smallest zip prefix, city, state, then person."""
    customers = read_extract(spark, folder, "customers").where(F.col("customer_id").isNotNull())
    return K.pick_row(customers, ["customer_id"],
                      ["customer_zip_code_prefix", "customer_city", "customer_state",
                       "customer_unique_id"])


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: one row per customer id with coordinates by exact zip prefix."""
    base = run_dir(spark, "dim_customers")
    one = customers_once(spark, folder)
    lookup, size = _coordinates(spark, folder, base)
    lookup = lookup.withColumnRenamed("zip_code_prefix", "customer_zip_code_prefix")
    return join_lookup(one, lookup, size, ["customer_zip_code_prefix"]).select(
        *S.EXTRACTS["customers"].column_names, "lat", "lng")


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: one row per seller id with coordinates by exact zip prefix."""
    base = run_dir(spark, "dim_sellers")
    sellers = read_extract(spark, folder, "sellers").where(F.col("seller_id").isNotNull())
    one = K.pick_row(sellers, ["seller_id"])
    lookup, size = _coordinates(spark, folder, base)
    lookup = lookup.withColumnRenamed("zip_code_prefix", "seller_zip_code_prefix")
    return join_lookup(one, lookup, size, ["seller_zip_code_prefix"]).select(
        *S.EXTRACTS["sellers"].column_names, "lat", "lng")


def _dim_sql(table: str, key: str, zip_col: str, order: list[str]) -> str:
    cols = ", ".join(f"d.{c}" for c in S.EXTRACTS[table].column_names)
    return f"""
    WITH lookup AS ({ZIP_GEO_LOOKUP_SQL}),
    d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key}
            ORDER BY {', '.join(order)}) AS rn FROM {table} WHERE {key} IS NOT NULL) WHERE rn = 1)
    SELECT {cols}, lookup.lat, lookup.lng FROM d LEFT JOIN lookup
    ON lookup.zip_code_prefix = d.{zip_col}"""


DIM_CUSTOMERS_SQL = _dim_sql("customers", "customer_id", "customer_zip_code_prefix",
                             ["customer_zip_code_prefix", "customer_city", "customer_state",
                              "customer_unique_id"])
DIM_SELLERS_SQL = _dim_sql("sellers", "seller_id", "seller_zip_code_prefix",
                           ["seller_zip_code_prefix", "seller_city", "seller_state"])


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    products = read_extract(spark, folder, "products").where(F.col("product_id").isNotNull())
    one = K.pick_row(products, ["product_id"])
    names = read_extract(spark, folder, "product_categories") \
        .where(F.col("product_category_name").isNotNull()) \
        .groupBy("product_category_name").agg(
            F.min("product_category_name_english").alias("category_english"))
    names, size = stored_lookup(names, f"{run_dir(spark, 'category_names')}/names")
    return join_lookup(one, names, size, ["product_category_name"]).select(
        "product_id", "product_category_name", "category_english", "product_photos_qty",
        F.col("product_weight_g").cast(S.MONEY).alias("product_weight_g"))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with the English category name; unknown categories kept."""
    return product_dimension(spark, folder)


DIM_PRODUCTS_SQL = f"""
SELECT d.product_id, d.product_category_name, n.e AS category_english, d.product_photos_qty,
       CAST(d.product_weight_g AS DECIMAL(18,2)) AS product_weight_g
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        {', '.join(c for c in S.EXTRACTS['products'].column_names if c != 'product_id')}) AS rn
      FROM products WHERE product_id IS NOT NULL) WHERE rn = 1) d
LEFT JOIN (SELECT product_category_name AS c, min(product_category_name_english) AS e
           FROM product_categories GROUP BY 1) n ON n.c = d.product_category_name"""


def order_headers_once(spark: SparkSession, folder: str) -> DataFrame:
    """One header row per order: smallest status, then remaining columns (nulls last)."""
    headers = read_extract(spark, folder, "order_headers").where(F.col("order_id").isNotNull())
    rest = [c for c in headers.columns if c not in ("order_id", "order_status")]
    return K.pick_row(headers, ["order_id"], ["order_status", *rest])


def items_once(spark: SparkSession, folder: str) -> DataFrame:
    """One item row per key.  Items are hash-partitioned by order once; that partitioning
    serves the per-key pick, the per-order aggregate and the join to the header."""
    items = read_extract(spark, folder, "order_items").repartition("order_id")
    return K.pick_row(items, ["order_id", "order_item_id"], ITEM_PICK)


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    headers = order_headers_once(spark, folder)
    items = items_once(spark, folder).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("price").alias("items_price"),
        F.sum("freight_value").alias("freight_total"))
    payments = K.pick_row(read_extract(spark, folder, "order_payments").repartition("order_id"),
                          ["order_id", "payment_sequential"], PAYMENT_PICK) \
        .groupBy("order_id").agg(F.sum("payment_value").alias("payment_total"))
    reviews = read_extract(spark, folder, "order_reviews").where(F.col("review_id").isNotNull())
    reviews = K.pick_row(reviews, ["review_id"], REVIEW_ORDER).groupBy("order_id").agg(
        F.avg("review_score").alias("review_avg"))
    money = "decimal(28,2)"
    fact = headers.join(items, "order_id", "left").join(payments, "order_id", "left") \
        .join(reviews, "order_id", "left")
    buy, got = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    return fact.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce(F.col("items_price"), F.lit(0)).cast(money).alias("items_price"),
        F.coalesce(F.col("freight_total"), F.lit(0)).cast(money).alias("freight_total"),
        F.coalesce(F.col("payment_total"), F.lit(0)).cast(money).alias("payment_total"),
        F.col("review_avg").cast("double").alias("review_avg"),
        (F.timestamp_diff("MICROSECOND", buy, got) / F.lit(86_400_000_000.0)).alias("delivery_days"))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact, one row per order, written partitioned by purchase month."""
    path = f"{run_dir(spark, 'fact_orders')}/fact_orders"
    fact = order_facts(spark, folder).withColumn("purchase_month",
                                                 month_string("order_purchase_timestamp"))
    fact.hint("rebalance", "purchase_month").write.mode("errorifexists") \
        .partitionBy("purchase_month").parquet(path)
    return spark.read.parquet(path).drop("purchase_month")


def _pick_sql(table: str, key: list[str], order: list[str], where: str = "TRUE") -> str:
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
            f"{', '.join(key)} ORDER BY {', '.join(order)}) AS rn FROM {table} WHERE {where}) "
            f"WHERE rn = 1)")


HEADERS_ONCE_SQL = _pick_sql("order_headers", ["order_id"],
                             ["order_status"] + [c for c in S.EXTRACTS["order_headers"].column_names
                                                 if c not in ("order_id", "order_status")],
                             "order_id IS NOT NULL")
ITEMS_ONCE_SQL = _pick_sql("order_items", ["order_id", "order_item_id"], ITEM_PICK)
PAYMENTS_ONCE_SQL = _pick_sql("order_payments", ["order_id", "payment_sequential"], PAYMENT_PICK)

FACT_ORDERS_SQL = f"""
SELECT h.order_id, h.customer_id, h.order_status, h.order_purchase_timestamp,
       coalesce(i.n, 0) AS item_count, coalesce(i.p, 0) AS items_price,
       coalesce(i.f, 0) AS freight_total, coalesce(p.v, 0) AS payment_total, r.a AS review_avg,
       epoch_us(h.order_delivered_customer_date - h.order_purchase_timestamp) / 86400000000.0
         AS delivery_days
FROM {HEADERS_ONCE_SQL} h
LEFT JOIN (SELECT order_id, count(*) AS n, sum(price) AS p, sum(freight_value) AS f
           FROM {ITEMS_ONCE_SQL} GROUP BY order_id) i ON i.order_id = h.order_id
LEFT JOIN (SELECT order_id, sum(payment_value) AS v FROM {PAYMENTS_ONCE_SQL} GROUP BY order_id) p ON p.order_id = h.order_id
LEFT JOIN (SELECT order_id, avg(review_score) AS a FROM
           {_pick_sql('order_reviews', ['review_id'], REVIEW_ORDER, 'review_id IS NOT NULL')}
           GROUP BY order_id) r ON r.order_id = h.order_id"""


def heavy_sellers(items: DataFrame) -> list:
    """Sellers holding at least 1% of the items, from the one-pass heavy-hitter sketch."""
    return [r["key"] for r in heavy_hitters(items, "seller_id", min_share=0.01).collect()]


def fact_order_items(spark: SparkSession, folder: str,
                     max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Order item fact at item grain with purchase date, product category and seller state.

    The order dates join on the order key (a shuffle join of equals).  The product and
    seller dimensions are persisted, measured and broadcast within ``max_bytes``; a seller
    dimension above it is joined with the heavy sellers salted, so the seller holding a
    large share of items never concentrates the fact in one task.
    """
    base = run_dir(spark, "fact_order_items")
    items = items_once(spark, folder)
    dates = order_headers_once(spark, folder).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    products, product_bytes = stored_lookup(product_dimension(spark, folder).select(
        "product_id", "category_english"), f"{base}/products")
    sellers = K.pick_row(read_extract(spark, folder, "sellers").where(
        F.col("seller_id").isNotNull()), ["seller_id"]).select("seller_id", "seller_state")
    sellers, seller_bytes = stored_lookup(sellers, f"{base}/sellers")
    fact = items.join(dates, "order_id", "left")
    fact = join_lookup(fact, products, product_bytes, ["product_id"])
    heavy = heavy_sellers(items) if seller_bytes > max_bytes else None
    fact = join_lookup(fact, sellers, seller_bytes, ["seller_id"], max_bytes=max_bytes, heavy_keys=heavy)
    return fact.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                       "freight_value", "purchase_date", "category_english", "seller_state")


FACT_ORDER_ITEMS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       CAST(h.order_purchase_timestamp AS DATE) AS purchase_date, p.category_english,
       s.seller_state
FROM {ITEMS_ONCE_SQL} i
LEFT JOIN {HEADERS_ONCE_SQL} h ON h.order_id = i.order_id
LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON p.product_id = i.product_id
LEFT JOIN ({DIM_SELLERS_SQL}) s ON s.seller_id = i.seller_id"""


def customer_identity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per person (``customer_unique_id``): customer ids, orders, first and last purchase."""
    pairs = read_extract(spark, folder, "customers").where(
        F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", "customer_id").distinct()
    ids = pairs.groupBy("customer_unique_id").agg(F.count("customer_id").alias("customer_ids"))
    per_order = read_extract(spark, folder, "order_headers").where(
        F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("t0"), F.max("order_purchase_timestamp").alias("t1"))
    person_orders = pairs.join(per_order, "customer_id").groupBy(
        "customer_unique_id", "order_id").agg(F.min("t0").alias("t0"), F.max("t1").alias("t1")) \
        .groupBy("customer_unique_id").agg(
            F.count("order_id").alias("orders"), F.min("t0").alias("first_purchase"),
            F.max("t1").alias("last_purchase"))
    return ids.join(person_orders, "customer_unique_id", "left").select(
        "customer_unique_id", "customer_ids",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_purchase", "last_purchase")


CUSTOMER_IDENTITY_MAP_SQL = """
WITH pairs AS (SELECT DISTINCT customer_unique_id, customer_id FROM customers
               WHERE customer_unique_id IS NOT NULL)
SELECT p.customer_unique_id, count(DISTINCT p.customer_id) AS customer_ids,
       count(DISTINCT h.order_id) AS orders, min(h.order_purchase_timestamp) AS first_purchase,
       max(h.order_purchase_timestamp) AS last_purchase
FROM pairs p LEFT JOIN order_headers h ON h.customer_id = p.customer_id
GROUP BY p.customer_unique_id"""


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: what the items charge (price plus freight) against what was paid.

    Built on the order fact, so items and payments are each reduced to one row per order
    before they meet.  ``outcome`` is ``no_items``, ``no_payment``, ``match``,
    ``underpaid`` or ``overpaid``.  Payments that add up to zero pay nothing, so their orders
    count as ``no_payment`` too.
    """
    fact = order_facts(spark, folder)
    charged = (F.col("items_price") + F.col("freight_total")).cast("decimal(28,2)")
    gap = (F.col("payment_total") - charged).cast("decimal(29,2)")
    outcome = (F.when(F.col("item_count") == 0, "no_items")
               .when(F.col("payment_total") == 0, "no_payment")
               .when(gap == 0, "match").when(gap < 0, "underpaid").otherwise("overpaid"))
    return fact.select("order_id", "order_status", "item_count", charged.alias("charged"),
                       "payment_total", gap.alias("difference"), outcome.alias("outcome"))


ORDER_PAYMENT_RECONCILIATION_SQL = f"""
SELECT order_id, order_status, item_count, items_price + freight_total AS charged, payment_total,
       payment_total - (items_price + freight_total) AS difference,
       CASE WHEN item_count = 0 THEN 'no_items' WHEN payment_total = 0 THEN 'no_payment'
            WHEN payment_total = items_price + freight_total THEN 'match'
            WHEN payment_total < items_price + freight_total THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
FROM ({FACT_ORDERS_SQL})"""


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and purchase month: orders, delivered orders, late deliveries and their
    share, and mean delivery days.

    An order counts for every seller with an item in it.  Orders use their header row
    (as in the order fact); delivered means a delivery time is present, late means it is
    after the estimated date.  The heavy seller is combined by partial aggregation.
    """
    pairs = items_once(spark, folder).select("order_id", "seller_id").where(
        F.col("seller_id").isNotNull()).distinct()
    headers = order_headers_once(spark, folder)
    buy, got, due = (F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"),
                     F.col("order_estimated_delivery_date"))
    joined = pairs.join(headers, "order_id").select(
        "seller_id", month_string(buy).alias("purchase_month"), got.isNotNull().alias("delivered"),
        F.coalesce(got > due, F.lit(False)).alias("late"),
        (F.timestamp_diff("MICROSECOND", buy, got) / F.lit(86_400_000_000.0)).alias("days"))
    agg = joined.groupBy("seller_id", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("delivered"), 1)).alias("delivered"),
        F.count(F.when(F.col("late"), 1)).alias("late"), F.avg("days").alias("avg_delivery_days"))
    share = F.when(F.col("delivered") > 0, F.col("late") / F.col("delivered"))
    return agg.select("seller_id", "purchase_month", "orders", "delivered", "late",
                      share.alias("late_share"), "avg_delivery_days")


SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH p AS (SELECT DISTINCT order_id, seller_id FROM {ITEMS_ONCE_SQL} WHERE seller_id IS NOT NULL),
j AS (SELECT p.seller_id, strftime(h.order_purchase_timestamp, '%Y-%m') AS purchase_month,
             h.order_delivered_customer_date IS NOT NULL AS delivered,
             coalesce(h.order_delivered_customer_date > h.order_estimated_delivery_date, false) AS late,
             epoch_us(h.order_delivered_customer_date - h.order_purchase_timestamp) / 86400000000.0
               AS days
      FROM p JOIN {HEADERS_ONCE_SQL} h ON h.order_id = p.order_id)
SELECT seller_id, purchase_month, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered,
       count(*) FILTER (WHERE late) AS late,
       CASE WHEN count(*) FILTER (WHERE delivered) > 0
            THEN count(*) FILTER (WHERE late) / count(*) FILTER (WHERE delivered) END AS late_share,
       avg(days) AS avg_delivery_days
FROM j GROUP BY seller_id, purchase_month"""
