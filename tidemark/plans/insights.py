"""Figures about buying, delivery and customers, for reports and shop features.

``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import month_string
from tidemark.operators.joins import join_lookup, stored_lookup
from tidemark.operators.pairs import BLOCK, count_pairs
from tidemark.operators.profile import quantile_by_group
from tidemark.plans.model import (DIM_CUSTOMERS_SQL, DIM_SELLERS_SQL, FACT_ORDERS_SQL, ITEMS_ONCE_SQL, dim_customers,
                                  dim_sellers, items_once, order_headers_once)
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_extract

EARTH_KM = 6371.0
MICROS_PER_DAY = 86_400_000_000.0


def products_bought_together(spark: SparkSession, folder: str, block: int = BLOCK) -> DataFrame:
    """How often two products are in one order, and ``lift``: how much more often than by chance."""
    base = run_dir(spark, "bought_together")
    baskets = persist(read_extract(spark, folder, "order_items").where(F.col("product_id").isNotNull())
                      .select("order_id", "product_id").distinct(), f"{base}/baskets")
    orders = baskets.select("order_id").distinct().count()
    products, size = stored_lookup(baskets.groupBy("product_id").agg(F.count("*").alias("orders")), f"{base}/products")
    side = lambda x: products.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}"))
    pairs = count_pairs(baskets, "order_id", "product_id", block=block).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("together").alias("orders_together"))
    counted = join_lookup(join_lookup(pairs, side("a"), size, ["product_a"]), side("b"), size, ["product_b"])
    number = lambda c: F.col(c).cast("double")
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                          (number("orders_together") * float(orders) / (number("orders_a") * number("orders_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       any_value(nx.n) AS orders_a, any_value(ny.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY x.product_id, y.product_id"""


def delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """``order_id, customer_id, order_purchase_timestamp, delivery_days`` of each order."""
    buy, got = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    return order_headers_once(spark, folder).select(
        "order_id", "customer_id", buy, (F.timestamp_diff("MICROSECOND", buy, got) / F.lit(MICROS_PER_DAY)).alias("delivery_days"))


def seller_delivery_median(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and their median days, within half a percent, per seller and purchase month.

    An order counts once for each of its sellers.
    """
    sellers = read_extract(spark, folder, "order_items").where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    delivered = delivery_days(spark, folder).where("delivery_days is not null").select(
        "order_id", month_string("order_purchase_timestamp").alias("purchase_month"), "delivery_days")
    return quantile_by_group(sellers.join(delivered, "order_id"), ["seller_id", "purchase_month"], "delivery_days").select(
        "seller_id", "purchase_month", F.col("n").alias("deliveries"), F.col("quantile").alias("median_days"))


SELLER_DELIVERY_MEDIAN_SQL = f"""
SELECT seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS deliveries,
       quantile_disc(delivery_days, 0.5) AS median_days
FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) JOIN ({FACT_ORDERS_SQL}) USING (order_id)
WHERE delivery_days IS NOT NULL GROUP BY ALL"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the people who first bought in a month, how many bought again so many months later."""
    people = read_extract(spark, folder, "customers").where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id").distinct()
    at = F.col("order_purchase_timestamp")
    bought = read_extract(spark, folder, "order_headers").where(at.isNotNull()).select(
        "customer_id", (F.year(at) * 12 + F.month(at) - 1).alias("month")).distinct()
    months = people.join(bought, "customer_id").select("customer_unique_id", "month").distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = first.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("active"))
    sizes = active.where("month = first").select("first", F.col("active").alias("cohort_size"))
    return active.join(sizes, "first").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_later"), "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH b AS (SELECT DISTINCT c.customer_unique_id AS u, date_trunc('month', o.order_purchase_timestamp) AS m
           FROM customers c JOIN order_headers o USING (customer_id)
           WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT u, min(m) AS f FROM b GROUP BY u), s AS (SELECT f, count(*) AS n FROM f GROUP BY f)
SELECT strftime(f.f, '%Y-%m') AS cohort_month, CAST(date_diff('month', f.f, b.m) AS INTEGER) AS months_later,
       any_value(s.n) AS cohort_size, count(*) AS active, count(*) / any_value(s.n) AS retention
FROM b JOIN f USING (u) JOIN s ON s.f = f.f GROUP BY f.f, b.m"""


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance between two points on the earth; null if one is missing or no place on it."""
    rad = lambda x: x * F.lit(pi / 180)
    part = lambda a, b: F.pow(F.sin((rad(b) - rad(a)) / 2), 2)
    chord = part(lat_a, lat_b) + F.cos(rad(lat_a)) * F.cos(rad(lat_b)) * part(lng_a, lng_b)
    places = (F.abs(lat_a) <= 90) & (F.abs(lat_b) <= 90) & (F.abs(lng_a) <= 180) & (F.abs(lng_b) <= 180)
    return F.when(places, 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Items, freight, delivery days and distance between each seller state and customer state.

    Unknown states form groups of their own.  Means skip what is missing.
    """
    base = run_dir(spark, "shipping_lanes")
    place = lambda dim, who, key: dim.select(key, F.col(f"{who}_state").alias(f"{who}_state"), F.col("lat").alias(f"{who}_lat"), F.col("lng").alias(f"{who}_lng"))
    sellers, size = stored_lookup(place(dim_sellers(spark, folder), "seller", "seller_id"), f"{base}/sellers")
    orders = delivery_days(spark, folder).join(place(dim_customers(spark, folder), "customer", "customer_id"), "customer_id", "left")
    items = items_once(spark, folder).select("order_id", "seller_id", "freight_value").join(orders, "order_id", "left")
    lanes = join_lookup(items, sellers, size, ["seller_id"])
    km = great_circle_km(*(F.col(f"{who}_{c}") for who in ("seller", "customer") for c in ("lat", "lng")))
    return lanes.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("items"), F.avg(F.col("freight_value").cast("double")).alias("mean_freight"),
        F.avg("delivery_days").alias("mean_delivery_days"), F.avg(km).alias("mean_km"))


SHIPPING_LANES_SQL = f"""
SELECT seller_state, customer_state, count(*) AS items, avg(CAST(freight_value AS DOUBLE)) AS mean_freight,
       avg(delivery_days) AS mean_delivery_days,
       avg(CASE WHEN abs(s.lat) <= 90 AND abs(c.lat) <= 90 AND abs(s.lng) <= 180 AND abs(c.lng) <= 180 THEN
           2 * {EARTH_KM} * asin(least(1, sqrt(pow(sin(radians(c.lat - s.lat) / 2), 2)
             + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - s.lng) / 2), 2)))) END) AS mean_km
FROM {ITEMS_ONCE_SQL} i LEFT JOIN ({FACT_ORDERS_SQL}) o ON o.order_id = i.order_id
LEFT JOIN ({DIM_SELLERS_SQL}) s ON s.seller_id = i.seller_id
LEFT JOIN ({DIM_CUSTOMERS_SQL}) c ON c.customer_id = o.customer_id
GROUP BY seller_state, customer_state"""
