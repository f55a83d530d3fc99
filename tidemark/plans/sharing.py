"""Publish orders for outside use without telling who placed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import month_string
from tidemark.operators.joins import join_lookup, stored_lookup
from tidemark.plans.lakehouse import store_table
from tidemark.plans.model import DIM_CUSTOMERS_SQL, FACT_ORDERS_SQL, customers_once, items_once, order_headers_once
from tidemark.session import new_run_id, run_dir
from tidemark.sources import catalog as G
from tidemark.sources.tables import persist

SHARED = "shared"
#: An area names at least this many people.
CROWD = 10
ZIP_DIGITS = 5


def pseudonym(secret: str, identifier: Column) -> Column:
    """The same name for the same identifier; nobody without the secret can work it out."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), identifier).cast("binary"), 256)


def crowded_areas(homes: DataFrame, base: str, *, crowd: int = CROWD, digits: int = ZIP_DIGITS) -> DataFrame:
    """``zip, area``: the longest start of each zip that enough people share, if there is one.

    ``homes`` has ``zip``, cut to ``digits``, and ``person``.  People who have an area at one
    length don't count at the next: two areas of which one holds the other would otherwise give
    away those who live in one alone.  What goes on to the next length has fewer than ``crowd``
    people for each start, so only the first step sees many rows.
    """
    rest = persist(homes.where("zip is not null and person is not null").select("zip", "person").distinct(), f"{base}/homes")
    found = []
    for size in range(digits, 0, -1):
        start = F.substring("zip", 1, size)
        people = rest.select(start.alias("start"), "person").distinct().groupBy("start").agg(F.count("*").alias("people"))
        starts, start_bytes = stored_lookup(people.where(F.col("people") >= crowd).select("start", F.col("start").alias("area")), f"{base}/areas={size}")
        placed = join_lookup(rest.withColumn("start", start), starts, start_bytes, ["start"]).drop("start")
        placed = persist(placed, f"{base}/placed={size}")
        found.append(placed.where("area is not null").select("zip", "area").distinct())
        rest = placed.where("area is null").drop("area")
    areas = found[0]
    for some in found[1:]:
        areas = areas.unionByName(some)
    return areas


def anonymised_orders(spark: SparkSession, folder: str, base: str, secret: str, crowd: int = CROWD) -> DataFrame:
    """Orders with pseudonyms for ids, and areas in place of addresses."""
    price = items_once(spark, folder).groupBy("order_id").agg(F.sum("price").alias("items_price"))
    people = customers_once(spark, folder).select("customer_id", F.col("customer_unique_id").alias("person"),
                                                  F.substring("customer_zip_code_prefix", 1, ZIP_DIGITS).alias("zip"))
    orders = persist(order_headers_once(spark, folder).join(price, "order_id", "left").join(people, "customer_id", "left"), f"{base}/orders")
    areas, size = stored_lookup(crowded_areas(orders, base, crowd=crowd), f"{base}/areas")
    return join_lookup(orders, areas, size, ["zip"]).select(
        pseudonym(secret, F.col("order_id")).alias("order_ref"), pseudonym(secret, F.col("person")).alias("person_ref"),
        F.when(F.col("person").isNotNull(), F.col("area")).alias("area"), month_string("order_purchase_timestamp").alias("purchase_month"),
        "order_status", F.coalesce("items_price", F.lit(0)).cast("decimal(28,2)").alias("items_price"))


def share_anonymised_orders(spark: SparkSession, folder: str, secret: str = "demo") -> DataFrame:
    """Write the anonymised orders as a new table of the namespace for outside use.

    Pass a ``secret`` of your own and keep it: whoever has it can tell which order is whose.
    """
    base = run_dir(spark, "shared_orders")
    G.create_namespace(spark, SHARED)
    return store_table(anonymised_orders(spark, folder, base, secret), f"{SHARED}.orders_{new_run_id()}", base)


def _areas_sql() -> str:
    """One step for each length of the zip's start; each leaves the orders without an area to the next."""
    steps, before = [], "o"
    for size in range(ZIP_DIGITS, 0, -1):
        steps.append(f"""
        a{size} AS (SELECT zip[:{size}] AS area FROM {before} WHERE person IS NOT NULL AND zip IS NOT NULL
                    GROUP BY 1 HAVING count(DISTINCT person) >= {CROWD}),
        o{size} AS (SELECT * FROM {before} WHERE person IS NOT NULL AND zip IS NOT NULL AND zip[:{size}] NOT IN (SELECT area FROM a{size})),
        p{size} AS (SELECT order_id, zip[:{size}] AS area FROM {before}
                    WHERE person IS NOT NULL AND zip[:{size}] IN (SELECT area FROM a{size}))""")
        before = f"o{size}"
    return ",".join(steps)


SHARE_ANONYMISED_ORDERS_SQL = f"""
WITH o AS (SELECT f.*, c.customer_unique_id AS person, c.customer_zip_code_prefix[:{ZIP_DIGITS}] AS zip
           FROM ({FACT_ORDERS_SQL}) f LEFT JOIN ({DIM_CUSTOMERS_SQL}) c ON c.customer_id = f.customer_id),
{_areas_sql()},
p AS ({' UNION ALL '.join(f'SELECT * FROM p{size}' for size in range(1, ZIP_DIGITS + 1))})
SELECT sha256('demo:' || o.order_id) AS order_ref, sha256('demo:' || person) AS person_ref, p.area,
       strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, order_status, items_price
FROM o LEFT JOIN p ON p.order_id = o.order_id"""
