"""Curated tables for reports: sales by every combination of dimensions, and order backlogs by day.

``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.operators import changes as C
from tidemark.plans.changes import decoded_topic_sql
from tidemark.plans.model import (DIM_CUSTOMERS_SQL, FACT_ORDER_ITEMS_SQL, HEADERS_ONCE_SQL, customers_once, fact_order_items,
                                  order_headers_once)
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_log

MONEY_TOTAL = "decimal(28,2)"
#: Dimensions of the sales cube, and the flag that marks a total over all values of each.
CUBE_DIMENSIONS = {"purchase_month": "all_months", "customer_state": "all_states", "category_english": "all_categories"}


def cube_totals(lines: DataFrame, dimensions: dict[str, str] = CUBE_DIMENSIONS) -> DataFrame:
    """``items, orders, customers, revenue`` for each choice of dimensions to keep.

    ``lines`` has the dimensions, ``order_id, person, items`` and ``revenue``; each order has one
    person.  Totals are taken per order, then per person, then per group.  That counts distinct
    orders and people by plain sums, which tasks combine before each shuffle, also for the grand
    total.
    """
    kept = [[*some, "person", "order_id"] for n in range(len(dimensions) + 1) for some in combinations(dimensions, n)]
    flags = [F.grouping(d).cast("boolean").alias(flag) for d, flag in dimensions.items()]
    keys = [*dimensions.values(), *dimensions]
    add = lambda c: F.sum(c).alias(c)
    per_order = lines.groupingSets(kept, *dimensions, "person", "order_id").agg(*flags, add("items"), add("revenue"))
    per_person = per_order.groupBy(*keys, "person").agg(F.count("*").alias("orders"), add("items"), add("revenue"))
    return per_person.groupBy(*keys).agg(
        add("items"), add("orders"), F.count("person").alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales for every combination of purchase month, customer state and product category.

    Unknown values are groups of their own; the ``all_`` flags tell them from totals.
    """
    month = F.substring(F.col("purchase_date").cast("string"), 1, 7)
    lines = fact_order_items(spark, folder).groupBy("order_id", month.alias("purchase_month"), "category_english").agg(
        F.count("*").alias("items"), F.sum("price").alias("revenue"))
    buyers = order_headers_once(spark, folder).select("order_id", "customer_id").join(
        customers_once(spark, folder).select("customer_id", "customer_state", F.col("customer_unique_id").alias("person")),
        "customer_id", "left").drop("customer_id")
    return persist(cube_totals(lines.join(buyers, "order_id", "left")), f"{run_dir(spark, 'sales_cube')}/cube")


SALES_CUBE_SQL = f"""
SELECT grouping(purchase_month) = 1 AS all_months, grouping(customer_state) = 1 AS all_states,
       grouping(category_english) = 1 AS all_categories, purchase_month, customer_state, category_english,
       count(*) AS items, count(DISTINCT order_id) AS orders, count(DISTINCT person) AS customers, coalesce(sum(price), 0) AS revenue
FROM (SELECT i.order_id, i.price, i.category_english, strftime(i.purchase_date, '%Y-%m') AS purchase_month, c.customer_state,
             c.customer_unique_id AS person
      FROM ({FACT_ORDER_ITEMS_SQL}) i LEFT JOIN {HEADERS_ONCE_SQL} h ON h.order_id = i.order_id
      LEFT JOIN ({DIM_CUSTOMERS_SQL}) c ON c.customer_id = h.customer_id)
GROUP BY CUBE (purchase_month, customer_state, category_english)"""


def daily_backlog(last: DataFrame, last_day) -> DataFrame:
    """How many orders stand in each status at the end of each day up to ``last_day``.

    ``last`` has, for each order and day with records, ``newest``: the ``offset``, ``is_delete``
    and ``order_status`` of that day's newest record.  Only moves between statuses are counted
    and added up over the days; no order is repeated for days on which nothing happens to it.
    """
    by_day = Window.partitionBy("order_id").orderBy("day")
    # A record that came late may be older than one of an earlier day.
    standing = last.select("order_id", "day", F.max("newest").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("now"))
    moved = standing.select("day", "now", F.lag("now").over(by_day).alias("before"))
    stands = lambda at, change: F.when(~F.col(f"{at}.is_delete"), F.struct(F.col(f"{at}.order_status").alias("order_status"), F.lit(change).alias("change")))
    moves = moved.select("day", F.explode(F.array_compact(F.array(stands("now", 1), stands("before", -1)))).alias("move"))
    changes = moves.groupBy("move.order_status", "day").agg(F.sum("move.change").alias("change")).where("change <> 0")
    in_status = Window.partitionBy("order_status").orderBy("day")
    levels = changes.select("order_status", "day", F.sum("change").over(in_status).alias("orders"),
                            F.coalesce(F.date_sub(F.lead("day").over(in_status), 1), F.lit(last_day)).alias("until"))
    return levels.where("orders > 0").select(F.explode(F.sequence("day", "until")).alias("snapshot_date"), "order_status", "orders")


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in each status at the end of every UTC day, from the change log."""
    records = C.valid_changes(C.topic_records(read_log(spark, folder), "orders"), "orders")
    newest = F.max(F.struct("offset", "is_delete", "order_status")).alias("newest")
    last = persist(records.groupBy("order_id", utc_date(F.col("record_ts")).alias("day")).agg(newest),
                   f"{run_dir(spark, 'order_backlog')}/last_of_day")
    return daily_backlog(last, last.agg(F.max("day")).first()[0])


DAILY_ORDER_BACKLOG_SQL = f"""
WITH r AS (SELECT order_id, "offset", is_delete, order_status, CAST(timezone('UTC', record_ts) AS DATE) AS day
           FROM ({decoded_topic_sql('orders')}) WHERE status = 'valid'),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS snapshot_date FROM r)
SELECT snapshot_date, s.order_status, count(*) AS orders
FROM (SELECT snapshot_date, order_id, max(struct_pack(o := "offset", is_delete := is_delete, order_status := order_status)) AS s
      FROM days JOIN r ON r.day <= snapshot_date GROUP BY 1, 2)
WHERE NOT s.is_delete GROUP BY 1, 2"""
