"""Nested documents for search and vector stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import join_lookup, stored_lookup
from tidemark.operators.keys import pick_row
from tidemark.plans.loads import DEDUP_REVIEWS_SQL, dedup_reviews
from tidemark.plans.model import (DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, HEADERS_ONCE_SQL, ITEMS_ONCE_SQL, PAYMENT_PICK, PAYMENTS_ONCE_SQL,
                                  customers_once, items_once, order_headers_once, product_dimension)
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_extract

ITEM = ["order_item_id", "product_id", "category_english", "seller_id", "price", "freight_value"]
PAYMENT = ["payment_sequential", "payment_type", "payment_value"]
REVIEW = ["review_id", "review_score", "review_comment_title", "review_comment_message"]
CUSTOMER = ["customer_unique_id", "customer_city", "customer_state"]


def nest(children: DataFrame, parent: str, fields: list[str], name: str) -> DataFrame:
    """The children of each parent as one array of structs, in the order of their first field."""
    return children.groupBy(parent).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def with_children(parents: DataFrame, children: DataFrame, key: str, name: str) -> DataFrame:
    """Add the array ``name`` to each parent: empty, never null, if it has no children."""
    joined = parents.join(children, key, "left")
    kind = children.schema[name].dataType.simpleString()
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast(kind)))


def order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per order with its customer, items, payments and reviews."""
    base = run_dir(spark, "order_documents")
    products, size = stored_lookup(product_dimension(spark, folder).select("product_id", "category_english"), f"{base}/products")
    items = join_lookup(items_once(spark, folder), products, size, ["product_id"])
    payments = pick_row(read_extract(spark, folder, "order_payments"), ["order_id", "payment_sequential"], PAYMENT_PICK)
    customers = customers_once(spark, folder).select("customer_id", F.struct(*CUSTOMER).alias("customer"))
    orders = order_headers_once(spark, folder).select("order_id", "customer_id", "order_status", "order_purchase_timestamp") \
        .join(customers, "customer_id", "left")
    for children, fields, name in ((items, ITEM, "items"), (payments, PAYMENT, "payments"), (dedup_reviews(spark, folder), REVIEW, "reviews")):
        orders = with_children(orders, nest(children, "order_id", fields, name), "order_id", name)
    return persist(orders.select("order_id", "order_status", "order_purchase_timestamp", "customer", "items", "payments", "reviews"),
                   f"{base}/documents")


def _array_sql(source: str, fields: list[str]) -> str:
    struct = ", ".join(f"'{f}': {f}" for f in fields)
    return f"(SELECT order_id, list({{{struct}}} ORDER BY {fields[0]}) AS a FROM {source} GROUP BY order_id)"


ORDER_DOCUMENTS_SQL = f"""
SELECT o.order_id, o.order_status, o.order_purchase_timestamp,
       CASE WHEN c.customer_id IS NOT NULL THEN {{{", ".join(f"'{f}': c.{f}" for f in CUSTOMER)}}} END AS customer,
       coalesce(i.a, []) AS items, coalesce(p.a, []) AS payments, coalesce(r.a, []) AS reviews
FROM {HEADERS_ONCE_SQL} o LEFT JOIN ({DIM_CUSTOMERS_SQL}) c ON c.customer_id = o.customer_id
LEFT JOIN {_array_sql(f"(SELECT i.*, d.category_english FROM {ITEMS_ONCE_SQL} i LEFT JOIN ({DIM_PRODUCTS_SQL}) d ON d.product_id = i.product_id)", ITEM)} i
  ON i.order_id = o.order_id
LEFT JOIN {_array_sql(PAYMENTS_ONCE_SQL, PAYMENT)} p ON p.order_id = o.order_id
LEFT JOIN {_array_sql(f"({DEDUP_REVIEWS_SQL})", REVIEW)} r ON r.order_id = o.order_id"""
