"""Forecast how many days a new order takes, from past deliveries between the same places.

A lane is a customer's state and the state of the first item's seller.  Its forecast is the
median of its past deliveries, drawn towards that of the customer's state where the lane has few,
and that in turn towards the median of all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import MICROS_PER_DAY
from tidemark.operators.joins import join_lookup, size_in_bytes, stored_lookup
from tidemark.operators.keys import pick_row
from tidemark.operators.profile import quantile_by_group
from tidemark.plans.model import customers_once, items_once, order_headers_once
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_extract

#: Orders from this moment on are forecast from what was delivered before it.
CUT = dt.datetime(2024, 1, 1)
LANE = ["customer_state", "seller_state"]
#: So many deliveries of a lane weigh as much as all that is known of the state.
PRIOR_DELIVERIES = 20


def order_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """``order_id, purchased, delivered, actual_days`` and the lane of each order; unknown states are empty."""
    first = items_once(spark, folder).groupBy("order_id").agg(F.min_by("seller_id", "order_item_id").alias("seller_id"))
    sellers = pick_row(read_extract(spark, folder, "sellers"), ["seller_id"]).select("seller_id", "seller_state")
    buy, got = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = order_headers_once(spark, folder).join(first, "order_id", "left").join(sellers, "seller_id", "left").join(
        customers_once(spark, folder).select("customer_id", "customer_state"), "customer_id", "left")
    return orders.select("order_id", buy.alias("purchased"), got.alias("delivered"),
                         (F.timestamp_diff("MICROSECOND", buy, got) / F.lit(float(MICROS_PER_DAY))).alias("actual_days"),
                         *[F.coalesce(c, F.lit("")).alias(c) for c in LANE])


def learn_days(past: DataFrame, base: str) -> tuple[DataFrame, float | None]:
    """``days`` for each state and lane, written below ``base``, and the median of all; None if nothing is known.

    ``past`` has the lane and ``actual_days``.  Rows with a null ``seller_state`` are for the whole state.
    """
    past = persist(past.select(*LANE, "actual_days"), f"{base}/past")
    median = lambda group: quantile_by_group(past.withColumn("all", F.lit(True)), group, "actual_days")
    known = median(["all"]).first()
    overall = known["quantile"] if known else None
    drawn = lambda to: ((F.col("n") * F.col("quantile") + PRIOR_DELIVERIES * to) / (F.col("n") + PRIOR_DELIVERIES)).alias("days")
    states = persist(median(LANE[:1]).select("customer_state", drawn(F.lit(overall).cast("double"))), f"{base}/states")
    lanes = median(LANE).join(states, "customer_state").select(*LANE, drawn(F.col("days")))
    return persist(lanes.unionByName(states, allowMissingColumns=True), f"{base}/model"), overall


def forecast_days(orders: DataFrame, model: DataFrame, overall: float) -> DataFrame:
    """Add ``predicted_days`` to orders with a lane."""
    size = size_in_bytes(model)
    whole, lane = F.col("seller_state").isNull(), lambda c: F.col("days").alias(c)
    found = join_lookup(orders, model.where(~whole).select(*LANE, lane("lane_days")), size, LANE)
    found = join_lookup(found, model.where(whole).select("customer_state", lane("state_days")), size, ["customer_state"])
    return found.withColumn("predicted_days", F.coalesce("lane_days", "state_days", F.lit(overall))).drop("lane_days", "state_days")


def forecast_errors(forecast: DataFrame, overall: float) -> DataFrame:
    """Mean error in days of the forecast and of always saying the overall median."""
    error = lambda said: F.avg(F.abs(said - F.col("actual_days")))
    return forecast.where("actual_days >= 0").agg(F.count("*").alias("orders"), error(F.col("predicted_days")).alias("forecast_error"),
                                                  error(F.lit(overall)).alias("median_error"))


def delivery_forecast(spark: SparkSession, folder: str, cut: dt.datetime = CUT) -> DataFrame:
    """Days until delivery of the orders placed since ``cut``, next to the days they took.

    The model and a report of its error are written beside the forecast.
    """
    base, moment = run_dir(spark, "delivery_forecast"), F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    orders = persist(order_lanes(spark, folder), f"{base}/orders")
    before = (F.col("purchased") < moment) & (F.col("delivered") < moment) & (F.col("actual_days") >= 0)
    model, overall = learn_days(orders.where(before), base)
    new = orders.where(F.col("purchased") >= moment)
    if overall is None:
        return new.select("order_id", F.lit(None).cast("double").alias("predicted_days"), "actual_days").limit(0)
    forecast = persist(forecast_days(new, model, overall), f"{base}/forecast")
    forecast_errors(forecast, overall).write.parquet(f"{base}/report")
    return forecast.select("order_id", "predicted_days", "actual_days")
