"""Delivery forecasts beat the plain median and learn what depends on places."""

import datetime as dt

import pytest

from tests.conftest import SIZES, folder
from tidemark.plans import forecast as P
from tidemark.plans.model import FACT_ORDERS_SQL


@pytest.mark.parametrize("sf", SIZES)
def test_forecast_is_as_good_as_the_median(spark, duck, sf):
    rows = P.delivery_forecast(spark, folder(sf)).collect()
    # Orders with several header rows count by the one that the order fact picks.
    new = duck(sf).sql(f"SELECT count(*) FROM ({FACT_ORDERS_SQL}) WHERE order_purchase_timestamp >= '2024-01-01'").fetchall()[0][0]
    median = duck(sf).sql(f"""SELECT median(delivery_days) FROM ({FACT_ORDERS_SQL}) WHERE delivery_days >= 0
        AND order_purchase_timestamp + to_microseconds(CAST(delivery_days * 86400e6 AS BIGINT)) < '2024-01-01'""").fetchall()[0][0]
    assert len(rows) == len({r["order_id"] for r in rows}) == new and all(r["predicted_days"] >= 0 for r in rows)
    told = [(r["predicted_days"], r["actual_days"]) for r in rows if r["actual_days"] is not None and r["actual_days"] >= 0]
    assert sum(abs(p - a) for p, a in told) <= 1.1 * sum(abs(median - a) for _, a in told) > 0


def test_nothing_to_learn_from_gives_no_forecast(spark):
    assert P.delivery_forecast(spark, folder("sf0.001"), dt.datetime(2000, 1, 1)).count() == 0


def test_days_that_depend_on_the_state_are_learned(spark, tmp_path):
    # Made-up deliveries: each state has its own days; one lane and one state are new.
    days = {"SP": 2.0, "RJ": 10.0, "AM": 40.0, "": 5.0}
    past = [(state, seller, d) for state, d in days.items() for seller in ("SP", "") for _ in range(200)]
    model, overall = P.learn_days(spark.createDataFrame(past, "customer_state string, seller_state string, actual_days double"), str(tmp_path))
    new = [(state, seller, d) for state, d in days.items() for seller in ("SP", "MG")] + [("XX", "SP", overall)]
    orders = spark.createDataFrame(new, "customer_state string, seller_state string, actual_days double")
    forecast = P.forecast_days(orders, model, overall)
    assert forecast.count() == len(new)
    report = P.forecast_errors(forecast, overall).first()
    assert report["orders"] == len(new) and report["forecast_error"] < 0.2 * report["median_error"]
