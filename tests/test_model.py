"""Star model jobs against reference SQL."""

import pytest

from tests.conftest import SIZES, assert_same, folder
from tidemark.plans import model as M

CASES = [
    (M.zip_geo_lookup, M.ZIP_GEO_LOOKUP_SQL),
    (M.dim_customers, M.DIM_CUSTOMERS_SQL),
    (M.dim_sellers, M.DIM_SELLERS_SQL),
    (M.dim_products, M.DIM_PRODUCTS_SQL),
    (M.fact_orders, M.FACT_ORDERS_SQL),
    (M.fact_order_items, M.FACT_ORDER_ITEMS_SQL),
    (M.customer_identity_map, M.CUSTOMER_IDENTITY_MAP_SQL),
]


@pytest.mark.parametrize("sf", SIZES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model(spark, duck, sf, job, sql):
    rows = assert_same(job(spark, folder(sf)), duck(sf), sql)
    assert sum(rows.values()) > 0


def test_fact_order_items_salted_path(spark, duck):
    """With the broadcast bound at zero, the seller join salts the heavy sellers."""
    out = M.fact_order_items(spark, folder("sf0.01"), max_bytes=0)
    assert_same(out, duck("sf0.01"), M.FACT_ORDER_ITEMS_SQL)


def test_salted_join_keeps_rows(spark):
    from tidemark.operators.joins import salted_join
    # made-up fact with one key holding most rows, plus an unknown key and a null key
    fact = spark.createDataFrame([("hot", i) for i in range(200)] + [("cold", 1), ("gone", 2), (None, 3)],
                                 "k string, n int")
    dim = spark.createDataFrame([("hot", "H"), ("cold", "C")], "k string, v string")
    out = salted_join(fact, dim, "k", ["hot"], salts=8)
    assert out.count() == fact.count()
    assert out.where("k = 'hot' AND v = 'H'").count() == 200
    assert out.where("k IS NULL OR k = 'gone'").where("v IS NULL").count() == 2


def test_lookups_are_measured_in_bytes(spark):
    from tidemark.operators.joins import VALUE_BYTES, size_in_bytes
    df = spark.createDataFrame([(1, "é" * 500, ["a"]), (2, None, None)], "k int, v string, l array<string>")
    assert 1000 + 6 * VALUE_BYTES < size_in_bytes(df) < 1100 + 6 * VALUE_BYTES
    assert size_in_bytes(df.where("k > 2")) == 0
