"""Profiles: exact top-k, heavy hitters within their bound, cardinality within 5%."""

import pandas as pd
import pytest

from tests.conftest import SIZES, assert_same, folder
from tidemark.operators import profile as P
from tidemark.plans import profiles as Q



@pytest.mark.parametrize("sf", SIZES)
def test_key_skew_profile(spark, duck, sf):
    assert_same(Q.key_skew_profile(spark, folder(sf)), duck(sf), Q.KEY_SKEW_PROFILE_SQL)


@pytest.mark.parametrize("sf", SIZES)
def test_skew_key_estimate_bounds(spark, duck, sf):
    got = {r["seller_id"]: r for r in Q.skew_key_estimate(spark, folder(sf)).collect()}
    exact = duck(sf).sql(Q.SKEW_KEY_EXACT_SQL).fetchall()
    n = duck(sf).sql("SELECT count(*) FROM order_items").fetchall()[0][0]
    for seller, rows, share in exact:
        if share >= 0.05:
            assert seller in got
        if share < 0.04:
            assert seller not in got
        if seller in got:
            assert abs(got[seller]["est_rows"] - rows) <= 0.005 * n
            assert got[seller]["est_share"] == pytest.approx(got[seller]["est_rows"] / n)
    assert None not in got


def test_heavy_hitters_small_capacity_bound(spark):
    # Made-up skewed keys: one key with a third of the rows, a few medium, many light ones.
    keys = ["hot"] * 3000 + [f"m{i}" for i in range(5) for _ in range(400)] + \
        [f"k{i}" for i in range(4000)] + [None] * 100
    df = spark.createDataFrame(pd.DataFrame({"k": keys})).repartition(7)
    n = len(keys)
    got = {r["key"]: r["est_rows"] for r in P.heavy_hitters(df, "k", min_share=0.0, capacity=20).collect()}
    truth = pd.Series(keys).value_counts()
    assert "hot" in got and None not in got
    # With 20 keys tracked, the sketch may be off by about a tenth of all rows.
    assert all(abs(truth[k] - est) <= 0.11 * n for k, est in got.items())


@pytest.mark.parametrize("sf", SIZES)
def test_partition_cardinality_within_five_percent(spark, duck, sf):
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"]
           for r in Q.partition_cardinality_estimate(spark, folder(sf)).collect()}
    exact = {(t, c): n for t, c, n in duck(sf).sql(Q.PARTITION_CARDINALITY_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)
