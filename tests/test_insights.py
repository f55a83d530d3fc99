"""Figures against reference SQL and hand-written rows."""

from itertools import combinations

import pytest

from tests.conftest import SIZES, assert_same, folder
from tidemark.operators.pairs import count_pairs
from tidemark.operators.profile import column_profile, key_splits, quantile_by_group
from tidemark.plans import insights as N
from tidemark.plans import profiles as Q


@pytest.mark.parametrize("sf", SIZES)
@pytest.mark.parametrize("job,sql", [
    (N.products_bought_together, N.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (N.customer_cohort_retention, N.CUSTOMER_COHORT_RETENTION_SQL),
    (N.shipping_lanes, N.SHIPPING_LANES_SQL),
    (Q.extract_column_profile, Q.EXTRACT_COLUMN_PROFILE_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs(spark, duck, sf, job, sql):
    assert assert_same(job(spark, folder(sf)), duck(sf), sql)


@pytest.mark.parametrize("sf", SIZES)
def test_seller_delivery_median_is_within_one_percent(spark, duck, sf):
    out = {(r[0], r[1]): r[2:] for r in N.seller_delivery_median(spark, folder(sf)).collect()}
    want = {(r[0], r[1]): r[2:] for r in duck(sf).sql(N.SELLER_DELIVERY_MEDIAN_SQL).fetchall()}
    assert out.keys() == want.keys() and len(out)
    for k, (n, median) in out.items():
        assert n == want[k][0] and abs(median - want[k][1]) <= 0.01 * abs(want[k][1])


def test_quantiles_of_any_sign(spark):
    values = {"mixed": [-1e6, -3.0, -0.5, 0.0, 0.0, 2.0, 1e-9], "low": [-5.0, -4.0, 9.0, None], "zero": [0.0], "even": [1.0, 2.0, 3.0, 4.0], "none": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    for share in (0.5, 0.01, 1.0):
        out = {r["g"]: (r["n"], r["quantile"]) for r in quantile_by_group(df, ["g"], "v", share=share).collect()}
        for g, vs in values.items():
            vs = sorted(v for v in vs if v is not None)
            if not vs:
                assert g not in out
                continue
            want = vs[-int(-len(vs) * share // 1) - 1]
            assert out[g][0] == len(vs) and abs(out[g][1] - want) <= 0.0051 * abs(want), (g, share)


def test_large_groups_are_paired_in_blocks(spark):
    groups = {"huge": range(90), "small": [3, 1, 2], "single": [7], "other": [1, 3, 80]}
    df = spark.createDataFrame([(g, f"{m:02}") for g, ms in groups.items() for m in ms], "order_id string, a string")
    want = {}
    for ms in groups.values():
        for a, b in combinations(sorted(ms), 2):
            want[f"{a:02}", f"{b:02}"] = want.get((f"{a:02}", f"{b:02}"), 0) + 1
    for block in (1, 10, 1000):
        out = count_pairs(df, "order_id", "a", block=block).collect()
        assert len(out) == len(want) and {(r["a"], r["b"]): r["together"] for r in out} == want


def test_empty_tables_have_a_profile(spark):
    rows = column_profile(spark.createDataFrame([], "a string, b int")).collect()
    assert sorted(map(tuple, rows)) == [("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0)]
    df = spark.createDataFrame([("x", 1), ("X", 1), (" ", None), ("", None), (None, 0), ("\t", 0)], "a string, b int")
    assert sorted(map(tuple, column_profile(df).collect())) == [("a", 6, 1, 2, 5), ("b", 6, 2, 0, 2)]


@pytest.mark.parametrize("sf", SIZES)
def test_read_splits_cover_every_row_once(spark, duck, sf):
    out = Q.text_key_read_splits(spark, folder(sf)).orderBy("split").collect()
    keys, rows = duck(sf).sql("SELECT count(DISTINCT order_id), count(*) FROM order_headers").fetchall()[0]
    assert [r["split"] for r in out] == list(range(1, 9)) and sum(r["row_count"] for r in out) == rows
    assert out[0]["lower_key"] is None and out[-1]["upper_key"] is None
    assert all(a["upper_key"] == b["lower_key"] for a, b in zip(out, out[1:]))
    for r in out:
        assert keys / 16 <= r["key_count"] <= keys / 4
        assert duck(sf).sql(f"SELECT count(DISTINCT order_id), count(*) FROM order_headers WHERE {r['predicate']}").fetchall()[0] == (r["key_count"], r["row_count"])


def test_splits_of_few_keys_and_of_a_sample(spark):
    keys = lambda ks: spark.createDataFrame([(k,) for k in ks], "k string")
    assert key_splits(keys(["b", "a", "c", None]), "k", 8) == ["b", "c"]
    assert key_splits(keys([]), "k", 8) == [] == key_splits(keys(["a"]), "k", 8)
    # Keys with a common start, and most of them in one corner of the alphabet.
    many = sorted(f"order-{'a' if i % 10 else 'z'}{i:05}" for i in range(20_000))
    bounds = [0, *(many.index(b) for b in key_splits(keys(many), "k", 8, sample=2_000)), len(many)]
    assert all(1_250 <= b - a <= 5_000 for a, b in zip(bounds, bounds[1:]))
