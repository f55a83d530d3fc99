import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.fingerprints import FLAG_WORDS, LEVELS, SUMS, as_text, beside_next, combine, likeness, vector


def test_sum_does_not_depend_on_order_and_can_be_updated(spark):
    rows = [("One. Two!\nthree", "three\nOne. Two!", "One. Two!", "three"), ("a\na", "a\n\na", "a", "a")]
    df = spark.createDataFrame(rows, "t string, same string, p string, q string")
    v = {c: vector(F.col(c)) for c in df.columns}
    out = df.select((v["t"] == v["same"]).alias("order"), (combine(v["p"], v["q"]) == v["t"]).alias("insert"),
                    (combine(v["t"], v["q"], -1) == v["p"]).alias("delete"), (v["t"] == v["p"]).alias("smaller"))
    assert [tuple(r) for r in out.collect()] == [(True, True, True, False)] * 2


def test_empty_texts_sum_to_zero(spark):
    df = spark.createDataFrame([(None,), ("",), ("\n\n",)], "t string")
    assert {r[0] for r in df.select(as_text(vector(F.col("t")))).collect()} == {"0" * 16 * (SUMS + LEVELS * FLAG_WORDS + 1)}
    assert {r[0] for r in df.select(likeness(vector(F.col("t")), vector(F.lit("")))).collect()} == {1.0}


@pytest.mark.parametrize("shared", [0, 10, 50, 90])
def test_likeness_estimates_common_sentences(spark, shared):
    text = lambda name: "\n".join([f"Common {i}." for i in range(shared)] + [f"{name} {i}." for i in range(100 - shared)])
    df = spark.createDataFrame([(text("a"), text("b"))], "a string, b string")
    got = df.select(likeness(vector(F.col("a")), vector(F.col("b")))).first()[0]
    assert abs(got - shared / (200 - shared)) < 0.12


@pytest.mark.parametrize("size", [2_000, 5_000])
def test_likeness_of_long_texts(spark, size):
    text = lambda name, shared: "\n".join([f"Common {i}." for i in range(shared)] + [f"{name} {i}." for i in range(size - shared)])
    rows = [(shared, text(f"a{i}", shared), text(f"b{i}", shared)) for i in range(8) for shared in (0, size // 2)]
    df = spark.createDataFrame(rows, "shared long, a string, b string")
    for shared, got in df.select("shared", likeness(vector(F.col("a")), vector(F.col("b")))).collect():
        assert abs(got - shared / (2 * size - shared)) < 0.25


@pytest.mark.parametrize("seed", range(3))
def test_next_row_is_found_across_ranges(spark, seed):
    rng = random.Random(seed)
    keys = rng.sample(range(-(10**12), 10**12), rng.choice([1, 5, 300])) + [2**62, 2**62 + 1]
    rows = [(k, f"t{k}") for k in keys] + [(keys[0], "again"), (keys[0], "again"), (None, None)]
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    want = sorted((str(k), t or "", order[(i + 1) % len(order)][1] or "") for i, (k, t) in enumerate(order))
    out = beside_next(spark.createDataFrame(rows, "k long, t string"), "k", "t", F.length).collect()
    assert sorted((str(r["k"]), r["t"], r["next_text"]) for r in out) == want
    assert all(r["value"] == len(r["t"]) and r["next_value"] == len(r["next_text"]) for r in out)


def test_empty_table(spark):
    assert beside_next(spark.createDataFrame([], "k long, t string"), "k", "t", F.length).count() == 0
