import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.test_plans import plan_text
from tidemark.llm.components import components
from tidemark.llm.simhash import _met, fingerprint, links, near_duplicates
from tidemark.sources.tables import persist


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def groups(values, near):
    """The lowest index reachable from each value, by comparing all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One  TWO\tthree x four\nfive"  # a no-break space doesn't part words
    words = ["one", "two", "three x", "four", "five"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert fingerprint(text) == signed(want)
    assert fingerprint("Just two") == signed(xxhash.xxh64_intdigest(b"just two", 42))
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("max_bits", [2, 3])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(8):  # chains of near fingerprints
            prints.add(at)
            for _ in range(rng.randint(1, 4)):
                at ^= 1 << rng.randrange(64)
    prints = sorted(signed(p) for p in prints)
    want = groups(prints, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits)
    edges = links(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits)
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert [found.get(p, p) for p in prints] == [prints[i] for i in want]


@pytest.mark.parametrize("step", [links, _met])
def test_variants_of_a_small_table_are_not_broadcast(spark, tmp_path, step):
    prints = persist(spark.range(1000).select(F.xxhash64("id").alias("print")), f"{tmp_path}/prints")
    assert "Broadcast" not in plan_text(step(prints))


def test_documents_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(7, base), (3, base), (5, base + " end"), (9, None), (8, ""), (None, base), (4, "alone here now"), (4, "alone here now")]
    rows = [(k, t, "x") for k, t in rows]
    out = near_duplicates(spark.createDataFrame(rows, "id int, body string, fingerprint string"), "id", "body").collect()
    prints = [fingerprint(t) for _, t, _ in rows]
    near = groups(prints, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3)
    low = {g: min(k for (k, _, _), h in zip(rows, near) if h == g and k is not None) for g in near}
    want = sorted((k or 0, format(p & ((1 << 64) - 1), "016x"), low[g]) for (k, _, _), p, g in zip(rows, prints, near))
    assert sorted((r["id"] or 0, r["fingerprint"], r["component_id"]) for r in out) == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "id int, t string"), "id", "t").count() == 0


def test_long_chain_is_one_component(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (1001, 1000), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == dict.fromkeys(range(300), 0) | {1000: 1000, 1001: 1000}
