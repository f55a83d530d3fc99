"""Nearest vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tests.conftest import SIZES, folder
from tidemark.operators.neighbours import nearest_vectors
from tidemark.plans.vectors import set_aside_vectors, vector_neighbours
from tidemark.sources.tables import read_table


def all_pairs(vectors, k=10):
    """``{id: [(neighbour, similarity), ...]}`` by comparing everything."""
    units = {}
    for i, v in vectors.items():
        v = np.array([np.nan if x is None else x for x in v or []], dtype=float)
        if len(v) and np.isfinite(v).all() and v.any():
            v = v / np.abs(v).max()
            units[i] = v / np.linalg.norm(v)
    out = {}
    for i, v in units.items():
        found = sorted((-round(float(v @ w), 12), j) for j, w in units.items() if j != i and len(w) == len(v))
        out[i] = [(j, -s) for s, j in found[:k]]
    return out


def found(df):
    out = {}
    for i, j, s, r in sorted(df.collect(), key=lambda r: (r[0], r[3])):
        out.setdefault(i, []).append((j, s))
        assert r == len(out[i])
    return out


def same(got, want):
    assert got.keys() == {i for i, near in want.items() if near}
    for i, near in got.items():
        assert [j for j, _ in near] == [j for j, _ in want[i]], i
        assert np.allclose([s for _, s in near], [s for _, s in want[i]], atol=1e-9)


@pytest.mark.parametrize("sf", SIZES)
def test_stored_vectors(spark, sf):
    rows = read_table(spark, folder(sf), "embeddings").select("vec_id", "embedding").collect()
    same(found(vector_neighbours(spark, folder(sf))), all_pairs(dict(map(tuple, rows))))


ODD = {1: None, 2: [], 3: [0.0, 0.0], 4: [1.0, None], 5: [float("nan"), 1.0], 6: [float("inf"), 1.0],
       7: [1.0, 0.0], 8: [-0.0, 1.0], 9: [1e300, 1e300], 10: [1e-300, 0.0], 11: [5.0], 12: [1.0, 2.0, 3.0], 13: [-2.0, -4.0, -6.0]}


def test_odd_vectors(spark, tmp_path):
    # Thirty copies of one direction, scaled, among others that tie.
    vectors = ODD | {100 + i: [3.0 * (i + 1), 4.0 * (i + 1)] for i in range(30)} | {200: [4.0, 3.0], 50: [4.0, 3.0]}
    df = spark.createDataFrame(list(vectors.items()), "id long, v array<double>")
    same(found(nearest_vectors(df, "id", "v", f"{tmp_path}/a")), all_pairs(vectors))
    aside = {r["id"]: r["reason"] for r in set_aside_vectors(df, "v", f"{tmp_path}/aside").collect()}
    assert aside == {1: "missing", 2: "empty", 3: "all zeros", 4: "null element", 5: "not finite", 6: "not finite"}
    assert nearest_vectors(df.where("id < 7"), "id", "v", f"{tmp_path}/none").count() == 0


def clustered():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    return {i: (centres[i % 40] + 0.2 * rng.normal(size=16)).tolist() for i in range(2000)}


@pytest.mark.parametrize("kind", ["clustered", "stored"])
def test_cells_and_blocks_find_nearly_all(spark, tmp_path, kind):
    stored = read_table(spark, folder("sf0.1"), "embeddings").select("vec_id", "embedding")
    vectors = clustered() if kind == "clustered" else dict(map(tuple, stored.collect()))
    df = spark.createDataFrame(list(vectors.items()), "id long, v array<double>")
    got = found(nearest_vectors(df, "id", "v", str(tmp_path), cell_rows=50, block_rows=300))
    want = all_pairs(vectors)
    assert all(len(got[i]) == len(want[i]) for i in want)
    right = sum(len({j for j, _ in got[i]} & {j for j, _ in want[i]}) for i in want)
    assert 0.95 <= right / sum(map(len, want.values()))
    blocks = spark.read.parquet(f"{tmp_path}/blocks")
    if kind == "stored":  # a vector travels once for several cells
        travels, visits = blocks.agg({"travels": "sum", "visits": "sum"}).select("sum(travels)", "sum(visits)").first()
        assert travels < visits / 3
    if kind == "clustered":  # most cells are left out
        placed = spark.read.parquet(f"{tmp_path}/placed").count()
        assert blocks.agg({"visits": "sum"}).first()[0] < placed * blocks.count() / 3
