from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm.mixing import cycle_slots, interleave, quotas, schedule

weights = st.dictionaries(st.integers(0, 50), st.floats(0.01, 100), min_size=1, max_size=12)


@settings(deadline=None, max_examples=60)
@given(weights)
def test_every_prefix_of_a_cycle_is_within_a_block_of_the_weights(w):
    quota = quotas(w, 200)
    slots, length = cycle_slots(quota), sum(quota.values())
    assert sorted(x for s in slots.values() for x in s) == list(range(length))
    for s, places in slots.items():
        for n in range(length + 1):
            assert abs(sum(x < n for x in places) - n * quota[s] / length) < 1


@pytest.mark.parametrize("w", [{"a": 0.9, "b": 0.1}, {"a": 0.999, "b": 0.001}, {"a": 45, "b": 35, "c": 20}, {"a": 1, "b": 2.5, "c": 0.1},
                               {i: 1 for i in range(3000)}])
def test_weights_are_held_over_many_cycles(w):
    share = {s: x / sum(w.values()) for s, x in w.items()}
    blocks = {s: 1 + round(30_000 * x) for s, x in share.items()}
    first = schedule(blocks, w)[0]
    for s in list(w)[:3]:
        places = sorted(i // len(first["slots"][s]) * first["cycle"] + first["slots"][s][i % len(first["slots"][s])] for i in range(first["took"][s]))
        # Just before and just after each of its blocks a source is farthest from its share.
        assert all(abs(i - at * share[s]) < 1 and abs(i + 1 - (at + 1) * share[s]) < 1 for i, at in enumerate(places))


@settings(deadline=None, max_examples=40)
@given(weights, st.data())
def test_phases_use_every_block_once_without_holes(w, data):
    blocks = {s: data.draw(st.integers(0, 300)) for s in w}
    used, places = Counter(), []
    for p in schedule(blocks, w, 50):
        for s, slots in p["slots"].items():
            assert p["first"][s] == used[s]
            used[s] += p["took"][s]
            places += [p["start"] + i // len(slots) * p["cycle"] + slots[i % len(slots)] for i in range(p["took"][s])]
    assert all(used[s] == n for s, n in blocks.items()) and sorted(places) == list(range(sum(blocks.values())))


def test_rows_come_out_once_in_mixed_order(spark):
    df = (spark.range(900).withColumn("source", F.when(F.col("id") < 600, "big").when(F.col("id") < 800, "small"))
          .withColumn("mix_block", F.lit("old")).withColumn("order", F.lit(1)).withColumn("_n", F.lit("kept")))
    out = interleave(df, "source", "id", {"big": 2, "small": 1, None: 1}, block_rows=5, cycle=40, piece_rows=70)
    rows = out.collect()
    assert sorted(r["id"] for r in rows) == list(range(900)) and out.columns == ["id", "source", "order", "_n", "mix_block", "mix_position"]
    assert [r["mix_position"] for r in rows] == sorted({r["mix_position"] for r in rows})
    for n in range(5, 400, 5):  # until the first source runs out
        counts = Counter(r["source"] for r in rows[:n])
        assert abs(counts["big"] - n / 2) < 5 and abs(counts["small"] - n / 4) < 5


def test_repeated_rows_empty_tables_and_missing_weights(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None)], "k int, s string")
    assert interleave(df, "s", "k").count() == 4
    assert interleave(df.limit(0), "s", "k").count() == 0
    with pytest.raises(ValueError):
        interleave(df, "s", "k", {"a": 1.0})
