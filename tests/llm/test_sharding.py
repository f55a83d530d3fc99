from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm.sharding import claim_slots, place_rows

SHARDS = [f"s{i}" for i in range(7)]


def test_shards_share_the_table_evenly():
    sizes = Counter(claim_slots(SHARDS, 1009)).values()
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1


def test_losing_a_shard_moves_few_other_slots():
    before, after = claim_slots(SHARDS, 1009), claim_slots(SHARDS[:-1], 1009)
    moved = sum(a != b for a, b in zip(before, after) if a != 6)
    assert moved < 0.15 * 1009


@pytest.mark.parametrize("shards, slots", [([], 7), (["a", "a"], 7), (["a", "b"], 8), (SHARDS, 5)])
def test_bad_tables_are_refused(shards, slots):
    with pytest.raises(ValueError):
        claim_slots(shards, slots)


def test_rows_follow_the_table(spark):
    df = spark.range(3000).withColumn("shard", F.lit("old")).withColumn("other", F.col("id") % 5)
    out = place_rows(df, ["id"], SHARDS, slots=1009)
    owners = claim_slots(SHARDS, 1009)
    rows = out.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(1009))).collect()
    assert out.columns == ["id", "other", "shard"] and len(rows) == 3000
    assert all(r["shard"] == SHARDS[owners[r["slot"]]] for r in rows)


def test_null_keys_are_spread_and_equal_keys_stay_together(spark):
    df = spark.createDataFrame([(None, i) for i in range(700)] + [(5, i) for i in range(50)], "k int, v int")
    got = place_rows(df, ["k"], SHARDS, slots=1009).groupBy("k", "shard").count().collect()
    assert sum(r["count"] for r in got) == 750
    assert len([r for r in got if r["k"] is None]) == 7 and len([r for r in got if r["k"] == 5]) == 1


def test_empty_table(spark):
    assert place_rows(spark.range(0), ["id"], SHARDS, slots=1009).count() == 0
