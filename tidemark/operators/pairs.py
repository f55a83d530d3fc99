"""Count which members occur together in groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Members of a group that one row holds; larger groups are cut into blocks of about this size.
BLOCK = 200


def _pairs(first: Column, second: Column) -> Column:
    """Each pair with one member of either array, the smaller one first."""
    return F.flatten(F.transform(first, lambda a: F.transform(
        F.filter(second, lambda b: b != a), lambda b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")))))


def _pairs_within(members: Column) -> Column:
    """Each pair of two members of a sorted array."""
    return F.flatten(F.transform(members, lambda a, i: F.transform(
        F.slice(members, i + 2, F.size(members)), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def count_pairs(df: DataFrame, group: str, member: str, *, block: int = BLOCK) -> DataFrame:
    """``a, b, together``: for each pair of members, ``a`` < ``b``, the groups that have both.

    ``df`` has each group and member once, without nulls.  A group larger than ``block`` is
    dealt over blocks by a hash, and every two of its blocks are paired in a row of their own.
    So the pairs of one huge group are made by many tasks, and none holds the whole group.
    """
    members = df.select(F.col(f"`{group}`").alias("g"), F.col(f"`{member}`").alias("m"))
    sizes = members.groupBy("g").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / F.lit(block)).cast("int")
    dealt = members.join(sizes.select("g", blocks.alias("blocks")), "g")
    packed = (dealt.groupBy("g", "blocks", F.pmod(F.xxhash64("m"), F.col("blocks")).cast("int").alias("block"))
              .agg(F.sort_array(F.collect_list("m")).alias("members")))
    within = packed.select(F.inline(_pairs_within(F.col("members"))))
    # Each block goes to all rows that pair it with another block.
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: o != F.col("block")))
    across = (packed.where("blocks > 1").select("g", "block", "members", other.alias("other"))
              .groupBy("g", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .agg(F.collect_list("members").alias("both")).where(F.size("both") == 2)
              .select(F.inline(_pairs(F.col("both")[0], F.col("both")[1]))))
    return within.unionByName(across).groupBy("a", "b").agg(F.count("*").alias("together"))
