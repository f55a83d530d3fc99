"""Interleave sources so that every stretch of the corpus holds them at target weights.

Each source is cut into blocks of equal numbers of rows.  Time is counted in blocks.  A
source of weight ``w`` must have placed ``i`` blocks about time ``i / w``: its block ``i``
is released at ``floor(i / w)`` and due by ``ceil((i + 1) / w)``.  Among the released blocks
the one due first goes next.  As the weights add up to one, every block meets its deadline,
so at any moment each source is less than one block away from its share.

With weights in whole parts of a cycle the schedule repeats, so one cycle is worked out on
the driver and every row finds its place by arithmetic.  When a
source runs out, the others go on at their own weights: each row is used exactly once.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Rows in a block.
BLOCK_ROWS = 32
#: Blocks in a cycle if the weights have no common measure within LONGEST_CYCLE.
CYCLE = 1_000
LONGEST_CYCLE = 20_000
#: Without target weights a source of n rows weighs n ** SMOOTHING, which favours small ones.
SMOOTHING = 0.5
#: Rows of a source that are numbered together by one task.
PIECE_ROWS = 20_000


def quotas(weights: Mapping, cycle: int = CYCLE) -> dict:
    """Whole blocks per cycle for each source, in proportion to its weight.

    Weights with a common measure get the shortest cycle that holds them exactly, so 0.999 and
    0.001 are 999 and 1 blocks; a number means what is written, not its binary neighbour.  If
    that takes more than LONGEST_CYCLE blocks, weights are rounded to parts of ``cycle``, or of
    ten blocks for each source if that is more, and every source gets a block at least.
    """
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    total = sum(exact.values())
    shares = {s: w / total for s, w in exact.items()}
    length = lcm(*(x.denominator for x in shares.values()))
    if length > LONGEST_CYCLE:
        length = max(cycle, 10 * len(weights))
    out = {s: max(1, int(x * length)) for s, x in shares.items()}
    by_rest = sorted(shares, key=lambda s: (out[s] - shares[s] * length, str(s)))
    for s in by_rest[: max(0, length - sum(out.values()))]:
        out[s] += 1
    return out


def cycle_slots(quota: Mapping) -> dict[object, list[int]]:
    """For each source, the places of its blocks in one cycle of ``sum(quota)`` blocks."""
    length = sum(quota.values())
    order = {s: i for i, s in enumerate(sorted(quota, key=str))}
    released: dict[int, list] = {}
    for s, q in quota.items():
        for i in range(q):
            released.setdefault(i * length // q, []).append((-(-(i + 1) * length // q), order[s], s))
    ready, slots = [], {s: [] for s in quota}
    for now in range(length):
        for block in released.get(now, ()):
            heapq.heappush(ready, block)
        slots[heapq.heappop(ready)[2]].append(now)
    return slots


def schedule(blocks: Mapping, weights: Mapping, cycle: int = CYCLE) -> list[dict]:
    """The phases of the mixture; each ends when one of its sources has no block left.

    A phase gives, for each source, its first block, the number of its blocks, and the places
    of its blocks in a cycle of ``cycle`` blocks; ``start`` counts the blocks of all earlier phases.
    """
    left, done, start, phases = dict(blocks), dict.fromkeys(blocks, 0), 0, []
    while left := {s: n for s, n in left.items() if n}:
        slots = cycle_slots(quotas({s: weights[s] for s in left}, cycle))
        turn = sum(map(len, slots.values()))
        runs_out = {s: n // len(slots[s]) * turn + slots[s][n % len(slots[s])] for s, n in left.items()}
        length = min(runs_out.values())
        took = {s: length // turn * len(slots[s]) + sum(x < length % turn for x in slots[s]) for s in left}
        phases.append({"start": start, "cycle": turn, "slots": slots, "first": {s: done[s] for s in left}, "took": took})
        for s, n in took.items():
            done[s] += n
            left[s] -= n
        start += length
    return phases


def _numbered(df: DataFrame, rows: int, piece_rows: int) -> DataFrame:
    """Add ``n``, which counts the rows ``source, order, row`` of each source from 0, in order.

    A source is dealt over pieces by ``order``, a hash of the row.  Rows are counted within a
    piece and shifted by the sizes of the pieces before it, so no task holds a whole source.
    """
    df = df.withColumn("piece", F.pmod("order", F.lit(max(1, -(-rows // piece_rows)))))
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (df.groupBy("source", "piece").agg(F.count("*").alias("size"))
              .select("source", "piece", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("source", "piece").orderBy("order"))
    return (df.withColumn("within", within).join(pieces, ["source", "piece"])
            .select("source", "row", (F.col("before") + F.col("within") - 1).alias("n")))


def interleave(df: DataFrame, source: str, key: str, weights: Mapping[str | None, float] | None = None, *,
               smoothing: float = SMOOTHING, block_rows: int = BLOCK_ROWS, cycle: int = CYCLE,
               piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``df`` in mixed order, with ``mix_block`` and ``mix_position`` (increasing, with gaps).

    ``weights`` has a positive number for every value of ``source``; null counts as a source
    of its own.  Without it, weights follow the sources' sizes (see :data:`SMOOTHING`).  See
    :func:`quotas` for how exactly weights are held.  Every row appears once, repeated rows as
    often as they came.  Older columns of the two names are replaced; an empty table stays empty.
    """
    spark = df.sparkSession
    df = df.drop("mix_block", "mix_position")
    # The text also tells rows without a source from those with an empty one.
    rows = df.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")).alias("source"),
                     F.xxhash64(F.col(f"`{key}`"), *[F.col(f"`{c}`") for c in df.columns if c != key]).alias("order"),
                     F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    sizes = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    if weights is None:
        named = {s: n**smoothing for s, n in sizes.items()}
    else:
        named = {"" if s is None else f"={s}": w for s, w in weights.items()}
        if missing := [s[1:] or None for s in sizes if named.get(s, 0) <= 0]:
            raise ValueError(f"no positive weight for the sources {missing}")
    phases = schedule({s: -(-n // block_rows) for s, n in sizes.items()}, named, cycle)
    # One row for each phase of a source, holding the places of its blocks in a cycle.
    plan = spark.createDataFrame(
        [(s, p["first"][s], p["first"][s] + p["took"][s], p["start"], p["cycle"], p["slots"][s])
         for p in phases for s in p["slots"] if p["took"][s]],
        "source string, first long, end long, start long, cycle long, slots array<int>")
    plan = plan.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("first", "end", "start", "cycle", "slots"))).alias("phases"))
    at = F.col("block") - F.col("phase.first")
    turn = F.size("phase.slots")
    slot = (F.col("phase.start") + F.floor(at / turn) * F.col("phase.cycle")
            + F.element_at("phase.slots", (at % turn + 1).cast("int")))
    placed = (_numbered(rows, sum(sizes.values()), piece_rows)
              .withColumn("block", F.floor(F.col("n") / F.lit(block_rows)))
              .join(F.broadcast(plan), "source")
              .withColumn("phase", F.filter("phases", lambda p: F.col("block") < p["end"])[0])
              .withColumn("mix_block", slot)
              .withColumn("mix_position", slot * F.lit(block_rows) + F.col("n") % F.lit(block_rows)))
    return placed.select("row.*", "mix_block", "mix_position").orderBy("mix_position")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the order in which a training run should read the mixed sources."""
    return interleave(read_table(spark, folder, "documents"), "source", "doc_id")
