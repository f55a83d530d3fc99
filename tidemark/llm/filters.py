"""Audit how text filters interact: what each removes, alone and after the others.

A text's measures come from one pass of a transducer over its UTF-8 bytes.  It has two states,
within a word or not; a table says what every byte means in either.  Words are found as spans
and go into a hash set, which compares the bytes of words whose hashes agree.

A text is then summed up by the set of filters it fails.  There are few such sets, so the
effect of every order of the filters follows from their counts, not from further passes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: What a byte does: it starts or ends a word, is a capital, begins a character, is a symbol.
STARTS, ENDS, CAPITAL, CHARACTER, SYMBOL = 1, 2, 4, 8, 16
BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#$%&*|"
MEASURES = "n_words long, n_distinct long, n_capitals long, n_chars long, n_symbols long"

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """For each byte the next state (1 within a word), and for each state and byte the output."""
    state, output = np.ones(256, np.uint8), np.zeros((2, 256), np.uint8)
    state[list(BLANKS)] = 0
    output[0, state == 1] |= STARTS
    output[1, state == 0] |= ENDS
    output[:, ord("A"):ord("Z") + 1] |= CAPITAL
    output[:, list(SYMBOLS)] |= SYMBOL
    output[:, [b for b in range(256) if b >> 6 != 2]] |= CHARACTER  # the others continue a character
    return state, output


NEXT, OUTPUT = transducer()
#: For each measure the outputs, out of all combinations, that count towards it.
COUNTED = np.array([[bool(out & bit) for out in range(32)] for bit in (STARTS, CAPITAL, CHARACTER, SYMBOL)])


def scan(text: bytes) -> tuple[int, int, int, int, int]:
    """The :data:`MEASURES` of a text."""
    read = np.frombuffer(text + b" ", np.uint8)  # the blank ends the last word
    state = np.zeros(len(read), np.uint8)
    np.take(NEXT, read[:-1], out=state[1:])
    output = OUTPUT[state, read]
    spans = zip(np.flatnonzero(output & STARTS).tolist(), np.flatnonzero(output & ENDS).tolist())
    distinct = {text[a:b] for a, b in spans}
    words, capitals, characters, symbols = (COUNTED @ np.bincount(output, minlength=32)).tolist()
    return words, len(distinct), capitals, characters - 1, symbols


def measure(text: Column) -> Column:
    """The :data:`MEASURES` of a text as a struct; a null text is empty."""

    @F.arrow_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")
    def scanned(texts: pa.Array) -> pa.Array:
        found = [scan(t.as_py()) for t in texts]
        names = [m.split()[0] for m in MEASURES.split(", ")]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(len(names))], names)

    return scanned(F.coalesce(text, F.lit("")).cast("binary"))


def failures(measures: Column) -> dict[str, Column]:
    """The filters on a text alone: too short, too few different words, too many capitals, symbols."""
    m = lambda name: measures[name]
    return {"A": m("n_words") < MIN_WORDS,
            "B": 100 * m("n_distinct") < MIN_DISTINCT_PERCENT * m("n_words"),
            "C": 100 * m("n_capitals") > MAX_CAPITAL_PERCENT * m("n_chars"),
            "D": m("n_symbols") > 0}


def judge_texts(df: DataFrame, key: str, part: str, text: str) -> DataFrame:
    """``key, part, content, failed`` for each row: a digest of its text, and the filters it fails as bits.

    Null texts and parts count as empty.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    measured = df.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                         F.unhex(F.sha2(body.cast("binary"), 256)).alias("content"), measure(body).alias("measures"))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures(F.col("measures")).values())]
    return measured.select("key", "part", "content", sum(bits[1:], bits[0]).alias("failed"))


def count_failures(verdicts: DataFrame, repeated: int, marks: Sequence[str]) -> DataFrame:
    """Count rows ``key, part, content, failed`` by part, by the filters that they fail, and by ``marks``.

    The bit ``repeated`` is added where the text is also in a row with a smaller key.  Null
    keys are larger than all others, and rows with equal keys don't fail each other.
    """
    group = ["content", "part", "failed", *marks]
    # Copies are counted before they meet, so a text with very many copies fills no task.
    copies = (verdicts.withColumn("key", F.struct(F.col("key").isNull().alias("none"), "key"))
              .groupBy(*group, "key").agg(F.count("*").alias("n"))
              .groupBy(*group).agg(F.sum("n").alias("n"), F.min("key").alias("first"), F.min_by("n", "key").alias("firsts")))
    lowest = F.min("first").over(Window.partitionBy("content"))
    kept = copies.withColumn("firsts", F.when(F.col("first") == lowest, F.col("firsts")).otherwise(0))
    both = F.array(F.struct("failed", F.col("firsts").alias("n")),
                   F.struct((F.col("failed") + repeated).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")))
    return (kept.select("part", *marks, F.inline(both)).where("n > 0")
            .groupBy("part", "failed", *marks).agg(F.sum("n").alias("n")))


def audit_orders(counts: DataFrame, filters: str, good: str, toxic: str) -> DataFrame:
    """The effect of every filter at every step of every order of the filters.

    ``counts`` comes from :func:`count_failures`; ``filters`` has a letter for each of its bits.
    Returns a row for each part, order and step, zeros included:

    * ``kept`` after the step, and ``removed``, ``good_lost``, ``toxic_lost`` by it;
    * ``redundant``, failing the filter but removed before, and ``unique_fails``, failing no other;
    * ``shapley``, what the filter removes in all orders together.
    """
    orders = list(permutations(filters))
    bit = {f: 1 << i for i, f in enumerate(filters)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": bit[f], "before": sum(bit[x] for x in order[:i])}
             for order in orders for i, f in enumerate(order)]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("before")) > 0
    # A row failing k filters is removed by each of them in one of k orders.
    share = F.lit(len(orders)) / F.greatest(F.bit_count("failed"), F.lit(1))
    total = lambda name, condition, n=F.col("n"): F.sum(F.when(condition, n).otherwise(0)).cast("long").alias(name)
    return (counts.select("*", F.inline(table)).groupBy("part", "filter_order", "step").agg(
        total("kept", ~fails & ~earlier), total("removed", fails & ~earlier), total("redundant", fails & earlier),
        total("unique_fails", F.col("failed") == F.col("own")), total("good_lost", fails & ~earlier & F.col(good)),
        total("toxic_lost", fails & ~earlier & F.col(toxic)), total("shapley", fails, F.col("n") * share.cast("long"))))


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters interact on the documents of each source: A to D, and E for repeated texts."""
    labels = (read_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("key"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    verdicts = judge_texts(read_table(spark, folder, "documents"), "doc_id", "source", "text")
    marked = verdicts.join(labels, "key", "left").fillna(False, ["good", "toxic"])
    return audit_orders(count_failures(marked, 1 << 4, ["good", "toxic"]), "ABCDE", "good", "toxic")
