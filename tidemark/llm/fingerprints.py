"""Fingerprints of documents as sums over their paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, every entry modulo a power of two.  The order of paragraphs doesn't
matter, repetition does, and a paragraph is added to or taken from a fingerprint without
reading the rest of the text.  The vector has three parts:

* eight entries modulo 2^32 from the paragraph as a whole, which tell unequal texts apart;
* levels of 512 entries modulo 2.  Each sentence of the paragraph sets an entry of the first
  level; a quarter of the sentences, chosen by hash, also set one of the second, a sixteenth
  one of the third, and so on.  The number of entries in which two fingerprints differ
  estimates the number of sentences that only one of the texts has, and so how alike the texts
  are.  Where many sentences differ, about half of a level's entries do, however many there
  are; so the estimate is taken from the first level that isn't full;
* the number of sentences, modulo 2^32.

All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

SUMS = 8
FLAG_WORDS = 8
#: Levels of flags; the last one tells how many sentences differ up to some hundred million.
LEVELS = 10
#: A level is full if more than this share of its flags differ.
FULL = 0.4
_FLAGS_END = SUMS + LEVELS * FLAG_WORDS
_MASK = 0xFFFFFFFF


def _fold(values: Column, merge) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), merge)


def vector(text: Column) -> Column:
    """The fingerprint as an array of longs: sums, words of 64 flags by level, number of sentences.

    Null and empty texts have no paragraph and sum up to zeros.
    """
    full = lambda parts: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p))
    body = F.coalesce(text, F.lit(""))
    both = F.array(full(F.split(body, "\n")), full(F.split(body, "\n|(?<=[.!?]) ")))

    def entries(hashes: Column) -> Column:
        paragraphs, sentences = F.get(hashes, F.lit(0)), F.get(hashes, F.lit(1))
        flag = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))
        word = lambda h: F.shiftrightunsigned(h, 6).bitwiseAND(FLAG_WORDS - 1)
        add = lambda i: lambda a, h: a + F.xxhash64(h, F.lit(i)).bitwiseAND(_MASK)
        turn = lambda i: lambda a, h: F.when(word(h) == i, a.bitwiseXOR(flag(h))).otherwise(a)
        sums = [_fold(paragraphs, add(i)).bitwiseAND(_MASK) for i in range(SUMS)]
        sampled = lambda level: F.filter(sentences, lambda h: F.shiftrightunsigned(h, 16).bitwiseAND(4**level - 1) == 0)
        levels = F.array(sentences, *[sampled(level) for level in range(1, LEVELS)])
        flags = F.transform(levels, lambda own: F.array(*[_fold(own, turn(i)) for i in range(FLAG_WORDS)]))
        return F.concat(F.array(*sums), F.flatten(flags), F.array(F.size(sentences).cast("long")))

    return F.transform(F.array(both), entries)[0]  # hashes the text once


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each entry."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint of two texts' paragraphs together; with ``sign=-1``, of ``left`` without ``right``."""
    return F.zip_with(F.transform(left, lambda x, i: F.struct(x.alias("x"), i.alias("i"))), right, lambda a, y: F.when(
        (a["i"] >= SUMS) & (a["i"] < _FLAGS_END), a["x"].bitwiseXOR(y)
    ).otherwise((a["x"] + sign * y).bitwiseAND(_MASK)))


def likeness(left: Column, right: Column) -> Column:
    """The estimated share of sentences that two texts have in common, 0 to 1; equal texts give 1."""
    pair = F.array(F.struct(left.alias("left"), right.alias("right")))
    return F.transform(pair, lambda p: _likeness(p["left"], p["right"]))[0]  # works each fingerprint out once


def _likeness(left: Column, right: Column) -> Column:
    bits = 64.0 * FLAG_WORDS
    flags = lambda v, level: F.slice(v, level * FLAG_WORDS + SUMS + 1, F.lit(FLAG_WORDS))
    differ = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: _fold(
        F.zip_with(flags(left, level), flags(right, level), lambda a, b: F.bit_count(a.bitwiseXOR(b)).cast("long")), lambda a, b: a + b))
    both = F.get(left, F.lit(_FLAGS_END)) + F.get(right, F.lit(_FLAGS_END))
    found = F.transform(differ, lambda d, level: F.when(d <= FULL * bits, -bits / 2 * F.log(1 - 2 * d / bits) * F.pow(F.lit(4.0), level)))
    alone = F.coalesce(F.get(F.array_compact(found), F.lit(0)), both.cast("double"))
    alone = F.least(F.greatest(alone, F.lit(1.0)), both.cast("double"))
    return F.when(left == right, 1.0).otherwise((both - alone) / (both + alone))


def _in_ranges(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Add ``_range``: ranges of the long ``key`` with about as many rows each, in its order."""
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    found = df.agg(F.percentile_approx(key, shares, 10 * ranges)).first()[0] or [0]
    splits = [float("-inf"), *sorted({float(x) for x in found}), float("inf")]
    return Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(
        df.withColumn("_at", F.col(key).cast("double"))).drop("_at"), ranges


def beside_next(df: DataFrame, key: str, text: str, values) -> DataFrame:
    """``key``, ``text``, ``value`` and, as ``next_text`` and ``next_value``, those of the next row.

    Rows go by descending integer ``key``, null last, equal keys by text; the first follows
    the last.  ``values`` makes the value from the text.  Rows are dealt over ranges of keys.
    Each range also gets the first row of the range that follows, so texts are shuffled once
    and no task sees them all.
    """
    rows = df.select(F.col(f"`{key}`").alias("_key"), F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-(2**63))).alias("_rank"),
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    rows, ranges = _in_ranges(rows, "_rank")
    heads = sorted(tuple(r) for r in rows.groupBy("_range").agg(F.max("_rank")).collect())  # a row for each range
    shown = [(top, heads[(i + 1) % len(heads)][0]) for i, (_, top) in enumerate(heads)]
    extra = F.broadcast(df.sparkSession.createDataFrame(shown, "_rank long, _also double"))
    places = F.array_compact(F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("extra")),
                                     F.when(F.col("_also").isNotNull(), F.struct(F.col("_also").alias("at"), F.lit(True).alias("extra")))))
    dealt = (rows.join(extra, "_rank", "left").withColumn("_place", F.explode(places))
             .select("_key", "_rank", "_text", F.col("_place.at").alias("_range"), F.col("_place.extra").alias("_extra"))
             .repartition(ranges, "_range").withColumn("_value", values(F.col("_text"))))
    order = Window.partitionBy("_range").orderBy("_extra", F.desc("_rank"), "_text")
    return (dealt.withColumn("next_text", F.lead("_text").over(order)).withColumn("next_value", F.lead("_value").over(order))
            .where(~F.col("_extra"))
            .select(F.col("_key").alias(key), F.col("_text").alias(text), F.col("_value").alias("value"), "next_text", "next_value"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how it compares with an edited copy and another text.

    The edited copy has its second half replaced by the beginning of the next document.
    """
    pairs = beside_next(read_table(spark, folder, "documents"), "doc_id", "text", vector)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    return (pairs.withColumn("edited", edited).withColumn("edited_value", vector(F.col("edited")))
            .select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("value")).alias("fingerprint"), as_text(F.col("edited_value")).alias("edited_fingerprint"),
                    likeness(F.col("value"), F.col("edited_value")).alias("near_edited"),
                    likeness(F.col("value"), F.col("next_value")).alias("near_next")))
