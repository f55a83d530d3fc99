"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Texts are reduced to 64-bit fingerprints.  To find fingerprints within three bits without
comparing pairs, each one emits the variants within half that radius, and a shuffle brings
equal variants together.  Two fingerprints at distance three meet halfway: one of them
flips one bit, the other two.  Only fingerprints with an even number of ones flip two bits
(at an odd distance one of a pair is even), and only two bits of the same 32-bit half (of
three bits, two lie in one half).  At distance one or two, single flips meet.

Distinct fingerprints that share a variant number about a thousand at most, however many
texts share one of them; and each is tied to one of the group, never to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import text_udf
from tidemark.llm.components import components
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_table

#: Words in a shingle.
SHINGLE_WORDS = 3
#: Most bits in which linked fingerprints differ.  The variants are laid out for this radius.
MAX_BITS = 3
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: the bits set in more than half of its shingles' hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []  # ASCII letters and blanks only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed long; null and blank texts give zero."""

    @text_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _met(prints: DataFrame) -> DataFrame:
    """The fingerprints of which one half is within a bit of another fingerprint's half.

    Three bits leave at most one for one of the halves, so this loses no link.  An odd half
    emits itself and its neighbours, an even one itself.
    """
    half = F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)).alias("bits")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("print", 32).alias("bits"))))
    flips = F.when(F.bit_count("half.bits") % 2 == 1, F.sequence(F.lit(-1), F.lit(31))).otherwise(F.array(F.lit(-1)))
    keys = (prints.select("print", half.alias("half")).select("print", "half", F.explode(flips).alias("i"))
            .select("print", "half.side", F.when(F.col("i") < 0, F.col("half.bits")).otherwise(
                F.col("half.bits").bitwiseXOR(F.expr("shiftleft(1L, greatest(i, 0))"))).alias("bits")))
    shared = keys.groupBy("side", "bits").agg(F.count("*").alias("n")).where("n > 1")
    # Spark takes exploded rows for as few as there were before, and would broadcast them.
    return keys.join(shared.hint("merge"), ["side", "bits"], "left_semi").select("print").distinct()


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints ``print`` within ``max_bits`` (2 or 3)."""
    flip = lambda bit: F.expr(f"shiftleft(1L, {bit})")
    # Few rows grow into many, so they are dealt out first.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print")
    one = prints.select("print", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("i")).select(
        "print", F.when(F.col("i") < 0, F.col("print")).otherwise(
            F.col("print").bitwiseXOR(flip("greatest(i, 0)"))).alias("variant"), F.lit(True).alias("near"))
    two = (prints.where(F.bit_count("print") % 2 == 0)
           .select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i")).where("i % 32 < 31")
           .select("print", "i", F.explode(F.expr("sequence(i + 1, i - i % 32 + 31)")).alias("j"))
           .select("print", F.col("print").bitwiseXOR(flip("i")).bitwiseXOR(flip("j")).alias("variant"),
                   F.lit(False).alias("near")))
    variants = one.unionByName(two) if max_bits == 3 else one
    # Single flips of one variant are within two bits of each other, and within three of double ones.
    centre = variants.groupBy("variant").agg(
        F.min(F.when(F.col("near"), F.col("print"))).alias("b"), F.count("*").alias("n")).where("n > 1 and b is not null")
    # As above, the variants of a small table are too many to broadcast.
    return (variants.join(centre.hint("merge"), "variant").select(F.col("print").alias("a"), "b").where("a <> b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(df: DataFrame, key: str, text: str, *, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``df``.

    ``component_id`` is the lowest key that can be reached over links of at most ``max_bits``
    differing bits (two or three).  Texts that are null or hold no word have fingerprint zero
    and are linked like all others.  Rows with a null key are kept, but name no component
    unless they are alone in it.
    """
    if max_bits not in (2, MAX_BITS):
        raise ValueError(f"max_bits must be 2 or {MAX_BITS}, not {max_bits}")
    folder = run_dir(df.sparkSession, "simhash")
    rows = persist(df.select(F.col(f"`{key}`").alias("key"), fingerprints(F.col(f"`{text}`"), shingle_words).alias("print")),
                   f"{folder}/rows")
    prints = persist(rows.groupBy("print").agg(F.min("key").alias("low")), f"{folder}/prints")
    groups = components(links(persist(_met(prints), f"{folder}/met"), max_bits))
    lowest = groups.join(prints, groups["node"] == prints["print"]).groupBy("component").agg(F.min("low").alias("lowest"))
    named = persist(prints.join(groups.join(lowest, "component"), prints["print"] == F.col("node"), "left")
                    .select("print", F.coalesce("lowest", "low").alias("component_id")), f"{folder}/named")
    return rows.join(named, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")
