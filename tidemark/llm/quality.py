"""Keep texts that resemble a trusted collection and pass plain rules on their shape.

The trusted collection and the whole corpus are each summed up as a multinomial over hashed
word n-grams (one and two words).  A text's score is the mean logarithm of the ratio between
the two over all its n-grams, so long and short texts compare.  A text is kept if its score
reaches a fixed threshold; nothing is drawn at random.

Everything runs as DataFrame expressions: a text is handled as an array within its row, and
only counts per hash bucket are shuffled.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Hash buckets of the n-grams; the model is one number for each.
BUCKETS = 1 << 16
#: Trusted documents used at most, chosen by a hash of their key.  The corpus is counted whole.
TRUSTED_SAMPLE = 50_000
#: Least mean log ratio of a kept text.
THRESHOLD = -0.1
MIN_WORDS = 50
#: Largest share of words in repeated windows, in percent.
MAX_REPEATED_PERCENT = 50

#: Added to the trusted and to the expected count of an n-gram.
PRIOR = 5.0
#: What is known of a text in the end.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "target_score"]

BLANKS = " \t\n\x0b\x0c\r"


def _bind(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \t-\r]+"), "")


def _total(values: Column, zero: Column) -> Column:
    return F.aggregate(values, zero, lambda a, b: a + b)


def words_in_repeats(hashes: Column, window: int = 3) -> Column:
    """How many words lie in a window of ``window`` words that the text has twice or more.

    ``hashes`` holds a hash for each word.  Windows are hashed, tagged with their place in
    the lower bits and sorted, which brings equal ones together.
    """
    count = F.size(hashes) - (window - 1)
    bits = F.length(F.bin(F.size(hashes).cast("long")))
    shift = lambda name, value: F.call_function(name, value, bits)
    place = lambda x: x.bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1)
    tagged = F.transform(
        F.slice(hashes, 1, F.greatest(count, F.lit(0))),
        lambda x, i: shift("shiftleft", F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, window)])).bitwiseOR(i.cast("long")))
    same = lambda a, b: F.coalesce(shift("shiftright", a) == shift("shiftright", b), F.lit(False))
    repeated = _bind(F.array_sort(tagged), lambda t: F.filter(
        t, lambda x, i: same(x, F.get(t, i + 1)) | same(x, F.get(t, i - 1))))
    covered = _bind(F.array_sort(F.transform(repeated, place)), lambda p: _total(F.transform(
        p, lambda x, i: F.least(F.lit(window).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(window).cast("long")))),
        F.lit(0).cast("long")))
    return covered


def shape(df: DataFrame, text: str) -> DataFrame:
    """The measures of the plain rules for each row, which stays whole in ``row``, and a hash of each word."""
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"))
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike("[^ \t-\r]"))
    return (rows.withColumn("words", words(F.col("body")))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .select("row", "hashes", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    words_in_repeats(F.col("hashes")).alias("n_repeat_words")))


def _buckets(hashes: Column, buckets: int) -> Column:
    """A bucket for each word and each pair of neighbours; the last word has no pair (null)."""
    slot = lambda *h: F.pmod(F.xxhash64(*h), F.lit(buckets)).cast("int")
    pairs = F.transform(hashes, lambda x, i: F.when(F.get(hashes, i + 1).isNotNull(), slot(x, F.get(hashes, i + 1))))
    return F.concat(F.transform(hashes, lambda x: slot(x)), pairs)


def log_ratios(df: DataFrame, text: str, trusted: Column, buckets: int = BUCKETS, prior: float = PRIOR) -> list[float]:
    """The log of trusted over corpus probability for each of the ``buckets``.

    ``trusted`` marks the rows of the trusted collection.  What it has of an n-gram is compared
    with what the corpus makes one expect there.  ``prior`` is added to both, so an n-gram with
    little to expect says little, however large the corpus; without trusted rows all ratios are zero.
    """
    found = (df.select(trusted.alias("trusted"), F.transform(words(F.col(f"`{text}`")), lambda w: F.xxhash64(w)).alias("hashes"))
             .select("trusted", F.explode(_buckets(F.col("hashes"), buckets)).alias("bucket")).where("bucket is not null")
             .groupBy("bucket").agg(F.count("*").alias("all"), F.count_if("trusted").alias("own")))
    counts = {r["bucket"]: (r["own"], r["all"]) for r in found.collect()}  # a row for each bucket at most
    share = sum(own for own, _ in counts.values()) / max(1, sum(every for _, every in counts.values()))
    return [log((own + prior) / (share * every + prior)) for own, every in (counts.get(b, (0, 0)) for b in range(buckets))]


def judge(df: DataFrame, text: str, ratios: list[float], *, threshold: float = THRESHOLD) -> DataFrame:
    """Add the measures of :func:`shape`, ``base_failed``, ``target_score`` and ``kept``.

    ``ratios`` comes from :func:`log_ratios`.  A text fails the plain rules if it has fewer
    than 50 words or more than half of them lie in repeated windows of three; a null text has
    no words and fails.  Older columns of these names are replaced, and every row is returned.
    """
    n = F.col("n_words")
    weights = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")  # folded to a constant
    pick = lambda b: F.coalesce(F.get(weights, b), F.lit(0.0))
    score = _total(F.transform(_buckets(F.col("hashes"), len(ratios)), pick), F.lit(0.0))
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    judged = (shape(df, text).withColumn("base_failed", failed)
              .withColumn("target_score", F.when(n > 0, score / (2 * n - 1)).otherwise(0.0))
              .withColumn("kept", ~F.col("base_failed") & (F.col("target_score") >= threshold)))
    # As a generated row the verdict is worked out once; a filter on it would repeat its expressions.
    verdict = F.inline(F.array(F.struct(*MEASURES)))
    return judged.select(*[F.col(f"row.`{c}`") for c in df.columns if c not in MEASURES], verdict)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with good labelled documents as the trusted collection."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    good = (read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id")).limit(TRUSTED_SAMPLE).withColumn("_good", F.lit(True)))
    marked = documents.join(F.broadcast(good), "doc_id", "left")
    ratios = log_ratios(marked, "text", F.coalesce("_good", F.lit(False)))
    return judge(documents, "text", ratios).select("doc_id", *MEASURES)
