"""Score texts by prediction by partial matching over bytes, beside a word baseline.

A byte is predicted from the four bytes before it, blanks included.  If it never followed
them in training, an escape is paid (as likely as the number of different followers) and the
next shorter context predicts it, leaving out all bytes that the longer one has ruled out.

The model is a table of all byte sequences with their counts; nothing is left out of it, and
it grows with the corpus.  Each sequence's cost is worked out once by joins along its shorter
contexts.  Sequences and words that make up a fixed share of the corpus, of which there can be
few, are sent to all tasks; the others are counted within each text and met by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import tidy
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_table

#: Bytes of the longest context.
ORDER = 4
#: Follows the last byte of a text and stands before the first; UTF-8 has no such byte.
END = 255
#: A byte sequence or word is sent to all tasks if it makes up one in so many; so many are sent at most.
SEQUENCE_SHARE = 1 << 21
WORD_SHARE = 1 << 17
#: Distinct words or sequences that a task gathers before it passes them on.
GATHERED_WORDS = 400_000
GATHERED_SEQUENCES = 1_000_000
#: Bytes of text whose sequences are worked out together.
PIECE_BYTES = 2_000_000


def text_bytes(text: str | None) -> bytes:
    """A text in UTF-8, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower()


def sequences(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts and the end of each, with the four bytes before it, piece by piece.

    A sequence is packed in one number, the last byte lowest.  The second array has the number
    of its text.  Nothing reaches back beyond the start of a text.
    """
    ends = bytes([END])
    stream = np.frombuffer(bytes(ORDER - 1) + ends + b"".join(t + ends for t in texts), np.uint8)
    text = 0
    for at in range(ORDER, len(stream), PIECE_BYTES):
        piece = stream[at - ORDER : at + PIECE_BYTES].astype(np.int64)
        size = len(piece) - ORDER
        packed, own = piece[ORDER:].copy(), np.ones(size, dtype=bool)
        for back in range(1, ORDER + 1):
            before = piece[ORDER - back : ORDER - back + size]
            packed |= np.where(own, before, 0) << 8 * back
            own &= before != END
        ended = np.cumsum(piece[ORDER:] == END)
        yield packed, text + np.append(0, ended[:-1])
        text += int(ended[-1])


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    key, group = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(group, np.concatenate(counts), len(key)).astype(np.int64)


def count_words(df: DataFrame, text: str, learned: str) -> DataFrame:
    """``word, n`` for every word of the texts; ``n`` counts only rows where ``learned`` is true."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        out = lambda: pd.DataFrame({"word": pd.Series([w.decode("utf-8", "replace") for w in counts], dtype=object),
                                    "n": list(counts.values())})
        for batch in batches:
            for body, own in zip(batch["text"], batch["learned"]):
                counts.update(text_bytes(body).split() if own else dict.fromkeys(text_bytes(body).split(), 0))
                if len(counts) > GATHERED_WORDS:
                    yield out()
                    counts.clear()
        yield out()

    rows = df.select(F.col(f"`{text}`").alias("text"), F.col(f"`{learned}`").alias("learned"))
    return rows.mapInPandas(tidy(gather), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_sequences(df: DataFrame, text: str, learned: str) -> DataFrame:
    """``key, n`` for every byte sequence of the texts; ``n`` counts only rows where ``learned`` is true."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for own, rows in batch.groupby("learned"):
                for packed, _ in sequences([text_bytes(t) for t in rows["text"]]):
                    key, n = np.unique(packed, return_counts=True)
                    keys.append(key), counts.append(n * int(own))
                    if sum(map(len, keys)) > GATHERED_SEQUENCES:
                        key, n = _added(keys, counts)
                        keys, counts = [key], [n]
                        if len(key) > GATHERED_SEQUENCES // 2:
                            yield pd.DataFrame({"key": key, "n": n})
                            keys, counts = [key[:0]], [n[:0]]
        key, n = _added(keys, counts)
        yield pd.DataFrame({"key": key, "n": n})

    rows = df.select(F.col(f"`{text}`").alias("text"), F.col(f"`{learned}`").alias("learned"))
    return rows.mapInPandas(tidy(gather), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _shorter(order: int) -> Column:
    """The end of a sequence: its last byte with ``order`` bytes before it."""
    return F.col("key").bitwiseAND((1 << 8 * (order + 1)) - 1)


def sequence_costs(counts: DataFrame) -> DataFrame:
    """``key, n, cost`` for each row ``key, n``: the log10 probability of the last byte after the others."""
    folder = f"{run_dir(counts.sparkSession, 'contexts')}"
    context = F.shiftright("key", 8).alias("context")
    followers, contexts = {ORDER: counts.where("n > 0")}, {}
    for k in reversed(range(ORDER)):
        followers[k] = persist(followers[k + 1].groupBy(_shorter(k).alias("key")).agg(F.sum("n").alias("n")), f"{folder}/followers-{k}")
    for k in range(ORDER + 1):
        if k == 0:
            found = followers[0].groupBy(context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
            # There is no shorter context to escape to.
            contexts[0] = found.withColumns({"below": F.lit(0).cast("long"), "free": F.lit(0).cast("long")})
            continue
        # What is left of the next shorter context once the followers of this one are ruled out.
        shorter = followers[k - 1].select(F.col("key").alias("short"), F.col("n").alias("m"))
        up = contexts[k - 1].select(F.col("context").alias("up"), F.col("total").alias("up_total"), F.col("kinds").alias("up_kinds"))
        found = (followers[k].join(shorter, _shorter(k - 1) == F.col("short")).groupBy(context)
                 .agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("m").alias("ruled_out")))
        free = F.col("up_kinds") - F.col("kinds")
        found = found.join(up, F.col("context").bitwiseAND((1 << 8 * (k - 1)) - 1) == F.col("up"))
        contexts[k] = persist(found.select("context", "total", "kinds", (F.col("up_total") - F.col("ruled_out") + free).alias("below"),
                                           free.alias("free")), f"{folder}/contexts-{k}")

    known = counts.where("n > 0").join(contexts[ORDER], F.shiftright("key", 8) == F.col("context")).select(
        "key", "n", F.log10(F.col("n") / (F.col("total") + F.col("kinds"))).alias("cost"))
    # The others go down from context to context, paying escapes, until one knows them.
    none = F.lit(None).cast("long")
    rows = counts.where("n = 0").select("key", F.lit(0.0).alias("paid"), none.alias("weight"), none.alias("escape"), F.lit(None).cast("double").alias("cost"))
    for k in reversed(range(ORDER + 1)):
        rows = rows.join(contexts[k], F.shiftright(_shorter(k), 8) == F.col("context"), "left")
        seen = followers[k].select(F.col("key").alias("seen"), F.col("n").alias("m"))
        rows = rows.join(seen, _shorter(k) == F.col("seen"), "left")
        weight = F.coalesce("weight", F.col("total") + F.col("kinds"))
        escape = F.coalesce("escape", F.col("kinds"))
        rows = rows.select(
            "key", F.when(escape > 0, F.col("paid") + F.log10(escape / weight)).otherwise(F.col("paid")).alias("paid"),
            F.col("below").alias("weight"), F.col("free").alias("escape"),
            F.coalesce("cost", F.when(F.col("m") > 0, F.col("paid") + F.log10(F.col("m") / weight))).alias("cost"))
    unseen = float(np.log10(257 - followers[0].count()))  # 256 rows at most
    return known.unionByName(rows.select("key", F.lit(0).cast("long").alias("n"), F.coalesce("cost", F.col("paid") - unseen).alias("cost")))


class Costs:
    """A hash table of frequent sequences with one place for each hash.

    Where two meet, the more frequent one has the place; the other counts as not in the table.
    """

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(["n", "key"])
        self.bits = (8 * len(rows) + 1).bit_length()
        self.keys, self.costs = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits)
        place, key = self.places(rows["key"].to_numpy(np.int64)), rows["key"].to_numpy(np.int64)
        self.keys[place] = key  # the last one stays
        own = self.keys[place] == key
        self.costs[place[own]] = rows["cost"].to_numpy(float)[own]

    def places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def add_up(self, texts: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The cost of each text without the sequences that aren't in the table, and those with their counts."""
        total, keys, owners = np.zeros(len(texts)), [], []
        for packed, text in sequences(texts):
            at = self.places(packed)
            known = self.keys[at] == packed
            total += np.bincount(text, np.where(known, self.costs[at], 0.0), len(texts))
            keys.append(packed[~known]), owners.append(text[~known])
        if not keys:
            return total, []
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        ends = np.searchsorted(owners, np.arange(len(texts) + 1))
        return total, [np.unique(keys[a:b], return_counts=True) for a, b in zip(ends, ends[1:])]


def score_texts(df: DataFrame, key: str, text: str, learned: str) -> DataFrame:
    """Score every row with a model learned from the rows where ``learned`` is true.

    Returns ``key``, ``learned``, ``n_tokens`` (words and one end), ``n_known`` (tokens met in
    learning), ``train_tokens``, ``base_score`` and ``score``, the log10 probability of the
    text's bytes and its end.  The baseline gives a token the log10 of its count plus one over
    all counts plus one for each distinct token and one.  A null text is empty.  Repeated rows
    are scored each.  If nothing is learned, every byte is as likely as any other.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "scoring")
    df = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.coalesce(f"`{learned}`", F.lit(False)).alias("learned"))
    words = persist(count_words(df, "text", "learned"), f"{folder}/words")
    ends = df.where("learned").count()
    known, tokens = words.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, distinct = tokens + ends, known + (ends > 0)
    often = words.where((F.col("n") > 0) & (F.col("n") * WORD_SHARE >= tokens)).toPandas()  # WORD_SHARE rows at most
    base_of = dict(zip((w.encode() for w in often["word"]), np.log10(often["n"].to_numpy(float) + 1).tolist()))

    counts = persist(count_sequences(df, "text", "learned"), f"{folder}/sequences")
    costs = persist(sequence_costs(counts), f"{folder}/costs")
    size = costs.agg(F.sum("n")).first()[0] or 0
    frequent = Costs(costs.where((F.col("n") > 0) & (F.col("n") * SEQUENCE_SHARE >= size)).toPandas())  # bounded alike

    def first_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, rows = [text_bytes(t) for t in b["text"]], []
            score, rare = frequent.add_up(texts)
            for body, (keys, times) in zip(texts, rare):
                own = Counter(body.split())
                met = [(base_of[w], n) for w, n in own.items() if w in base_of]
                others = {w.decode("utf-8", "replace"): n for w, n in own.items() if w not in base_of}
                rows.append((own.total(), sum(n for _, n in met), sum(x * n for x, n in met), list(others), list(others.values()), keys, times))
            yield pd.DataFrame(rows, columns=["n_words", "n_often", "base", "words", "word_times", "keys", "key_times"]).assign(
                score=score, key=b["key"].to_numpy(), learned=b["learned"].to_numpy())

    kind = df.schema["key"].dataType.simpleString()
    texts = persist(df.mapInPandas(tidy(first_pass), "n_words long, n_often long, base double, words array<string>, word_times array<long>, "
                                   f"keys array<long>, key_times array<long>, score double, key {kind}, learned boolean")
                    .withColumn("row", F.monotonically_increasing_id()), f"{folder}/texts")
    apart = lambda items, times, name: texts.select("row", F.inline(F.arrays_zip(F.col(items).alias(name), F.col(times).alias("times"))))
    more_words = (apart("words", "word_times", "word").join(words.where("n > 0"), "word").groupBy("row")
                  .agg(F.sum("times").alias("n_more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("base_more")))
    more_bytes = (apart("keys", "key_times", "key").join(costs, "key").groupBy("row")
                  .agg(F.sum(F.col("times") * F.col("cost")).alias("score_more")))
    more = lambda c: F.coalesce(c, F.lit(0))
    n_tokens = F.col("n_words") + 1
    return texts.drop("words", "word_times", "keys", "key_times").join(more_words, "row", "left").join(more_bytes, "row", "left").select(
        F.col("key").alias(key), F.col("learned").alias(learned), n_tokens.alias("n_tokens"),
        (F.col("n_often") + more("n_more") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more("base_more") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("score") + more("score_more")).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of every document; a seventh of them is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    documents = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learned"))
    return score_texts(documents, "doc_id", "text", "learned").select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
