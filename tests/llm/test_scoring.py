import math
import random
from collections import Counter, defaultdict

import pytest

from tidemark.llm import scoring
from tidemark.llm.scoring import ORDER, score_texts


class Plain:
    """The same model with dictionaries, one byte at a time."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for text in texts:
            s = b"\xff" + text + b"\xff"
            for i in range(1, len(s)):
                for j in range(ORDER + 1):
                    self.followers[self.context(s, i, j)][s[i]] += 1

    @staticmethod
    def context(s, i, j):
        return s[max(0, i - j) : i].rjust(j, b"\0")

    def byte(self, s, i):
        chance, ruled_out = 1.0, set()
        for j in range(ORDER, -1, -1):
            left = {b: n for b, n in self.followers.get(self.context(s, i, j), {}).items() if b not in ruled_out}
            if not left:
                continue
            total = sum(left.values()) + len(left)
            if s[i] in left:
                return chance * left[s[i]] / total
            chance *= len(left) / total
            ruled_out |= left.keys()
        return chance / (257 - len(self.followers.get(b"", ())))

    def text(self, text):
        s = b"\xff" + text + b"\xff"
        return sum(math.log10(self.byte(s, i)) for i in range(1, len(s)))


def made(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(60)]
    return [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(50)]


@pytest.mark.parametrize("share", [1, 1 << 21])
def test_scores_of_all_rows(spark, monkeypatch, share):
    for name, value in {"WORD_SHARE": share, "SEQUENCE_SHARE": share, "GATHERED_WORDS": 40, "GATHERED_SEQUENCES": 100, "PIECE_BYTES": 777}.items():
        monkeypatch.setattr(scoring, name, value)
    rows = [(i, t, i % 4 != 0) for i, t in enumerate(made(2))]
    rows += [(100, None, True), (101, "", None), (102, "New word\tABC abc\x0bé\0", False), rows[1], (None, "abc", True), (103, "q" * 20_000, False)]
    lower = lambda t: (t or "").encode().lower()
    counts = Counter(w for _, t, own in rows if own for w in lower(t).split())
    ends = sum(bool(own) for _, _, own in rows)
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    plain = Plain([lower(t) for _, t, own in rows if own])
    want = []
    for key, text, own in rows:
        words = lower(text).split()
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words) + math.log10((ends + 1) / (total + distinct + 1))
        want.append((str(key), bool(own), len(words) + 1, sum(counts[w] > 0 for w in words) + 1, total, base, plain.text(lower(text))))
    df = spark.createDataFrame([(*r, "x") for r in rows], "k int, t string, own boolean, score string")
    got = [(str(r[0]), *r[1:]) for r in score_texts(df, "k", "t", "own").collect()]
    assert len(got) == len(want)
    for a, b in zip(sorted(got), sorted(want)):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_shuffled_words_are_less_likely(spark):
    rng = random.Random(6)
    line = "the cat sat on the mat and the dog lay by the door".split()
    rows = [(i, " ".join(line), True) for i in range(20)] + [(100 + i, " ".join(rng.sample(line, len(line))), False) for i in range(10)]
    out = {r["k"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "k int, t string, own boolean"), "k", "t", "own").collect()}
    assert all(out[100 + i] < 2 * out[0] for i in range(10))


def test_nothing_learned_and_empty_table(spark):
    df = spark.createDataFrame([(1, "ab", False)], "k int, t string, own boolean")
    row = score_texts(df, "k", "t", "own").first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (2, 0, 0, 0.0) and row["score"] < -6
    assert score_texts(df.limit(0), "k", "t", "own").count() == 0
