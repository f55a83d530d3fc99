import random
import re
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from tidemark.llm.quality import judge, log_ratios

WORD = re.compile("[^\x20\x09-\x0D]+")


def measures(text):
    """The plain rules' measures, counted window by window."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def odd_texts():
    rng = random.Random(5)
    made = [" ".join(rng.choice("ab é ß😀 cc# <d>".split(" ")) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    made += ["\n".join(rng.choice(["x y", " x y", "", "\t", "z"]) for _ in range(9)) for _ in range(20)]
    return made + [None, "", " \n\t ", "a", "a b", "a b c", "a a a", "a a a a", "x y\x0b\x0cz\r", "w " * 3000, "q" * 50_000]


def test_measures_match_a_plain_count(spark):
    texts = odd_texts()
    df = spark.createDataFrame([(i, t, "old", i) for i, t in enumerate(texts)], "id int, t string, kept string, hashes int")
    assert judge(df, "t", [0.0] * 16).columns[:4] == ["id", "t", "hashes", "n_words"]
    out = {r["id"]: r for r in judge(df, "t", [0.0] * 16).collect()}
    for i, text in enumerate(texts):
        r = out[i]
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == measures(text), text
        assert r["base_failed"] == (got[0] < 50 or got[4] * 100 > got[0] * 50) and r["kept"] == (not r["base_failed"])


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    # Made-up words; the second kind has a sign after every word.
    rng = random.Random(1)
    vocabulary = [f"{a}{b}" for a in "bcdfgklm" for b in ("ar", "ent", "is", "o")]
    plain = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(150)]
    signs = [" ".join(w + "&&" for w in rng.choices(vocabulary, k=120)) for _ in range(20)]
    df = spark.createDataFrame(list(enumerate(plain + signs)), "id int, t string")
    ratios = log_ratios(df, "t", F.col("id") < 60, 1 << 12)
    out = {r["id"]: r["kept"] for r in judge(df, "t", ratios).collect()}
    assert all(out[i] for i in range(150)) and not any(out[i] for i in range(150, 170))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id int, t string")
    assert log_ratios(none, "t", F.lit(True), 8) == [0.0] * 8
    assert judge(none, "t", [0.0] * 8).count() == 0


def test_scores_are_mean_log_ratios(spark):
    """Without hash collisions the score follows from counts of words and pairs alone."""
    rows = [("a b a", True), ("a c", False), ("b b c", False), (None, True), ("d", False)]
    grams = lambda t: (w := (t or "").split()) + list(zip(w, w[1:]))
    every, own = Counter(g for t, _ in rows for g in grams(t)), Counter(g for t, good in rows if good for g in grams(t))
    share = own.total() / every.total()
    want = {t: sum(log((own[g] + 2) / (share * every[g] + 2)) for g in grams(t)) / len(grams(t)) for t, _ in rows if t}
    df = spark.createDataFrame(rows, "t string, good boolean")
    ratios = log_ratios(df, "t", F.col("good"), 1 << 16, prior=2)
    out = {r["t"]: r["target_score"] for r in judge(df, "t", ratios).collect()}
    assert out.pop(None) == 0 and out == pytest.approx(want, abs=1e-4)


def test_filters_on_the_verdict_repeat_nothing(spark):
    df = spark.createDataFrame([(1, "x y z " * 30)], "id int, t string")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = judge(df, "t", [0.0] * 16).where("kept")._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("regexp_extract_all") == 1
