import random

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import folder
from tidemark.llm.language import features, learn, predict, predict_documents, separate

# Common words only; the sentences made from them mean nothing.
WORDS = {
    "en": "the of and that with this from have which their there would about when were",
    "de": "der die und nicht eine sich auch werden durch noch nach über zwischen schon wird",
    "fr": "les des une dans pour que est pas sur avec nous leur être cette aussi",
    "es": "los las una para por con más pero como este entre cuando también muy hasta",
    "xx": "qozu zuqo ozqu uqoz qoqo zuzu",
}


def made(seed, count, codes=tuple(WORDS)):
    rng = random.Random(seed)
    return [(" ".join(rng.choices(WORDS[c].split(), k=rng.randint(4, 30))), c) for c in codes for _ in range(count)]


def test_machine_parts_two_clouds():
    rng = np.random.default_rng(1)
    y = np.where(np.arange(200) % 2, 1, -1).astype(np.float32)
    x = (rng.normal(size=(200, 5)) * 0.1 + y[:, None] * [0.3, 0, 0, 0, 0]).astype(np.float32)
    w, b = separate(x, y)
    assert (np.sign(x @ w + b) == y).mean() > 0.97


def test_features_have_unit_length_unless_blank_and_ignore_case():
    x = features(["Über DIE", "über die", "", None, "a" * 100_000])
    assert np.allclose((x**2).sum(axis=1), [1, 1, 0, 0, 1], atol=1e-5) and (x[0] == x[1]).all() and (x[2] == x[3]).all()


def test_learns_sampled_rows_and_predicts_all(spark):
    rows = [(i, t, c) for i, (t, c) in enumerate(made(1, 80))]
    rows += [(None, "the of", "de"), (9000, None, "de"), (9001, "der die", None), (0, rows[0][1], rows[0][2])]
    languages = learn(spark.createDataFrame(rows, "k int, body string, code string"), "k", "body", "code", rows=50)
    assert languages.families.classes == ["germanic", "only xx", "romance"]
    fresh = made(2, 40)
    odd = [(None, ""), ("", ""), ("123 !? ", ""), ("of the" * 20_000, "en")]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(fresh + odd)], "k int, t string")
    out = {r["k"]: r["p"] for r in df.select("k", predict(F.col("t"), languages).alias("p")).collect()}
    right = [out[i]["lang_pred"] == c for i, (_, c) in enumerate(fresh)]
    assert np.mean(right) > 0.97 and len(out) == len(fresh) + 4
    assert [out[len(fresh) + i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]
    assert all(0 <= p["score"] <= 1 for p in out.values())


def test_without_labels_nothing_is_determined(spark):
    df = spark.createDataFrame([(1, "the of", None)], "k int, t string, code string")
    languages = learn(df, "k", "t", "code")
    assert df.select(predict(F.col("t"), languages).alias("p")).first()["p"]["lang_pred"] == "und"


def test_held_out_documents(spark):
    out = predict_documents(spark, folder("sf0.01"))
    truth = spark.read.parquet(folder("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    held = out.join(truth, "doc_id").where("held_out").select((F.col("lang") == F.col("lang_pred")).cast("int").alias("x"))
    assert held.count() > 200 and held.agg(F.avg("x")).first()[0] > 0.98
