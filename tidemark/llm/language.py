"""Predict the language of a text: first its family, then the language within the family.

Related languages share much of their spelling, so one classifier over all of them spends
its weight on the easy cases.  Here linear support vector machines first settle the family.
Within it, one machine for each pair of languages votes, and each of them only learns what
tells its two languages apart.  Texts are described by the frequencies of hashed three-byte
sequences.

The machines learn from a bounded sample of labelled rows; every row gets a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import text_udf
from tidemark.sources.tables import read_table

#: Labelled rows of a language that the machines learn from at most.
ROWS_PER_LANGUAGE = 500
#: Hashed three-byte sequences, as a power of two.
FEATURE_BITS = 12
UNDETERMINED = "und"

#: Languages by family (ISO 639-1 codes).  A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
}


def features(texts: list[str | None]) -> np.ndarray:
    """A row of unit length for each text: roots of the shares of its three-byte sequences."""
    out = np.zeros((len(texts), 1 << FEATURE_BITS), dtype=np.float32)
    for row, text in zip(out, texts):
        raw = np.frombuffer(f"  {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        if len(raw) > 3:
            triples = (raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(2654435761)
            row[:] = np.sqrt(np.bincount(triples >> (32 - FEATURE_BITS), minlength=len(row)) / len(triples))
    return out


def separate(x: np.ndarray, y: np.ndarray, *, penalty: float = 1e-3, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine for classes ``y`` of -1 and 1.

    Squared hinge loss, each class weighing the same, by accelerated gradient descent.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    rate = 1 / (2 * 2 + penalty)  # rows are at most root two long
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * slack * y))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


class Duel:
    """One machine for each pair of classes; the class that wins most of them is chosen."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((x.shape[1], len(self.pairs)), np.float32)
        self.biases = np.zeros(len(self.pairs), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            own = np.isin(labels, [self.classes[a], self.classes[b]])
            y = np.where(labels[own] == self.classes[a], 1, -1).astype(np.float32)
            self.weights[:, k], self.biases[k] = separate(x[own], y)

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning class of each row, as an index, and how sure it is, from 0 to 1."""
        chance = 1 / (1 + np.exp(-3 * (x @ self.weights + self.biases)))
        won = np.zeros((len(x), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            won[:, a] += (chance[:, k] > 0.5) + 1e-3 * chance[:, k]
            won[:, b] += (chance[:, k] <= 0.5) + 1e-3 * (1 - chance[:, k])
        best, sure = won.argmax(axis=1), np.ones(len(x))
        for k, (a, b) in enumerate(self.pairs):
            sure = np.where(best == a, np.minimum(sure, chance[:, k]), np.where(best == b, np.minimum(sure, 1 - chance[:, k]), sure))
        return best, sure


class Languages:
    """The family machines and those of each family."""

    def __init__(self, texts: np.ndarray, labels: list[str], families: Mapping[str, tuple] = FAMILIES):
        labels = np.array(labels, dtype=object)
        family_of = {code: name for name, codes in families.items() for code in codes}
        family = np.array([family_of.get(c, f"only {c}") for c in labels], dtype=object)
        self.families = Duel(texts, family)
        self.within = [Duel(texts[family == f], labels[family == f]) for f in self.families.classes]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """A language and a score for each text; texts without a letter are undetermined."""
        out = [(UNDETERMINED, 0.0)] * len(texts)
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.within else []
        for at in range(0, len(known), 512):
            rows = np.array(known[at : at + 512])
            x = features([texts[i] for i in rows])
            family, sure = self.families.choose(x)
            for f, duel in enumerate(self.within):
                own = np.flatnonzero(family == f)
                language, surer = duel.choose(x[own])
                for i, k, score in zip(rows[own].tolist(), language.tolist(), np.minimum(sure[own], surer).tolist()):
                    out[i] = duel.classes[k], score
        return out


def learn(df: DataFrame, key: str, text: str, language: str, *, rows: int = ROWS_PER_LANGUAGE) -> Languages:
    """Machines for all languages of ``df``, from at most ``rows`` rows of each by a hash of the key.

    Rows without key, text or language teach nothing.  Without any others, every text is
    undetermined.
    """
    df = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("key"), "key"))
    chosen = (df.where("key is not null and language is not null and text is not null").select("key", "language")
              .withColumn("rank", rank).where(F.col("rank") <= rows).select("key", "language").distinct())

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"language": b["language"], "x": [r.astype(np.float16).tobytes() for r in features(b["text"].tolist())]})

    found = (df.where("text is not null").join(F.broadcast(chosen), ["key", "language"]).select("language", "text")
             .mapInPandas(described, "language string, x binary").toPandas().sort_values(["language", "x"]))
    x = np.frombuffer(b"".join(found["x"]), np.float16).astype(np.float32).reshape(len(found), 1 << FEATURE_BITS)
    return Languages(x, found["language"].tolist())


def predict(text: Column, languages: Languages) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text."""

    @text_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(languages.predict(texts.tolist()), columns=["lang_pred", "score"])

    return language(text)


def predict_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    languages = learn(documents.where(~held_out), "doc_id", "text", "lang")
    return (documents.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), languages).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))
