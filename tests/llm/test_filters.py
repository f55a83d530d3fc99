import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from tidemark.llm.filters import audit_document_filters, scan

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = ["", " ", "a", " a\tb\x0b\x0cc\r\n", "É é ß 😀 A", "\x00\x1f\x85\xa0 x", "#$%&*| |", "ab ab AB", "x" * 70_000, "w W " * 50_000]


def measures(text):
    words = WORD.findall(text)
    return (len(words), len(set(words)), sum("A" <= c <= "Z" for c in text), len(text), sum(c in "#$%&*|" for c in text))


@pytest.mark.parametrize("text", ODD)
def test_scan_matches_a_plain_count(text):
    assert scan(text.encode()) == measures(text)


def plain(documents, labels):
    """Every order applied to every document, filter by filter."""
    quality, toxic = ({d for d, *marks in labels if marks[i] == 1} for i in (0, 1))
    out = defaultdict(lambda: [0] * 7)
    for doc, source, text in documents:
        words, distinct, capitals, chars, symbols = measures(text or "")
        fails = {"A": words < 50, "B": 100 * distinct < 65 * words, "C": 100 * capitals > 5 * chars, "D": symbols > 0,
                 "E": any((t or "") == (text or "") and d is not None and (doc is None or d < doc) for d, _, t in documents)}
        for order in permutations("ABCDE"):
            removed = False
            for step, f in enumerate(order, 1):
                row = out[source or "", "".join(order), step]
                here = fails[f] and not removed
                row[2] += fails[f] and removed
                removed |= here
                row[0] += not removed
                row[1] += here
                row[3] += fails[f] and sum(fails.values()) == 1
                row[4] += here and doc in quality
                row[5] += here and doc in toxic
                if here:
                    for other in permutations("ABCDE"):
                        out[source or "", "".join(other), other.index(f) + 1][6] += 1
    return {(*k, *v) for k, v in out.items()}


def test_audit_matches_every_order_applied_in_turn(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDE#", k=n)) for n in (10, 49, 50, 60, 80) for _ in range(2)]
    texts += [" ".join(f"w{i}" for i in range(60)), "", None, "A" * 9]
    documents = [(i, rng.choice(["s", "t", None]), rng.choice(texts)) for i in rng.sample(range(99), 40)]
    documents += [documents[0], (None, "s", texts[0]), (None, "s", "alone")]  # a repeated row and rows without an id
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 99, 2)] + [(None, 1, 1)]
    spark.createDataFrame(documents, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = audit_document_filters(spark, str(tmp_path)).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()
    assert len(out) == 3 * 600 and set(map(tuple, out)) == plain(documents, [x for x in labels if x[0] is not None])


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert audit_document_filters(spark, str(tmp_path)).count() == 0
