import random

import numpy as np
import pytest

from tidemark.llm import repeats
from tidemark.llm.repeats import remove_repeats


def expected(rows, length):
    """Kept bytes and removed runs, from a set of all strings met so far."""
    seen, out = set(), []
    for key, text in sorted({(k, t) for k, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(raw[i : i + length])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]]))).tolist()
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out += [(str(key), kept, len(raw), tuple(zip(edges[::2], edges[1::2])))] * rows.count((key, text))
    return sorted(out)


def found(spark, rows, length):
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "id long, t string, spans string")
    out = remove_repeats(df, "id", "t", length=length).collect()
    return sorted((str(r["id"]), bytes(r["kept"]), r["n_bytes"], tuple(tuple(s) for s in r["spans"])) for r in out)


def made(seed, count=60):
    """Texts cut from a few common ones, with changes."""
    rng = random.Random(seed)
    letters = "ab" if seed % 2 else "abcdefghé "
    common = ["".join(rng.choices(letters, k=rng.randint(20, 200))) for _ in range(6)]
    texts = []
    for _ in range(count):
        text = ""
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(common)
            at = rng.randrange(len(part))
            text += part[at : at + rng.randint(1, 120)] + "".join(rng.choices(letters, k=rng.choice([0, 0, 1, 15])))
        texts.append(text)
    return texts


@pytest.mark.parametrize("length, seed", [(20, 2), (21, 4), (40, 1), (100, 6)])
def test_removes_what_a_set_of_all_strings_finds(spark, monkeypatch, length, seed):
    monkeypatch.setattr(repeats, "GATHERED_ANCHORS", 200)
    monkeypatch.setattr(repeats, "NAMED_BYTES", 3000)
    texts = made(seed)
    keys = random.Random(seed).sample(range(-1000, 10**12), len(texts))
    rows = list(zip(keys, texts)) + [(None, texts[0]), (-5000, None), (-5001, "")]
    rows += [rows[3], rows[3]]  # the same row three times
    assert found(spark, rows, length) == expected(rows, length)


def test_one_letter_and_passages_shared_by_all(spark):
    rng = random.Random(1)
    shared = "".join(rng.choices("abcdefgh", k=150))
    rows = [(1, "a" * 5000), (2, "a" * 99), (3, "a" * 100)]
    rows += [(i, "".join(rng.choices("ijklmnop", k=130)) + shared + "".join(rng.choices("ijklmnop", k=130))) for i in range(10, 60)]
    assert found(spark, rows, 100) == expected(rows, 100)


def test_empty_table(spark):
    assert found(spark, [], 100) == []
