import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from tidemark.llm import divergence
from tidemark.llm.divergence import compare_sources, fold_stripes, shares

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain(rows, top):
    """The comparison in whole numbers of any size, one term at a time."""
    documents, counts, sources = Counter(), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        documents.update((lang, t) for t in set(found))
        counts[lang, source].update(found)
        sources[lang].add(source)
    out = set()
    for lang in sources:
        kept = [t for (x, t), n in documents.items() if x == lang and n >= 3]
        every = sum((counts[lang, s] for s in sources[lang]), Counter())

        def p(count, term):
            return 1 + 10**9 * (count[term] + 1) // (sum(count[t] for t in kept) + len(kept))

        f = lambda a, b: (a - b) ** 2 // b
        for s in sources[lang]:
            own = counts[lang, s]
            pairs = [(-sum(f(p(own, t), p(counts[lang, o], t)) for t in kept), o.encode()) for o in sources[lang] - {s}]
            terms = [(-f(p(own, t), p(every, t)), t.encode()) for t in kept if own[t] and p(own, t) > p(every, t)]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(sorted(items))}
    return out


def odd_rows():
    rng = random.Random(3)
    vocabulary = ["a", "B", "b", "Éa", "éa", "ß", "naïve", "x1y", "don't", " ", "😀", "ab_c", "The", "the", "ZZ"]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "é", None]), " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))))
            for _ in range(150)]
    rows += [("en", "no terms", "1 2 3"), ("en", "null", None), ("xx", "rare", "seen once"), ("xx", "other", "")]
    return rows + [("en", "s1", "hot " * 20_000)] * 4 + rows[:5]


def test_matches_a_plain_count(spark, monkeypatch):
    rows = odd_rows()
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    for cells, terms in ((300_000, 50_000), (7, 3)):  # also with many spills and slices
        monkeypatch.setattr(divergence, "SLICE_TERMS", terms)
        out = compare_sources(df, "lang", "source", "text", top_terms=4).collect()
        assert len(out) == len(set(out)) and set(map(tuple, out)) == plain(rows, 4)


def test_spilled_stripes_add_up(monkeypatch):
    monkeypatch.setattr(divergence, "HELD_CELLS", 5)
    batch = pd.DataFrame([("en", s, t.encode()) for s in "ab" for t in ("x y z", "x y", "", "q w e r t")], columns=["lang", "source", "text"])
    parts = list(fold_stripes(iter([batch, batch])))
    total = pd.concat(parts).groupby(["term", "source"])[["documents", "n"]].sum()
    assert len(parts) > 2 and tuple(total.loc[(b"x", "a")]) == (4, 4) and tuple(total.loc[(b"", "b")]) == (8, 0)


def test_shares_are_exact_for_large_counts():
    total, terms = 8 * 10**15, 12_345
    counts = np.array([0, 1, 999_999_999, total // 3, total], dtype=np.int64)
    assert shares(counts, np.int64(total), terms).tolist() == [1 + 10**9 * (int(c) + 1) // (total + terms) for c in counts]


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "lang string, source string, text string"), "lang", "source", "text").count() == 0
