"""Show how the sources of each language differ in their words.

Every task folds whole texts into stripes, one per term: in how many documents the term is,
and how often each source has it.  Full tables of stripes are spilled to the shuffle, which
merges them by term.  From the merged stripes each source gets its distance to every other
source of the language, and the terms that set it apart from the language as a whole.

All shares are whole parts of :data:`PARTS`, so the results are exact and don't depend on how
the texts were spread over tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_table

#: Turns A-Z into lower case and all other ASCII but a-z into blanks.  What is left are the
#: terms: runs of letters, where every character beyond ASCII counts as one.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: A term counts if so many documents of the language have it.
MIN_DOCUMENTS = 3
#: Shares are counted in parts of this size.
PARTS = 1_000_000_000
#: Terms listed for each source.
TOP_TERMS = 200
#: Cells (a term and one of its sources) and bytes of terms that a task holds before it spills.
HELD_CELLS = 500_000
HELD_BYTES = 32 << 20
#: A cell is one number: its documents above these bits, its occurrences below.  A task spills
#: before the documents can overflow.
COUNT_BITS = 40
DOCUMENT = 1 << COUNT_BITS
HELD_DOCUMENTS = 1 << 22
#: Terms of a language that one task compares at once, and numbers in its largest array.
SLICE_TERMS = 50_000
ARRAY_CELLS = 2_000_000


def fold_stripes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells ``lang, term, source, documents, n`` of the stripes of ``lang, source, text``.

    A term may come several times, once for each spill.  The empty term, met no times, marks
    every source of a language, so sources without terms are known too.
    """
    stripes: defaultdict[str, dict[bytes, dict[str, int]]] = defaultdict(dict)
    cells = held = documents = 0

    def spill() -> pd.DataFrame:
        columns: dict[str, list] = {"lang": [], "term": [], "source": [], "packed": []}
        for lang, terms in stripes.items():
            for term, stripe in terms.items():
                columns["lang"] += [lang] * len(stripe)
                columns["term"] += [term] * len(stripe)
                columns["source"] += stripe
                columns["packed"] += stripe.values()
        packed = np.array(columns.pop("packed"), dtype=np.int64)
        return pd.DataFrame(columns, dtype=object).assign(documents=packed >> COUNT_BITS, n=packed & DOCUMENT - 1)

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = stripes[lang]
            found = Counter(text.translate(LETTERS).split())
            found[b""] = 0
            for term, n in found.items():
                stripe = terms.get(term)
                if stripe is None:
                    terms[term] = {source: DOCUMENT + n}
                    held += len(term)
                elif source in stripe:
                    stripe[source] += DOCUMENT + n
                    continue
                else:
                    stripe[source] = DOCUMENT + n
                cells += 1
            documents += 1
            if cells > HELD_CELLS or held > HELD_BYTES or documents >= HELD_DOCUMENTS:
                yield spill()
                stripes.clear()
                cells = held = documents = 0
    yield spill()


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(PARTS * (count + 1) / (total + terms))``, exact up to totals of 10^15.

    The quotient is worked out three digits at a time, so no product leaves 64 bits.
    """
    whole, rest = np.divmod(counts + 1, totals + terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals + terms)
        whole = whole * 1000 + digits
    return whole + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare(stripes: pd.DataFrame, sources: pd.DataFrame, top_terms: int) -> pd.DataFrame:
    """What one slice of a language's terms adds to the distances, and its leading terms."""
    if sources.empty:
        return pd.DataFrame({"lang": [], "source": [], "part": [], "item": [], "value": []}, dtype=object)
    lang, terms = sources["lang"][0], int(sources["terms"][0])
    sources = sources.sort_values("source", ignore_index=True)
    names, totals = sources["source"], sources["total"].to_numpy()
    width = len(names)
    pairs = np.zeros((width, width), dtype=np.int64)
    row, words = pd.factorize(stripes["term"])
    column = pd.Index(names).get_indexer(stripes["source"])
    order = np.argsort(row, kind="stable")
    row, column, n = row[order], column[order], stripes["n"].to_numpy()[order]
    leading = []
    step = max(1, ARRAY_CELLS // width)
    for first in range(0, len(words), step):
        own = slice(*np.searchsorted(row, (first, first + step)))
        counts = np.zeros((min(step, len(words) - first), width), dtype=np.int64)
        counts[row[own] - first, column[own]] = n[own]
        p = shares(counts, totals, terms)
        every = shares(counts.sum(axis=1), totals.sum(), terms)
        for i in range(width):
            pairs[i] += distances(p[:, [i]], p).sum(axis=0)
            here = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > every))
            value = distances(p[here, i], every[here])
            if len(here) > top_terms:  # a term below so many others can't be listed; ties stay
                high = value >= np.partition(value, -top_terms)[-top_terms]
                here, value = here[high], value[high]
            leading.append(pd.DataFrame({"source": names[i], "part": "term", "item": words[first + here], "value": value}))
    a, b = np.nonzero(~np.eye(width, dtype=bool))
    others = pd.DataFrame({"source": names.to_numpy()[a], "part": "pair", "item": [x.encode() for x in names.to_numpy()[b]], "value": pairs[a, b]})
    return pd.concat([others, *leading]).assign(lang=lang)


def compare_sources(df: DataFrame, lang: str | Column, source: str | Column, text: str | Column, *,
                    min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` has the distance to each other source of the language, part ``term`` the
    terms that a source has more often than the language, at most ``top_terms``.  Distances
    are squared differences over the other side's share, in parts of :data:`PARTS`.  Ranks
    start at one with the highest value; ties go by the item's UTF-8 bytes.

    Null languages, sources and texts count as empty.  A source without terms takes part
    with even shares; if no term is frequent enough, all distances are zero.  Repeated rows
    count each, and an empty table gives no rows.  Pairs grow with the square of a language's
    sources, as each of them is a row of the result.
    """
    as_column = lambda c: F.col(f"`{c}`") if isinstance(c, str) else c
    texts = df.select(*(F.coalesce(as_column(c).cast("string"), F.lit("")).alias(name)
                        for c, name in ((lang, "lang"), (source, "source"))),
                      F.coalesce(as_column(text), F.lit("")).cast("binary").alias("text"))
    cells = (texts.mapInPandas(fold_stripes, "lang string, term binary, source string, documents long, n long")
             .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")))
    merged = cells.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
    folder = run_dir(df.sparkSession, "divergence")
    stripes = persist(merged.where((F.col("documents") >= min_documents) | (F.length("term") == 0))
                      .select("lang", "term", F.inline("counts")), f"{folder}/stripes")

    is_term = F.length("term") > 0
    terms = stripes.where(is_term).select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    sources = persist(stripes.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(terms, "lang", "left")
                      .select("lang", "source", "total", F.coalesce("terms", F.lit(0)).alias("terms")), f"{folder}/sources")
    slices = -(-(sources.agg(F.max("terms")).first()[0] or 1) // SLICE_TERMS)

    sliced = stripes.where(is_term).withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))
    copies = sources.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    found = (sliced.groupBy("lang", "slice").cogroup(copies.groupBy("lang", "slice"))
             .applyInPandas(lambda a, b: _compare(a, b, top_terms), "lang string, source string, part string, item binary, value long")
             .groupBy("lang", "source", "part", F.col("item").cast("string").alias("item")).agg(F.sum("value").alias("value")))
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return (ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
            .select("lang", "source", "part", "item", "value", "rank"))


def compare_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the corpus differ, language by language."""
    return compare_sources(read_table(spark, folder, "documents"), "lang", "source", "text")
