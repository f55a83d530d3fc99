"""Remove long passages that occur earlier in the corpus, byte by byte.

Strings get identifiers by refinement: the bucket of a string is named by the buckets of its
two halves, so names for one length are reused to name twice the length.  Sorting every
position of the corpus that way would move many times its size, so only anchors are sorted:
in each window of 100 bytes, the position whose 50-byte string has the smallest name.  Equal
windows have equal anchors.

1. Each anchor's bucket is refined by the names to its left and right.  If an anchor's whole
   surroundings occur earlier, all bytes of it are repeats.  If only parts can be shared,
   because the bucket splits, the windows about the anchor are left open.
2. Open windows are sorted by their own names, and all but the first of each are repeats.

Each task passes on one position for a name and settles the others itself, so a passage that
a third of all documents share stays small.  What is passed on is packed by bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import tidy
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_table

#: Bytes of a string that counts as a repeat.
LENGTH = 100
#: Bytes of text that are named together; the names take some sixty times as much memory.
NAMED_BYTES = 1_000_000
#: Anchors that a task gathers before it passes them on.
GATHERED_ANCHORS = 500_000
#: Bytes of text that one task compares at once, on average.
BUCKET_BYTES = 8_000_000

PLACES = {"name": "<u8", "about": "<u8", "doc": "<i8", "tag": "<i4", "at": "<i4"}
PACKED = "bucket int, settled boolean, name binary, about binary, doc binary, tag binary, at binary"
#: What a settled place is, in the column ``about``: a repeated window, a repeated anchor or an open one.
WINDOW, REPEATED, OPEN = 0, 1, 2


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A name for each pair of names."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def names(stream: np.ndarray, length: int, known: dict[int, np.ndarray]) -> np.ndarray:
    """The names of all strings of ``length`` in the stream, kept in ``known`` for reuse."""
    if length not in known:
        if length == 1:
            known[1] = _join(stream.astype(np.uint64), np.uint64(1))
        else:
            half = length // 2
            part = names(stream, half, known)
            size = len(stream) - length + 1
            known[length] = _join(part[:size], part[half : half + size])
            if length % 2:
                known[length] = _join(known[length], known[1][length - 1 : length - 1 + size])
    return known[length]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


class Stream:
    """Texts in a row with gaps between them, so that no name mixes two of them up."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, self.gap = length, length - length // 2
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.starts = self.gap + np.cumsum(sizes + self.gap) - sizes - self.gap
        gap = bytes(self.gap)
        raw = np.frombuffer(gap + gap.join(texts) + bytes(length), np.uint8)
        edges = np.zeros(len(raw) + 1, dtype=np.int8)
        np.add.at(edges, self.starts, 1)
        np.add.at(edges, self.starts + sizes, -1)
        self.text = np.cumsum(edges[:-1], dtype=np.int8) > 0
        self.values = np.where(self.text, raw.astype(np.uint16) + 1, 0)
        self.names: dict[int, np.ndarray] = {}
        # A window lies in one text if its first and last byte and those between are text.
        outside = np.concatenate([[0], np.cumsum(~self.text)])
        self.whole = outside[length:] == outside[:-length]

    def of(self, length: int) -> np.ndarray:
        return names(self.values, length, self.names)

    def near(self, text: np.ndarray, at: np.ndarray, before: int, after: int) -> np.ndarray:
        """Which bytes lie from ``before`` bytes ahead of a place in a text to ``after`` bytes behind it."""
        place, size = self.starts[text] + at, len(self.values)
        edges = np.bincount(np.maximum(place - before, 0), minlength=size + 1)
        edges -= np.bincount(np.minimum(place + after, size), minlength=size + 1)
        return (np.cumsum(edges)[:size] > 0) & self.text

    def documents(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For places in the stream, the number of the text and the place in it."""
        doc = np.searchsorted(self.starts, at, side="right") - 1
        return doc, at - self.starts[doc]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the anchors, their names, and the names of their surroundings."""
        half = self.length // 2
        width = self.length - half + 1
        name = self.of(half)
        least = _sliding(name, width, np.minimum)[: len(self.whole)]
        chosen = np.concatenate([np.zeros(width - 1, np.uint64), np.where(self.whole, least, 0), np.zeros(width - 1, np.uint64)])
        at = np.flatnonzero(_sliding(chosen, width, np.maximum)[: len(name)] == name)
        at = at[(at >= self.gap) & self.text[at]]
        return at, name[at], _join(self.of(self.length)[at - self.gap], self.of(self.gap)[at + half])


def pack(buckets: int, settled: bool, by: np.ndarray, places: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row for each bucket, holding the places whose ``by`` falls into it."""
    bucket = (by % by.dtype.type(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(ends))
    columns = {c: places[c][order].astype(t) for c, t in PLACES.items()}
    return pd.DataFrame({"bucket": full.astype(np.int32), "settled": settled} | {
        c: [x[ends[b] : ends[b + 1]].tobytes() for b in full] for c, x in columns.items()})


def unpack(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    return {c: np.frombuffer(b"".join(rows[c]), t) for c, t in PLACES.items()}


def _firsts(p: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order by name, surroundings and place, and where in it a new pair of names begins."""
    order = np.lexsort((p["at"], p["tag"], p["doc"], p["about"], p["name"]))
    again = np.ones(max(0, len(order) - 1), bool)
    for values in p.values():
        again &= values[order[1:]] == values[order[:-1]]
    order = order[np.append(True, ~again)] if len(order) else order  # a place that was sent twice
    name, about = p["name"][order], p["about"][order]
    new = np.append(True, (name[1:] != name[:-1]) | (about[1:] != about[:-1])) if len(order) else np.zeros(0, bool)
    return order, new


def settle(p: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated anchors, open ones (the first of each surroundings where a name has several), and all others."""
    order, new = _firsts(p)
    first = order[new]
    name = p["name"][first]
    several = np.zeros(len(first), bool)
    several[1:] |= name[1:] == name[:-1]
    several[:-1] |= name[1:] == name[:-1]
    return order[~new], first[several], first[~several]


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of texts of up to NAMED_BYTES together, or single longer ones."""
    ends, at = np.cumsum(sizes), 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + NAMED_BYTES, side="right")))
        yield slice(at, to)
        at = to


def _take(p: dict[str, np.ndarray], rows: np.ndarray, **new) -> dict[str, np.ndarray]:
    return {c: np.full(len(rows), new[c]) if c in new else x[rows] for c, x in p.items()}


def mark_anchors(texts: DataFrame, buckets: int, length: int) -> DataFrame:
    """Anchors that are repeated or open, packed by document; ``texts`` has ``doc, tag, text``."""

    def told(held: list[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
        p = {c: np.concatenate([h[c] for h in held]) for c in PLACES}
        repeated, open_, alone = settle(p)
        # Two surroundings are enough to tell other tasks that a bucket splits.
        turn = np.arange(len(open_)) - np.searchsorted(p["name"][open_], p["name"][open_])
        sent = _take(p, np.concatenate([alone, open_[turn < 2]]))
        yield pack(buckets, False, sent["name"], sent)
        for kind, some in ((REPEATED, repeated), (OPEN, open_)):
            yield pack(buckets, True, p["doc"][some], _take(p, some, name=0, about=kind))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[dict[str, np.ndarray]] = []
        for batch in batches:
            for some in _slices(batch["text"].map(len).to_numpy()):
                rows = batch.iloc[some]
                stream = Stream(rows["text"].tolist(), length)
                at, name, about = stream.anchors()
                text, place = stream.documents(at)
                held.append({"name": name, "about": about, "doc": rows["doc"].to_numpy()[text],
                             "tag": rows["tag"].to_numpy()[text], "at": place})
                if sum(len(h["at"]) for h in held) >= GATHERED_ANCHORS:
                    yield from told(held)
                    held = []
        if held:
            yield from told(held)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for rows in batches:
            if rows["settled"].any():
                yield rows[rows["settled"]]
            held.append(rows[~rows["settled"]])
        if held:
            p = unpack(pd.concat(held))
            repeated, open_, _ = settle(p)
            for kind, some in ((REPEATED, repeated), (OPEN, open_)):
                yield pack(buckets, True, p["doc"][some], _take(p, some, name=0, about=kind))

    return texts.mapInPandas(tidy(find), PACKED).repartition(buckets, "bucket").mapInPandas(tidy(compare), PACKED)


def _rows_of(rows: pd.DataFrame, p: dict[str, np.ndarray]) -> np.ndarray:
    """The row of ``rows`` that each place belongs to."""
    key = lambda x: _join(np.asarray(x["doc"], "<i8").view(np.uint64), np.asarray(x["tag"], "<i8").view(np.uint64))
    own = key(rows)
    order = np.argsort(own)
    return order[np.searchsorted(own[order], key(p))]


def mark_windows(texts: DataFrame, anchors: DataFrame, buckets: int, length: int) -> DataFrame:
    """Repeated windows about open anchors, packed by document."""
    half = length // 2

    def find(rows: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        p = unpack(marks)
        rows = rows[rows["doc"].isin(p["doc"][p["about"] == OPEN])].drop_duplicates(["doc", "tag"])
        p = _take(p, np.flatnonzero(np.isin(p["doc"], rows["doc"])))
        row = _rows_of(rows, p)
        found = [{c: np.zeros(0, t) for c, t in PLACES.items()}]
        for some in _slices(rows["text"].map(len).to_numpy()):
            stream = Stream(rows["text"].iloc[some].tolist(), length)
            own = (row >= some.start) & (row < some.stop)
            starts = lambda kind: stream.near(row[k := own & (p["about"] == kind)] - some.start, p["at"][k], length - half, 1)
            at = np.flatnonzero((starts(OPEN) & ~starts(REPEATED))[: len(stream.whole)] & stream.whole)
            text, place = stream.documents(at)
            found.append({"name": stream.of(length)[at], "about": np.zeros(len(at), np.uint64), "at": place,
                          **{c: rows[c].to_numpy()[some][text] for c in ("doc", "tag")}})
        w = {c: np.concatenate([f[c] for f in found]) for c in PLACES}
        order, new = _firsts(w)
        first, again = _take(w, order[new]), _take(w, order[~new], name=0)
        return pd.concat([pack(buckets, False, first["name"], first), pack(buckets, True, again["doc"], again)])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for rows in batches:
            if rows["settled"].any():
                yield rows[rows["settled"]]
            held.append(rows[~rows["settled"]])
        if held:
            w = unpack(pd.concat(held))
            order, new = _firsts(w)
            yield pack(buckets, True, w["doc"][order[~new]], _take(w, order[~new], name=0))

    found = texts.groupBy("bucket").cogroup(anchors.groupBy("bucket")).applyInPandas(find, PACKED)
    return found.repartition(buckets, "bucket").mapInPandas(tidy(compare), PACKED)


def remove_repeats(df: DataFrame, key: str, text: str, *, length: int = LENGTH) -> DataFrame:
    """What is left of each text without bytes of strings that also start earlier.

    Texts are taken as UTF-8 in the order of the long ``key``, null first.  A byte goes if a
    string of ``length`` bytes that covers it also starts at a smaller key, or earlier in the
    same text; strings are compared in the input, and never reach across texts.  Returns
    ``key``, ``kept`` (binary), ``n_bytes``, ``spans`` (the removed runs as ``start, end``) and
    ``text_hash``, the hash of the whole text.  A null text is empty.  Rows alike in key and
    text count as one text and come out alike.
    """
    size = df.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("binary")))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1
    doc = F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-(2**63)))
    raw = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    texts = df.select(F.pmod(doc, F.lit(buckets)).cast("int").alias("bucket"), F.col(f"`{key}`").isNull().alias("none"),
                      doc.alias("doc"), F.hash(raw).alias("tag"), raw.alias("text"))
    anchors = persist(mark_anchors(texts.select("doc", "tag", "text"), buckets, length), f"{run_dir(df.sparkSession, 'repeats')}/anchors")
    windows = mark_windows(texts, anchors, buckets, length)
    marks = anchors.unionByName(windows)

    def cut(rows: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        once, p = rows.drop_duplicates(["doc", "tag"]), unpack(marks)
        row, kept, edges = _rows_of(once, p), [], []
        for some in _slices(once["text"].map(len).to_numpy()):
            texts = once["text"].iloc[some].tolist()
            stream, own = Stream(texts, length), (row >= some.start) & (row < some.stop)
            gone = np.zeros(len(stream.values), bool)
            for kind, before in ((WINDOW, 0), (REPEATED, length - length // 2)):
                k = own & (p["about"] == kind)
                gone |= stream.near(row[k] - some.start, p["at"][k], before, length)
            for start, raw in zip(stream.starts.tolist(), texts):
                out = gone[start : start + len(raw)]
                edges.append(np.flatnonzero(np.diff(np.concatenate([[0], out.view(np.int8), [0]]))).astype(np.int32))
                kept.append(np.frombuffer(raw, np.uint8)[~out].tobytes())
        out = once[["doc", "tag"]].assign(kept=kept, n_bytes=once["text"].map(len), edges=edges)
        return rows[["doc", "tag", "none"]].merge(out, on=["doc", "tag"])[["doc", "tag", "none", "kept", "n_bytes", "edges"]]

    out = texts.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInPandas(
        cut, "doc long, tag int, none boolean, kept binary, n_bytes long, edges array<int>")
    runs = F.transform(F.sequence(F.lit(0), F.size("edges") - 2, F.lit(2)), lambda i: F.struct(
        F.get("edges", i).alias("start"), F.get("edges", i + 1).alias("end")))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return out.select(F.when(~F.col("none"), F.col("doc")).alias(key), "kept", "n_bytes",
                      F.when(F.size("edges") > 0, runs).otherwise(empty).alias("spans"), F.col("tag").alias("text_hash"))


def removed_bytes(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])


def trim_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated from earlier ones, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, folder, "documents"), "doc_id", "text")
    return cut.select("doc_id", "n_bytes", removed_bytes(F.col("spans")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
