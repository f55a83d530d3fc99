"""Encode texts with a SentencePiece model and know where in the text each piece lies.

A text is first normalised: at each place the longest prefix that the model's compiled
character map knows is replaced, and the source of every character is noted.  Byte-pair
merges then turn the normalised text into pieces, and the notes project every piece back
to its bytes in the original text.  No model's pieces join a word to the blank after it, so
the merges are worked out once per distinct word and worker.

Supported are byte-pair models with byte fallback.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from tidemark.llm.batches import text_udf
from tidemark.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words whose pieces a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Words of more characters are merged one by one.
LONG_WORD = 200
#: Texts that a worker encodes at once.
BATCH_TEXTS = 500
BLANK = "▁"
NO_RANK = 2**31 - 1


class CharacterMap:
    """The compiled map of a model's normaliser: a double-array trie, then its replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.trie = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        jump = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        found, node = None, jump(self.trie[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.trie[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= jump(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.trie[node] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])])


class Pieces:
    """A model's vocabulary and rules, ready to encode and decode single texts."""

    def __init__(self, model: bytes):
        spec = proto.ModelProto.FromString(model)
        kinds = {p.type for p in spec.pieces}
        piece = proto.ModelProto.SentencePiece
        if (spec.trainer_spec.model_type != proto.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback
                or spec.trainer_spec.treat_whitespace_as_suffix or kinds & {piece.USER_DEFINED, piece.UNUSED}
                or not spec.normalizer_spec.escape_whitespaces):
            raise ValueError("only byte-pair models with byte fallback and no symbols of their own are supported")
        self.rules = spec.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == piece.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == piece.BYTE}
        whole = {i: n.replace(BLANK, " ").encode() for n, i in self.ids.items()}
        single = {i: bytes([b]) for b, i in self.bytes.items()}
        self.surface = [whole.get(i, single.get(i, b"")) for i in range(len(spec.pieces))]
        # Merges never cross these cuts: before a run of blanks, and around a line end.
        joined = any(re.search(f"[^{BLANK}]{BLANK}|.\n|\n.", p) for p in self.ids)
        self.word = re.compile("(?s).+" if joined else f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")
        self.words: dict[str, bytes] = {}
        self._learn_merges({p.piece: p.score for p in spec.pieces if p.type == piece.NORMAL})

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and where in ``text``'s bytes each of its characters, and its end, come from."""
        raw = text.encode("utf-8", "replace")
        if not self.map.trie and not self.rules.remove_extra_whitespaces:
            starts = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
            out, starts = text.replace(" ", BLANK), np.append(starts, len(raw))
        else:
            chars, places, at = [], [], 0
            while at < len(raw):
                found = self.map.longest(raw, at) if self.map.trie else None
                if not found:
                    size = 1 + (raw[at] >= 0xC0) + (raw[at] >= 0xE0) + (raw[at] >= 0xF0)
                    found = size, raw[at : at + size]
                for c in found[1].decode().replace(" ", BLANK):
                    if c != BLANK or not self.rules.remove_extra_whitespaces or chars and chars[-1] != BLANK:
                        chars.append(c)
                        places.append(at)
                at += found[0]
            places.append(at)
            if self.rules.remove_extra_whitespaces and chars and chars[-1] == BLANK:
                chars.pop(), places.pop()
            out, starts = "".join(chars), np.array(places, dtype=np.int64)
        if out and self.rules.add_dummy_prefix:
            return BLANK + out, np.insert(starts, 0, starts[0])
        return out, starts

    def _learn_merges(self, scores: dict[str, float]) -> None:
        """A sorted table of all pairs of symbols that make a piece, with the piece and its rank."""
        self.symbols = dict(self.ids)
        for char in sorted(set("".join(self.ids))):
            self.symbols.setdefault(char, len(self.surface) + len(self.symbols))
        ranks = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted((self.symbols[p[:i]] << 32 | self.symbols[p[i:]], ranks[scores[p]], self.ids[p])
                       for p in self.ids for i in range(1, len(p)) if p[:i] in self.symbols and p[i:] in self.symbols)
        none = (2**63 - 1, NO_RANK, 0)
        self.pairs, self.ranks, self.made = np.array([*pairs, none], dtype=np.int64).T.copy()

    def _found(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of symbols, their places in the table of merges; the last place means none."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, at, len(self.pairs) - 1)

    def _merge_long(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged symbols of one word and the characters they cover, by a queue of pairs.

        :meth:`merge` passes over a word once for each step; this takes a step in a moment.
        """
        found = self._found(symbols[:-1], symbols[1:])
        symbol, size = symbols.tolist(), [1] * len(symbols)
        before, after = list(range(-1, len(symbol) - 1)), list(range(1, len(symbol) + 1))
        known = np.flatnonzero(self.ranks[found] != NO_RANK)
        queue = [(r, i, symbol[i], symbol[i + 1], m) for r, i, m in zip(
            self.ranks[found[known]].tolist(), known.tolist(), self.made[found[known]].tolist())]
        heapify(queue)
        while queue:
            _, i, left, right, made = heappop(queue)
            j = after[i]
            if symbol[i] != left or j == len(symbol) or symbol[j] != right:
                continue  # one of the two has been merged since
            symbol[i], symbol[j], after[i] = made, -1, after[j]
            size[i] += size[j]
            if after[i] < len(symbol):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(symbol):
                    key = symbol[a] << 32 | symbol[b]
                    at = int(np.searchsorted(self.pairs, key))
                    if self.pairs[at] == key:
                        heappush(queue, (int(self.ranks[at]), a, symbol[a], symbol[b], int(self.made[at])))
        left = np.array(symbol, dtype=np.int64)
        return left[left >= 0], np.array(size, dtype=np.int64)[left >= 0]

    def merge(self, words: list[str]) -> list[bytes]:
        """The pieces of each word, packed as id times 2**32 plus the characters that it covers.

        In each word the neighbours with the best rank, leftmost among equals, become one
        symbol, until no pair is known.  All words take such a step at once.
        """
        chars, kind = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), return_inverse=True)
        strange = 1 << 30  # characters that no piece has, told apart by their code
        symbol = np.array([self.symbols.get(chr(c), strange + c) for c in chars.tolist()], dtype=np.int64)[kind]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        size = np.ones_like(symbol)
        done = []
        long = np.array([len(w) > LONG_WORD for w in words], dtype=bool)
        for i in np.flatnonzero(long):
            merged, covered = self._merge_long(symbol[slice(*np.searchsorted(word, (i, i + 1)))])
            done.append((np.full(len(merged), i), merged, covered))
        short = ~long[word]
        word, symbol, size = word[short], symbol[short], size[short]
        last = np.append(word[1:] != word[:-1], True)[: len(word)]
        pair = np.where(last, len(self.pairs) - 1, self._found(symbol, np.roll(symbol, -1)))
        while len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(self.ranks[pair] << 32 | np.arange(len(word)), first)
            goes_on = best >> 32 != NO_RANK
            keep = np.repeat(goes_on, np.diff(np.append(first, len(word))))
            done.append((word[~keep], symbol[~keep], size[~keep]))
            at = best[goes_on] & 0xFFFFFFFF
            symbol[at] = self.made[pair[at]]
            size[at] += size[at + 1]
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            word, symbol, size = word[keep], symbol[keep], size[keep]
            pair = pair[keep]
            for i in (at, at[at > 0] - 1):
                j = np.minimum(i + 1, len(word) - 1)
                pair[i] = np.where((i < j) & (word[i] == word[j]), self._found(symbol[i], symbol[j]), len(self.pairs) - 1)
        word, symbol, size = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbol, size = word[order], symbol[order], size[order]
        packed = symbol << 32 | size
        if len(lacking := np.flatnonzero(symbol >= len(self.surface))):
            # Characters without a piece become bytes, of which the last covers the character.
            names = {i: c for c, i in self.symbols.items()}
            text = [names[s] if s in names else chr(s - strange) for s in symbol[lacking].tolist()]
            coded = [[self.bytes[b] << 32 for b in c.encode("utf-8", "replace")] for c in text]
            count = np.ones_like(word)
            count[lacking] = [len(c) for c in coded]
            word, packed = np.repeat(word, count), np.repeat(packed, count)
            place = (np.cumsum(count) - count)[lacking]
            for start, ids in zip(place.tolist(), coded):
                packed[start : start + len(ids)] = ids
                packed[start + len(ids) - 1] |= 1
        ends = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        return [packed[a:b].tobytes() for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and the byte of the text at which each one ends."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        normal = [self.normalise(t or "") for t in texts]
        parted = [self.word.findall(out) for out, _ in normal]
        if new := list({w for words in parted for w in words} - self.words.keys()):
            self.words.update(zip(new, self.merge(new)))
        for words, (_, starts) in zip(parted, normal):
            packed = np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i8")
            covered = np.cumsum(packed & 0xFFFFFFFF)
            yield (packed >> 32).astype(np.int32), starts[covered].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the pieces that :meth:`encode` gave."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.rules.add_dummy_prefix and text[:1] == " " else text


@lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    """One set of pieces for each model and worker, kept with the words it has met."""
    return Pieces(model)


def encode(text: Column, model: bytes) -> Column:
    """A struct of each text's ``ids``, the ``ends`` of its pieces in the text's bytes, and ``decoded``.

    A piece starts where the one before it ends.  Null and empty texts have no pieces.
    """

    @text_udf("ids array<int>, ends array<int>, decoded string")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = load(model)
        for texts in (b[i : i + BATCH_TEXTS] for b in batches for i in range(0, len(b), BATCH_TEXTS)):
            rows = list(known.encode(texts.tolist()))
            yield pd.DataFrame({"ids": [r[0] for r in rows], "ends": [r[1] for r in rows],
                                "decoded": [known.decode(r[0]) for r in rows]})
        known.words.clear()  # the worker may go on with other work

    return pieces(text)


def read_model(tokenizers: str | None = None) -> bytes:
    """The model file in the folder ``tokenizers``, by default the one named by TOKENIZER_DIR.

    It is read here and sent along with the tasks, so executors need no copy.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The size and digests of each document's ids and of the text decoded from them."""
    documents = read_table(spark, folder, "documents")
    coded = documents.select("doc_id", encode(F.col("text"), read_model()).alias("p"))
    return coded.select("doc_id", F.size("p.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("p.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("p.decoded", 256).alias("decoded_sha256"))
