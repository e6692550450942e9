"""Byte-level BPE encoding and decoding with a given rank table, in numpy batches.

A split pattern cuts each text into pieces that are encoded separately. The
distinct pieces of a batch are grouped by length into padded matrices of token
ids; in every round each row merges its leftmost pair of the lowest rank,
found through a hashed table of pairs, and the rows that have no pair left
leave the matrix. Pieces beyond ``LONGEST_ROW`` bytes are merged with a heap,
which gives the same tokens in n log n steps.

Defined results: a null or empty text encodes to no tokens, and no tokens
decode to empty bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from playmetrics.llm.ragged import Ragged, WordStore
from playmetrics.llm.words import row_chunks, utf8

LONGEST_ROW = 128
# Bytes of text encoded at once; bounds the matrices of new pieces.
TEXT_AT_ONCE = 1 << 19
# Pieces: contractions, letters, digits, other marks (each with one space before), white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"""
                 r"""\s+(?!\S)|\s+""")
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file (base64 token and rank per line), by id."""
    with open(path, "rb") as file:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return tuple(found[i] for i in range(len(found)))


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id (rank) of their merge."""

    def __init__(self, tokens: tuple[bytes, ...]):
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = [(ids[token[:cut]] << 32 | ids[token[cut:]], i) for i, token in enumerate(tokens)
                 for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids]
        keys, merged = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.merged = np.full(1 << self.bits, _NONE, dtype=np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            taken, which = np.unique(slot[free], return_index=True)
            chosen = np.flatnonzero(free)[which]
            self.keys[taken], self.merged[taken] = keys[chosen], merged[chosen]
            rest = np.ones(len(keys), dtype=bool)
            rest[chosen] = False
            keys, merged = keys[rest], merged[rest]
            slot = (slot[rest] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (
            keys.astype(np.uint64) >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, or ``_NONE``."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).reshape(-1)
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.merged[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            at, key = slot[open_], keys[open_]
            hit = self.keys[at] == key
            out[open_[hit]] = self.merged[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        return out.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for one rank table (``tokens`` by id)."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pairs = tokens, PairTable(tokens)
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.split = regex.compile(pattern)
        single = {token[0]: i for i, token in enumerate(tokens) if len(token) == 1}
        self.single = np.array([single[b] for b in range(256)], dtype=np.int32)
        self.bytes = Ragged(np.frombuffer(b"".join(tokens), dtype=np.uint8),
                            np.array([len(t) for t in tokens], dtype=np.int64))
        self.words = WordStore(self._encode_words)

    def encode(self, texts: list[str]) -> Ragged:
        """Token ids of each text.

        The pattern always cuts before a space that a visible character
        follows, so the words behind such spaces are looked up whole. Texts
        with other spaces (doubled, or before a line end) are cut throughout.
        """
        rows = [[text] if _LOOSE_SPACE.search(text) else text.split(" ") for text in texts]
        cut = [self.split.findall(row[0]) for row in rows]
        heads = self._encode_cut(list(chain.from_iterable(cut)), np.array(list(map(len, cut))))
        at, counts = self.words.places([row[1:] for row in rows])
        at = np.insert(at, np.cumsum(counts) - counts, len(self.words.rows.lengths)
                       + np.arange(len(texts)))
        return self.words.rows.with_rows(heads).take(at).merged(counts + 1)

    def _encode_words(self, words: list[str]) -> Ragged:
        """Token ids of each word with the space before it; one call cuts all of them."""
        pieces = self.split.findall("".join([" " + word for word in words]))
        first = np.fromiter((piece[0] == " " for piece in pieces), dtype=bool, count=len(pieces))
        return self._encode_cut(pieces, np.diff(np.flatnonzero(first), append=len(pieces)))

    def _encode_cut(self, pieces: list[str], counts: np.ndarray) -> Ragged:
        """Token ids of rows of ``counts`` pieces each; every distinct piece is merged once."""
        places: dict[str, int] = {}
        at = np.array([places.setdefault(p, len(places)) for p in pieces], dtype=np.int64)
        return self._encode_pieces([p.encode() for p in places]).take(at).merged(counts)

    def _encode_pieces(self, pieces: list[bytes]) -> Ragged:
        """Token ids of distinct pieces, one padded matrix per length bucket."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        # A piece that is a token itself needs no merges.
        whole = np.array([self.ids.get(p, -1) for p in pieces], dtype=np.int32)
        order, found = [np.flatnonzero(whole >= 0)], [Ragged(whole[whole >= 0], np.ones(
            (whole >= 0).sum(), dtype=np.int64))]
        low, high = 0, 4
        while low < LONGEST_ROW:
            rows = np.flatnonzero((sizes > low) & (sizes <= high) & (whole < 0))
            if len(rows):
                order.append(rows)
                found.append(self._merge_rows([pieces[i] for i in rows], high))
            low, high = high, high * 2
        for i in np.flatnonzero((sizes > LONGEST_ROW) & (whole < 0)):
            ids = np.array(self._merge_long(pieces[i]), dtype=np.int32)
            order.append(np.array([i]))
            found.append(Ragged(ids, np.array([len(ids)])))
        all_rows = Ragged(np.concatenate([r.flat for r in found]),
                          np.concatenate([r.lengths for r in found]))
        return all_rows.take(np.argsort(np.concatenate(order), kind="stable"))

    def _merge_rows(self, pieces: list[bytes], width: int) -> Ragged:
        """Merge the pieces of one bucket, all rows of the matrix at once."""
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8)
        ids = self.single[data].reshape(len(pieces), width)
        sizes = np.array([len(p) for p in pieces])
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        ranks[np.arange(1, width) >= sizes[:, None]] = _NONE
        columns, rows = np.arange(width), np.arange(len(pieces))
        out, lengths = ids.copy(), sizes.copy()
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == _NONE
            if done.any():
                out[rows[done]], lengths[rows[done]] = ids[done], sizes[done]
                rows, ids, ranks, sizes, at, best = (
                    x[~done] for x in (rows, ids, ranks, sizes, at, best))
            # Close the gap behind each merged pair, then rank the pairs beside it anew.
            here, past = np.arange(len(rows)), columns > at[:, None]
            ids = np.take_along_axis(ids, np.minimum(columns + past, width - 1), 1)
            ranks = np.take_along_axis(ranks, np.minimum(columns + past, width - 2)[:, :-1], 1)
            ranks[:, -1] = _NONE
            ids[here, at] = best
            sizes = sizes - 1
            for beside in (at - 1, at):
                held = (beside >= 0) & (beside < sizes - 1)
                row, col = here[held], beside[held]
                ranks[row, col] = self.pairs(ids[row, col], ids[row, col + 1])
            last = at == sizes - 1
            ranks[here[last], at[last]] = _NONE
        return Ragged(out[columns < lengths[:, None]], lengths)

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one long piece: a heap of pairs over a linked list of tokens."""
        ids = self.single[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.pairs(ids[:-1], ids[1:]).tolist()
        ids, size = ids.tolist(), len(piece)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != _NONE]
        heapq.heapify(heap)
        ranks.append(_NONE)
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:
                continue
            gone = after[i]
            ids[i], after[i], ranks[gone] = rank, after[gone], -1
            if after[i] < size:
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0:
                    ranks[j] = _NONE if after[j] == size else self.ids.get(
                        self.tokens[ids[j]] + self.tokens[ids[after[j]]], _NONE)
                    if ranks[j] != _NONE:
                        heapq.heappush(heap, (ranks[j], j))
        out, i = [], 0
        while i < size:
            out.append(ids[i])
            i = after[i]
        return tuple(out)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of token ids."""
        return self.bytes.take(ids).flat


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...], pattern: str) -> ByteBpe:
    return ByteBpe(tokens, pattern)


def encode(docs: DataFrame, tokens: tuple[bytes, ...], text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the text column of ``docs`` by ``ids``, the token ids of each whole text."""
    at_text = docs.columns.index(text_col)
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "ids")]
    places = [docs.columns.index(f.name) for f in kept]
    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast((tokens, pattern))

    def run(batches):
        codec = _codec(*shared.value)
        for batch in batches:
            text = batch.column(at_text).fill_null("")
            for first, last in row_chunks(utf8(text)[1], TEXT_AT_ONCE):
                found = codec.encode(text.slice(first, last - first).to_pylist())
                ends = np.concatenate([[0], np.cumsum(found.lengths)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.flat))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, last - first) for i in places), ids],
                    names=schema.names)
    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokens: tuple[bytes, ...]) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for; null ids decode to nothing."""
    encoded = encoded.drop("decoded")
    at_ids = encoded.columns.index("ids")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    shared = encoded.sparkSession.sparkContext.broadcast((tokens, SPLIT_PATTERN))

    def run(batches):
        codec = _codec(*shared.value)
        for batch in batches:
            decoded = [b"" if ids.values is None else codec.decode(
                ids.values.to_numpy(zero_copy_only=False)).tobytes() for ids in batch.column(at_ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=schema.names)
    return encoded.mapInArrow(run, schema)
