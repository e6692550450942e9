"""Scoring texts with an n-gram language model kept as an Elias-Fano trie.

The model is an interpolated n-gram model with absolute discounting over words;
its lowest order is a smoothed word distribution that covers every word of the
training texts. Every n-gram that occurs in them counts, at any corpus size.

A text's score is a sum over its n-grams: each carries what it adds to the log
probability given the shorter ones, and the back-off weight it has as a context
(all but the last token of a text are followed by one). So each n-gram can be
looked up by itself, wherever it is kept:

* Frequent n-grams, at least one in ``MOST_ENTRIES`` of the training tokens,
  form a trie: each level holds the children of all contexts of the level above
  as one monotone sequence, found through monotone pointers, with quantised
  values. It is one file that Spark ships to the executors, whose workers map it
  into memory. At most ``MOST_ENTRIES`` n-grams of each order are frequent.
* All others stay in a table and reach the texts through a join, which has no
  hot keys, as those are in the trie.

Defined results: a null or empty text is one end token; without training texts
every probability is 1.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.storage import broadcast_if_small, stored
from playmetrics.llm.succinct import EliasFano, map_arrays, write_arrays
from playmetrics.llm.words import hash_words, mix, row_chunks, utf8

MOST_ENTRIES = 1 << 21
SMOOTHING = 0.1
DISCOUNT = 0.75
# The trie's values are stored in steps of 1/_STEPS.
_STEPS = 2000
_END = int(mix(np.array([0xE0D], dtype=np.uint64)).view(np.int64)[0])
# Counts or n-grams a task gathers before it merges them, and rows of one emitted batch.
_GATHERED = 4_000_000
_BATCH = 500_000
# Bits by which an n-gram's first key is turned. They differ, or the middle word of three would cancel out.
_TURNS = {2: 21, 3: 11}


def _token_rows(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes with an end token behind each text, in chunks: (first row, hashes, starts)."""
    data, offsets = utf8(column)
    for first, last in row_chunks(offsets):
        at = offsets[first:last + 1]
        words, starts = hash_words(data[at[0]:at[-1]], at - at[0])
        yield (first, np.insert(words.view(np.int64), starts[1:], _END),
               starts + np.arange(len(starts)))


class _Counts:
    """Counts of 64-bit keys, merged whenever many have gathered."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray) -> None:
        found, counts = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(counts)
        self.size += len(found)
        if self.size > _GATHERED and len(self.keys) > 8:
            self.merge()

    def merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys, self.counts = [keys[first]], [np.add.reduceat(counts, first)]
        self.size = len(first)

    def batches(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        self.merge()
        for at in range(0, self.size, _BATCH):
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.keys[0][at:at + _BATCH]), pa.array(self.counts[0][at:at + _BATCH])],
                names=["key", "n"])


def _place(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted array, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1, dtype=np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _contexts(nodes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The node of the tokens before each token; the first token of a text has none."""
    before = np.concatenate([[-1], nodes[:-1]])
    before[starts[:-1]] = -1
    return before


def _pair(a: np.ndarray, b: np.ndarray, order: int = 2) -> np.ndarray:
    """The key of n-grams of ``order`` tokens: one for the two hashes of :func:`_grams`."""
    bits, turn = a.view(np.uint64), _TURNS[order]
    return (bits << np.uint64(turn) | bits >> np.uint64(64 - turn)).view(np.int64) ^ b


def _pair_column(order: int) -> Column:
    """The same as :func:`_pair` of the columns ``a`` and ``b``."""
    turn = _TURNS[order]
    return F.shiftleft("a", turn).bitwiseOR(F.shiftrightunsigned("a", 64 - turn)).bitwiseXOR(F.col("b"))


def _grams(words: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, ...]:
    """Where n-grams of 2 or 3 tokens end, and the keys of their first and last ``order`` - 1 tokens."""
    inside = np.ones(len(words), dtype=bool)
    for step in range(order - 1):
        inside[np.minimum(starts[:-1] + step, starts[1:] - 1)] = False
    ends = np.flatnonzero(inside)
    if order == 2:
        return ends, words[ends - 1], words[ends]
    return ends, _pair(words[ends - 2], words[ends - 1]), _pair(words[ends - 1], words[ends])


class Trie:
    """Levels of frequent n-grams over mapped arrays.

    Level 1 are the words, sorted by hash. A deeper node is its place among
    all children of its level, ordered by context and then by word.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.words, self.exact = arrays["words"], arrays["exact"]
        self.values = [arrays[f"value{level}"] for level in (1, 2, 3)]
        self.pointers, self.children = [], []
        for level in (2, 3):
            def part(name, level=level):
                return EliasFano({k.split(".")[1]: v for k, v in arrays.items()
                                  if k.startswith(f"{name}{level}.")})
            self.pointers.append(part("pointers"))
            self.children.append(part("children"))

    def child(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The node at ``level`` of each (context node, word), or -1."""
        out = np.full(len(context), -1, dtype=np.int64)
        held = np.flatnonzero((context >= 0) & (word >= 0))
        pointers, children = self.pointers[level - 2], self.children[level - 2]
        if not len(held) or not children.size:
            return out
        # Each (context, word) of the batch is searched once.
        pairs, back = np.unique(context[held] << 32 | word[held], return_inverse=True)
        context, word = pairs >> 32, pairs & 0xFFFFFFFF
        first, end = pointers[context], pointers[context + 1]
        # Successors are stored relative to the last one of the context before.
        base = np.where(first > 0, children[np.maximum(first - 1, 0)] + 1, 0)
        found = np.where(first < end, children.find(base + word), -1)
        out[held] = np.where((found >= first) & (found < end), found, -1)[back]
        return out

    def look_up(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The summed values of the frequent n-grams that end at each token, and each order's nodes."""
        word = _place(self.words, words)
        nodes, total = [word], np.zeros(len(words))
        for level in (2, 3):
            nodes.append(self.child(level, _contexts(nodes[-1], starts), word))
        for found, values in zip(nodes, self.values):
            held = found >= 0
            total[held] += values[found[held]]
        return total / _STEPS, nodes


def _counted(texts: DataFrame, keys_of) -> DataFrame:
    """Counts of the keys that ``keys_of(hashes, starts)`` gives for the texts, summed per task first."""
    def run(batches):
        counts = _Counts()
        for batch in batches:
            for _, words, starts in _token_rows(batch.column(0)):
                counts.add(keys_of(words, starts))
        yield from counts.batches()
    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _counted_grams(texts: DataFrame, order: int) -> DataFrame:
    """Counts ``n`` of all n-grams by the keys ``a`` and ``b`` of :func:`_grams`."""
    def merged(gathered):
        a, b = np.concatenate(gathered, axis=1)
        _, at, n = np.unique(_pair(a, b, order), return_index=True, return_counts=True)
        for i in range(0, len(at), _BATCH):
            part = at[i:i + _BATCH]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a[part]), pa.array(b[part]), pa.array(n[i:i + _BATCH])], names=["a", "b", "n"])

    def run(batches):
        gathered, size = [], 0
        for batch in batches:
            for _, words, starts in _token_rows(batch.column(0)):
                gathered.append(np.stack(_grams(words, starts, order)[1:]))
                size += gathered[-1].shape[1]
                if size > _GATHERED:
                    yield from merged(gathered)
                    gathered, size = [], 0
        if size:
            yield from merged(gathered)
    return texts.mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _quantised(log: np.ndarray) -> np.ndarray:
    return np.clip(np.round(log * _STEPS), -(1 << 15), (1 << 15) - 1).astype(np.int16)


def _back_off() -> Column:
    """log10 weight of the shorter context's distribution; 0 for what nothing follows."""
    return F.when(F.col("next") > 0, F.log10(DISCOUNT * F.col("next") / F.col("n"))).otherwise(0.0)


def fit(texts: DataFrame) -> tuple[DataFrame, dict[str, float], dict[str, np.ndarray]]:
    """Count all texts (one column) and value every n-gram.

    Returns the table of the n-grams that are not frequent (key, ``plain``: for
    words, how much likelier than an unseen word, ``value``), the totals
    ``tokens`` and ``log_scale``, and the trie's arrays.
    """
    counts = stored(_counted(texts, lambda words, starts: words), "word_counts")
    row = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens, scale = row["n"], row["n"] + SMOOTHING * (row["v"] + 1)
    pairs = stored(_counted_grams(texts, 2), "pair_counts")
    triples = stored(_counted_grams(texts, 3), "triple_counts")

    def followers(grams):
        return grams.groupBy(F.col("a").alias("key")).agg(F.count("*").alias("next"))

    words = stored(counts.join(followers(pairs), "key", "left").select(
        "key", "n", "next", ((F.col("n") + SMOOTHING) / scale).alias("prob")), "words")
    small = broadcast_if_small(words, 32)
    # An n-gram multiplies the backed-off probability of its last word by ``gain``.
    gain = 1 + (F.col("n") - DISCOUNT) / (DISCOUNT * F.col("before.next") * F.col("lower.prob"))
    pairs = (pairs.join(small.select(F.col("key").alias("a"), F.struct(
                 "next", (DISCOUNT * F.col("next") / F.col("n")).alias("weight")).alias("before")), "a")
             .join(small.select(F.col("key").alias("b"), F.struct("prob").alias("lower")), "b")
             .select("a", "b", "n", _pair_column(2).alias("key"), F.log10(gain).alias("gain"),
                     (gain * F.col("before.weight") * F.col("lower.prob")).alias("prob")))
    pairs = stored(pairs.join(followers(triples), "key", "left").withColumn(
        "value", F.col("gain") + _back_off()).drop("gain"), "pairs")
    triples = stored(
        triples.join(pairs.select(F.col("key").alias("a"), F.struct("next").alias("before")), "a")
        .join(pairs.select(F.col("key").alias("b"), F.struct("prob").alias("lower")), "b")
        .select("a", "b", "n", _pair_column(3).alias("key"), F.log10(gain).alias("value")), "triples")

    frequent = F.col("n") >= tokens / MOST_ENTRIES
    plain = F.log10((F.col("n") + SMOOTHING) / SMOOTHING)
    rest = words.filter(~frequent).select("key", plain.alias("plain"), (plain + _back_off()).alias("value"))
    for grams in (pairs, triples):
        rest = rest.unionByName(grams.filter(~frequent).select(
            "key", F.lit(None).cast("double").alias("plain"), "value"))
    arrays = _trie_arrays(
        words.filter(frequent).select("key", F.log10("prob").alias("exact"), _back_off().alias("back")),
        *(grams.filter(frequent).select("a", "b", F.col("value").cast("float"))
          for grams in (pairs, triples)))
    return rest, {"tokens": tokens, "log_scale": float(np.log10(scale))}, arrays


def _trie_arrays(words: DataFrame, pairs: DataFrame, triples: DataFrame) -> dict[str, np.ndarray]:
    """The trie of the frequent n-grams; all parts of a frequent n-gram are frequent."""
    found = words.toPandas().sort_values("key")
    keys, exact = found["key"].to_numpy(np.int64), found["exact"].to_numpy(np.float64)
    arrays = {"words": keys, "exact": exact,
              "value1": _quantised(exact + found["back"].to_numpy(np.float64))}
    # Sorted keys of the level above, with the node and the last word of each.
    nodes = last = np.arange(len(keys))
    for level, grams in ((2, pairs), (3, triples)):
        found = grams.toPandas()
        a, b = found["a"].to_numpy(np.int64), found["b"].to_numpy(np.int64)
        context, word = nodes[_place(keys, a)], last[_place(keys, b)]
        order, size = np.lexsort((word, context)), len(nodes)
        context, word = context[order], word[order]
        pointers = np.searchsorted(context, np.arange(size + 1))
        arrays[f"value{level}"] = _quantised(found["value"].to_numpy(np.float64)[order])
        for name, values in (("pointers", pointers), ("children", _relative(context, word))):
            arrays |= {f"{name}{level}.{k}": v for k, v in EliasFano.of(values).arrays.items()}
        keys = _pair(a[order], b[order])
        nodes = np.argsort(keys)
        keys, last = keys[nodes], word[nodes]
    return arrays


def _relative(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Successors as one increasing sequence: each context goes on from the last one's end."""
    if not len(context):
        return np.zeros(0, dtype=np.uint64)
    last = np.flatnonzero(np.concatenate([context[1:] != context[:-1], [True]]))
    ends = np.cumsum(word[last] + 1)
    group = np.cumsum(np.concatenate([[0], context[1:] != context[:-1]]))
    return (np.concatenate([[0], ends])[group] + word).astype(np.uint64)


def ship(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Give every executor, also later ones, the arrays as a file; returns the file's name."""
    name = f"trie-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="trie-"), name)
    write_arrays(path, arrays)
    spark.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=2)
def _mapped_trie(name: str) -> Trie:
    return Trie(map_arrays(SparkFiles.get(name)))


def score(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the texts where ``train`` holds, then score every whole text.

    Returns per document: id, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word counts) and ``score`` (under the model).
    """
    rest, totals, arrays = fit(docs.filter(train).select(text_col))
    name = ship(docs.sparkSession, arrays)
    unseen = float(np.log10(SMOOTHING)) - totals["log_scale"]

    def run(batches):
        trie, part, row = _mapped_trie(name), TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for first, words, starts in _token_rows(batch.column(1)):
                rows = len(starts) - 1
                full, nodes = trie.look_up(words, starts)
                rare = nodes[0] < 0
                plain = np.full(len(words), unseen)
                plain[~rare] = trie.exact[nodes[0][~rare]]
                full[rare] += unseen
                places, keys = [np.flatnonzero(rare)], [words[rare]]
                for order in (2, 3):
                    ends, a, b = _grams(words, starts, order)
                    left = nodes[order - 1][ends] < 0
                    places.append(ends[left])
                    keys.append(_pair(a[left], b[left], order))
                places, keys = np.concatenate(places), np.concatenate(keys)
                order = np.argsort(places, kind="stable")
                ends = np.searchsorted(places[order], starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part + row + np.arange(rows)), batch.column(0).slice(first, rows),
                     pa.array(np.diff(starts)), pa.array(np.add.reduceat(~rare, starts[:-1], dtype=np.int64)),
                     pa.array(np.add.reduceat(plain, starts[:-1])),
                     pa.array(np.add.reduceat(full, starts[:-1])),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order]))],
                    names=["row", "id", "n_tokens", "known", "plain", "full", "rare"])
                row += rows

    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(docs.select(id_col, text_col).mapInArrow(
        run, f"row long, id {kind}, n_tokens long, known long, plain double, full double, "
             "rare array<long>"), "scores")
    more = (rows.select("row", F.explode("rare").alias("key")).join(rest, "key").groupBy("row").agg(
        F.count("plain").alias("more_known"), F.sum("plain").alias("more_plain"),
        F.sum("value").alias("more_full")))

    def total(name: str) -> Column:
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    return rows.drop("rare").join(more, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", total("known").alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        total("plain").alias("base_score"), total("full").alias("score"))
