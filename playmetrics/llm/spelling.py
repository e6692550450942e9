"""Groups of spelling variants, found by probing Bloom filters with every possible edit.

Words are counted over all texts. Two words are near when one inserted,
deleted or replaced letter turns one into the other. Instead of comparing
words with each other, each word generates its own edits and looks them up in
blocked Bloom filters of the vocabulary, one filter per word length. Only the
few edits that a filter may hold leave the task; a join with the vocabulary
removes the false ones.

Each pair is generated once: by the longer word (a deletion), or by the word
with the smaller letter (a replacement). The filters have a fixed largest
size; a larger vocabulary is searched in several passes, each with the
filters of one part of it.

Defined results: null and empty texts have no words; repeated rows count each
time; ties between forms go to the first in code-point order; without words
the result is empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.storage import stored
from playmetrics.llm.words import mix, row_chunks, utf8

# Largest set of filters sent to the executors at once, in 64-bit blocks (16 MB).
FILTER_BLOCKS = 1 << 21
_BITS_PER_WORD = 16
# Words of this many letters and more share one filter.
_LONGEST = 64
# Letters of which the edits are generated at once; bounds the temporary arrays.
_LETTERS_AT_ONCE = 1 << 18

# ASCII letters, and the two bytes of U+00C0 to U+00FF.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), 0xC3]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all maximal runs of letters in UTF-8 bytes; none spans two rows."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    letter = _LETTER[data]
    letter[1:] |= data[:-1] == 0xC3
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = letter[1:] != letter[:-1]
    edge[offsets] = True
    return np.flatnonzero(letter & edge[:-1]), np.flatnonzero(letter & edge[1:]) + 1


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 5,
                least_count: int = 3) -> DataFrame:
    """Words of at least so many letters and occurrences in all texts: (word, n)."""
    def count(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for first, last in row_chunks(offsets):
                at = offsets[first:last + 1]
                part = _LOWER[data[at[0]:at[-1]]]
                starts, ends = letter_runs(part, at - at[0])
                inside = np.zeros(len(part) + 1, dtype=np.int8)
                inside[starts] += 1
                inside[ends] -= 1
                # Ends are followed by another run only where a row begins.
                letters = part[np.cumsum(inside[:-1]) > 0]
                runs = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)])),
                    pa.py_buffer(letters))
                found = runs.filter(pc.greater_equal(pc.utf8_length(runs), least_letters)
                                    ).value_counts()
                yield pa.RecordBatch.from_arrays(
                    [found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])

    return (docs.select(text_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


class _Words:
    """Letters of many words in one flat array, with hashes that edits can update."""

    def __init__(self, words: pa.Array):
        text = pc.binary_join(pa.array([words.to_pylist()]), "")[0].as_py() if len(words) else ""
        self.letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        self.sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        place = np.arange(len(self.letters)) - self.starts[self.word]
        powers = np.full(int(self.sizes.max(initial=0)) + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers)[place]
        terms = letter_values(self.letters) * self.power
        before = np.concatenate([[np.uint64(0)], np.cumsum(terms)])
        self.hashes = before[self.starts + self.sizes] - before[self.starts]
        self.before = before[:-1] - before[self.starts][self.word]
        self.after = self.hashes[self.word] - self.before - terms


def letter_values(letters: np.ndarray) -> np.ndarray:
    """A spread-out 64-bit value for each letter."""
    return mix(letters.astype(np.uint64) + np.uint64(0x51))


class Filters:
    """Blocked Bloom filters, one for each word length; a word sets bits of a single block."""

    def __init__(self, counts: dict[int, int]):
        """``counts``: words by length, where ``_LONGEST`` stands for all longer ones too."""
        sizes = np.zeros(_LONGEST + 1, dtype=np.int64)
        for length, n in counts.items():
            sizes[length] = -(-n * _BITS_PER_WORD // 64)
        self.sizes, self.firsts = sizes, np.cumsum(sizes) - sizes
        self.blocks = np.zeros(int(sizes.sum()), dtype=np.uint64)

    def bits(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hashed word, and the four bits that the word sets there."""
        lengths = np.minimum(lengths, _LONGEST)
        h = mix(hashes)
        size = self.sizes[lengths].astype(np.uint64)
        block = self.firsts[lengths] + (((h >> np.uint64(32)) * size) >> np.uint64(32)).astype(np.int64)
        mask = np.zeros(len(h), dtype=np.uint64)
        for shift in (0, 6, 12, 18):
            mask |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
        return block, mask

    def may_hold(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Places of the words that the filters may hold: all that they do hold, and few others."""
        usable = np.flatnonzero(self.sizes[np.minimum(lengths, _LONGEST)])
        block, mask = self.bits(hashes[usable], lengths[usable])
        return usable[(self.blocks[block] & mask) == mask]


def _filters(words: DataFrame, counts: dict[int, int]) -> Filters:
    """Filters of a part of the vocabulary; only finished blocks reach the driver."""
    filters = Filters(counts)

    def set_bits(batches):
        for batch in batches:
            flat = _Words(batch.column(0))
            block, mask = filters.bits(flat.hashes, flat.sizes)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(mask.view(np.int64))],
                                             names=["block", "mask"])

    blocks = words.select("word").mapInArrow(set_bits, "block long, mask long").groupBy(
        "block").agg(F.bit_or("mask").alias("mask")).toArrow()
    filled = Filters(counts)
    filled.blocks[blocks["block"].to_numpy()] = blocks["mask"].to_numpy().view(np.uint64)
    return filled


def _likely_pairs(words: DataFrame, filters: Filters, alphabet: np.ndarray) -> DataFrame:
    """Edits of ``words`` that the filters may hold: (word, n, near)."""
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def probe(batches):
        for batch in batches:
            sizes = np.concatenate([[0], np.cumsum(pc.utf8_length(batch.column(0)).to_numpy())])
            for first, last in row_chunks(sizes, _LETTERS_AT_ONCE):
                part = batch.slice(first, last - first)
                texts = part.column(0).to_pylist()
                rows, near = [], []
                for at, row, letter in edits(_Words(part.column(0)), shared.value, alphabet):
                    rows += row.tolist()
                    near += [texts[r][:i] + letter + texts[r][i + 1:]
                             for r, i in zip(row.tolist(), at.tolist())]
                taken = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(near, pa.string())],
                                                 names=["word", "n", "near"])

    return words.select("word", "n").mapInArrow(probe, "word string, n long, near string")


def edits(words: _Words, filters: Filters, alphabet: np.ndarray):
    """Edits that the filters may hold: (places within the words, words, new letter or '')."""
    letters, word = words.letters, words.word
    lengths = words.sizes[word]
    place = np.arange(len(letters)) - words.starts[word]
    # Of equal neighbouring letters only the last is deleted: the others give the same word.
    last = np.flatnonzero(np.append((letters[1:] != letters[:-1]) | (word[1:] != word[:-1]), True)
                          [:len(letters)])
    found = last[filters.may_hold(words.before[last] + words.after[last] * _BACK, lengths[last] - 1)]
    yield place[found], word[found], ""
    rest = words.before + words.after
    for letter, value in zip(alphabet, letter_values(alphabet)):
        smaller = np.flatnonzero(letters < letter)
        found = smaller[filters.may_hold(rest[smaller] + value * words.power[smaller],
                                         lengths[smaller])]
        yield place[found], word[found], chr(letter)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each in both directions: (word, near, near_n).

    ``words`` is a stored vocabulary (word, n) with distinct words.
    """
    length = F.least(F.length("word"), F.lit(_LONGEST))
    total = words.count()
    passes = max(1, -(-total * _BITS_PER_WORD // (64 * (FILTER_BLOCKS - _LONGEST))))
    part = F.pmod(F.xxhash64("word"), F.lit(passes))
    counts: dict[int, dict[int, int]] = {}
    for row in words.groupBy(part.alias("part"), length.alias("length")).count().collect():
        counts.setdefault(row["part"], {})[row["length"]] = row["count"]
    # At most one row for each letter that words may have.
    alphabet = np.array(sorted(ord(row[0]) for row in words.select(
        F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
        if row[0]), dtype=np.uint32)
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = None
    for number, of_part in sorted(counts.items()):
        likely = _likely_pairs(words, _filters(words.filter(part == number), of_part), alphabet)
        found = likely.join(known, "near")
        pairs = found if pairs is None else pairs.unionByName(found)
    if pairs is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = stored(pairs, "near_words")
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def variant_groups(docs: DataFrame, text_col: str = "text", least_letters: int = 5,
                   least_count: int = 3, factor: int = 2) -> DataFrame:
    """Every counted word with its likelier form and the form that its group leads to.

    A word's ``form`` is its most frequent near word if that occurs at least
    ``factor`` (2 or more) times as often; ``root`` follows the forms to the
    last. Returns (word, form, root, n, n_near, form_n).
    """
    words = stored(count_words(docs, text_col, least_letters, least_count), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    taken = -F.col("best.order") >= factor * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, -F.col("best.order")).alias("form_n")), "forms")
    roots = _followed(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(steps: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends; the way covered doubles with each round."""
    while True:
        steps = stored(steps, "roots")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))
