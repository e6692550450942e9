"""Token ids stored as directly addressable codes.

Ids are split into 8-bit chunks, lowest first, one level per chunk. Each level
keeps the chunks of those ids that reach it, a bitmap that tells which of them
continue on the next level, and a rank directory over the bitmap. The place of
an id on the next level is the number of continuing ids before it, so any token
is read with one look at each level, without decoding a block.

Documents are written in ascending id order as Parquet rows of about half a
megabyte of text, each a segment with its documents' ids and lengths and its
levels. The files lie wherever Spark can write, and a rerun task replaces its
own output only.

Defined results: a null or empty text is stored as its end id alone; rows with
a null id come first; repeated rows are stored each.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.llm.ragged import Ragged, WordStore
from playmetrics.llm.words import row_chunks, utf8

CHUNK_BITS = 8
# Bits of a bitmap per entry of its rank directory.
RANK_BLOCK = 512
# Latin letters that are one character each in either case, and the marks that often follow a word.
LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([.,;:!?]*)")
LOWER_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
# Python's str.split also cuts at these four control characters, which tokenizers take for marks.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
# Words of plain letters that are encoded as one text.
WORDS_AT_ONCE = 256
# Bytes of text encoded at once, as one segment of the files.
SEGMENT_TEXT = 1 << 19
# Words, and pieces of words, that a worker remembers.
REMEMBERED = 150_000

SEGMENTS = ("part int, segment int, doc_ids array<long>, lengths array<long>, "
            "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


class AddressableCodes:
    """A sequence of non-negative integers with random access (see the module's text)."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def of(cls, values: np.ndarray) -> AddressableCodes:
        rest, levels = np.asarray(values, dtype=np.uint64), []
        while True:
            more = rest >> np.uint64(CHUNK_BITS) > 0
            bits = np.packbits(more, bitorder="little")
            block = RANK_BLOCK // 8
            padded = np.pad(bits, (0, -len(bits) % block)).reshape(-1, block)
            before = np.cumsum(np.bitwise_count(padded).sum(axis=1, dtype=np.uint32), dtype=np.uint32)
            levels.append((rest.astype(np.uint8), bits,
                           np.concatenate([np.zeros(1, dtype=np.uint32), before])))
            rest = rest[more] >> np.uint64(CHUNK_BITS)
            if not len(rest):
                return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        """The value at one place, without decoding any other."""
        value = 0
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[at]) << depth * CHUNK_BITS
            byte, bit = divmod(at, 8)
            if not bits[byte] >> bit & 1:
                break
            block = at // RANK_BLOCK
            inside = bits[block * RANK_BLOCK // 8:byte]
            at = (int(ranks[block]) + int(np.bitwise_count(inside).sum())
                  + (int(bits[byte]) & (1 << bit) - 1).bit_count())
        return value

    def decode(self) -> np.ndarray:
        """All values in order."""
        values = np.zeros(len(self), dtype=np.uint32)
        at = np.arange(len(self))
        for depth, (chunks, bits, _) in enumerate(self.levels):
            values[at] |= chunks.astype(np.uint32) << np.uint32(depth * CHUNK_BITS)
            at = at[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return values

    def parts(self) -> list[dict[str, bytes]]:
        """The levels as plain bytes."""
        return [{"chunks": chunks.tobytes(), "more": bits.tobytes(),
                 "ranks": ranks.astype("<u4").tobytes()} for chunks, bits, ranks in self.levels]

    @classmethod
    def from_parts(cls, parts: list[dict[str, bytes]]) -> AddressableCodes:
        return cls([(np.frombuffer(p["chunks"], dtype=np.uint8),
                     np.frombuffer(p["more"], dtype=np.uint8),
                     np.frombuffer(p["ranks"], dtype="<u4")) for p in parts])


def words_of(text: str) -> list[str]:
    """The parts of a text between white space."""
    if any(mark in text for mark in SEPARATORS):
        return list(filter(None, WHITE_SPACE.split(text)))
    return text.split()


def _ids(tokenizer, texts: list[str]) -> Ragged:
    """One row of token ids for each text."""
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    return Ragged(np.fromiter(chain.from_iterable(found), dtype=np.int32, count=lengths.sum()), lengths)


class _LetterWords:
    """Encodes words of lower-case Latin letters, many in one text.

    The tokenizer marks the last token of each word, which tells the words of a
    text apart. Its normalisation would leave such words as they are, so it is
    left out.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.normalizer = normalizers.Sequence([])
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = self.tokenizer.get_vocab()
        self.last = np.zeros(max(tokens.values(), default=0) + 1, dtype=bool)
        self.last[[i for token, i in tokens.items() if suffix and token.endswith(suffix)]] = True

    def __call__(self, words: list[str]) -> Ragged:
        flat = _ids(self.tokenizer, [" ".join(words[at:at + WORDS_AT_ONCE])
                                     for at in range(0, len(words), WORDS_AT_ONCE)]).flat
        return Ragged(flat, np.diff(np.flatnonzero(self.last[flat]), prepend=-1))

    def agrees_with(self, tokenizer) -> bool:
        """Whether letters may be lower-cased, cut from marks behind them and encoded here."""
        letters = [c for c in map(chr, range(256)) if LOWER_LETTERS.fullmatch(c)]
        whole, cut = (_ids(tokenizer, x).flat for x in (["ÉTUDES?!"], ["études", "?!"]))
        own, full = self(["études", *letters]), _ids(tokenizer, ["études", *letters])
        return all(map(np.array_equal, (whole, own.flat, own.lengths), (cut, full.flat, full.lengths)))


@lru_cache(maxsize=2)
def _word_encoder(vocabulary: str) -> WordStore:
    """A store of words encoded with the tokenizers library; words are cut at white space.

    Most words are letters with a few marks behind them. Where the tokenizer
    allows it, their letters are encoded once in lower case.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer, letter_words = Tokenizer.from_str(vocabulary), _LetterWords(vocabulary)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    if not letter_words.agrees_with(tokenizer):
        return WordStore(lambda words: _ids(tokenizer, words), REMEMBERED)

    def encode(pieces: list[str]) -> Ragged:
        plain = np.array([LOWER_LETTERS.fullmatch(piece) is not None for piece in pieces])
        found = letter_words(list(compress(pieces, plain))).with_rows(
            _ids(tokenizer, list(compress(pieces, ~plain))))
        return found.take(np.argsort(np.argsort(~plain, kind="stable")))

    def cut(word: str) -> list[str]:
        found = LETTERS_AND_MARKS.fullmatch(word)
        return [word] if found is None else [found[1].lower(), found[2]]

    def encode_cut(words: list[str]) -> Ragged:
        at, counts = pieces.places([cut(word) for word in words])
        return pieces.rows.take(at).merged(counts)

    pieces = WordStore(encode, REMEMBERED)
    return WordStore(encode_cut, REMEMBERED)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and store their ids, each with ``end_id`` behind it, in id order.

    ``vocabulary`` is the JSON text of a tokenizer that drops white space and
    never joins words across it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        store, part, segment = _word_encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            text = batch.column(1).fill_null("")
            for first, last in row_chunks(utf8(text)[1], SEGMENT_TEXT):
                rows = text.slice(first, last - first).to_pylist()
                at, counts = store.places([words_of(row) for row in rows])
                end = Ragged(np.array([end_id], dtype=np.int32), np.ones(1, dtype=np.int64))
                at = np.insert(at, np.cumsum(counts), len(store.rows.lengths))
                found = store.rows.with_rows(end).take(at).merged(counts + 1)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "segment": segment,
                    "doc_ids": batch.column(0).slice(first, last - first).to_pylist(),
                    "lengths": found.lengths.tolist(),
                    "levels": AddressableCodes.of(found.flat).parts()}], schema=schema)
                segment += 1

    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("levels", pa.list_(level))])
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, SEGMENTS)
     .write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, ``start`` (ids of all documents before it) and ``ids``."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = segments.select("part", "segment", length.alias("n"))
    # One row per written part; within a part the segments add up on their own.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    starts = sizes.join(parts, "part").select("part", "segment", (F.col("before") + F.sum("n").over(
        Window.partitionBy("part").orderBy("segment")) - F.col("n")).alias("start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                values = AddressableCodes.from_parts(row["levels"]).decode().astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                    names=["doc_id", "start", "ids"])
    return segments.join(starts, ["part", "segment"]).select(
        "doc_ids", "lengths", "levels", "start").mapInArrow(
            run, "doc_id long, start long, ids array<int>")


def checksums(documents: DataFrame) -> DataFrame:
    """Length and CRC-32 of each document's ids, taken as little-endian 32-bit integers."""
    def run(batches):
        for batch in batches:
            ids = [row.values.to_numpy().astype("<u4").tobytes() for row in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([zlib.crc32(x) for x in ids], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return documents.select("doc_id", "start", "ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
