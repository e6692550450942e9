"""Language identification by multinomial naive Bayes over hashed character n-grams.

``fit`` counts the n-grams of a bounded, documented sample of labelled
documents in Spark and turns the counts into one matrix of log probabilities
(hash bucket x language). ``predict`` ships that matrix to the executors and
scores whole texts in numpy: each n-gram looks up its row and the rows are
summed per document.

Defined results: a null text, or one without any letter, is ``und`` with score
0, and so is every text when no labelled row was given. Labelled rows with a
null text or label are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.llm.words import row_chunks, utf8

UNDETERMINED = "und"
# Labelled documents learned from, per language; smaller languages are learned whole.
SAMPLE_PER_LANGUAGE = 5000
HASH_BITS = 16
ORDERS = (1, 2, 3)
_CHUNK = 1 << 20
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities per hash bucket and language, and the languages' log priors."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    priors: np.ndarray


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points with every ASCII non-letter as a space, and where each row starts."""
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    plain = (chars < 128) & ~((chars >= ord("a")) & (chars <= ord("z")))
    return np.where(plain, np.uint32(32), chars), leads[offsets]


def ngram_buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash buckets of every character n-gram, in chunks: (first row, row of each, buckets).

    N-grams never reach from one row into the next.
    """
    data, offsets = utf8(pa.compute.utf8_lower(column))
    for first, last in row_chunks(offsets, _CHUNK):
        at = offsets[first:last + 1]
        chars, starts = _characters(data[at[0]:at[-1]], at - at[0])
        row = np.repeat(np.arange(last - first, dtype=np.int32), np.diff(starts))
        value = np.zeros(len(chars), dtype=np.uint32)
        for order in range(1, max(ORDERS) + 1):
            size = len(chars) - order + 1
            if size <= 0:
                break
            value = (value[:size] + chars[order - 1:] + np.uint32(order)) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
            if order in ORDERS:
                whole = row[:size] == row[order - 1:]
                buckets = (value * np.uint32(0x85EBCA6B)) >> np.uint32(32 - HASH_BITS)
                yield first, row[:size][whole], buckets[whole]


def _sample(labelled: DataFrame, id_col: str, lang_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of the id."""
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, per_language / n))]) if counts else None
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_003)) / 1_000_003
    return labelled.filter(draw < share[F.col(lang_col)]) if counts else labelled


def fit(docs: DataFrame, train: Column | None = None, id_col: str = "doc_id",
        text_col: str = "text", lang_col: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` labelled documents of each language where ``train`` holds.

    The counts gathered on the driver are bounded by buckets times languages.
    """
    usable = F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()
    rows = docs.filter(usable if train is None else usable & train)
    rows = _sample(rows, id_col, lang_col, per_language).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches):
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            lang = coded.indices.to_numpy().astype(np.int64)
            total = np.zeros((len(coded.dictionary), 1 << HASH_BITS), dtype=np.int64)
            for first, row, buckets in ngram_buckets(batch.column(1)):
                np.add.at(total, (lang[first + row], buckets), 1)
            at, bucket = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary.take(pa.array(at)), pa.array(bucket.astype(np.int32)),
                 pa.array(total[at, bucket])], names=["lang", "bucket", "n"])

    counted = rows.mapInArrow(count, "lang string, bucket int, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    matrix = np.full((1 << HASH_BITS, len(languages)), _SMOOTHING)
    matrix[table["bucket"], np.searchsorted(languages, table["lang"])] += table["n"]
    # Languages are equally likely beforehand: the sample does not carry their true shares.
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32),
                         np.zeros(len(languages)))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text",
            lang_to: str = "lang_pred", score_to: str = "score") -> DataFrame:
    """Add the predicted language and its posterior probability (0 to 1) to ``docs``.

    Columns that have the names of the two new ones are replaced.
    """
    docs = docs.drop(lang_to, score_to)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(lang_to, T.StringType()),
                           T.StructField(score_to, T.DoubleType())])
    at_text = docs.columns.index(text_col)

    def run(batches):
        languages = pa.array([*shared.value.languages, UNDETERMINED])
        table, priors = shared.value.log_probs, shared.value.priors
        for batch in batches:
            total = np.tile(priors, (batch.num_rows, 1))
            for first, row, buckets in ngram_buckets(batch.column(at_text)) if len(priors) else ():
                if len(row):
                    cuts = np.flatnonzero(np.diff(row, prepend=-1))
                    total[first + row[cuts]] += np.add.reduceat(table[buckets], cuts, axis=0,
                                                                dtype=np.float64)
            # Java and Arrow agree on letters: general categories L*.
            letters = pa.compute.match_substring_regex(batch.column(at_text), r"\p{L}")
            known = letters.fill_null(False).to_numpy(zero_copy_only=False) & (len(priors) > 0)
            best = np.where(known, total.argmax(axis=1) if len(priors) else 0, len(priors))
            score = np.zeros(batch.num_rows)
            if len(priors):
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, languages.take(pa.array(best)),
                 pa.array(np.where(known, score, 0.0))], names=schema.names)
    return docs.mapInArrow(run, schema)
