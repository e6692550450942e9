"""Preparing a document table for language-model training, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import byte_bpe, language, mixing, ngram_join, secrets
from playmetrics.llm.queries import read, tokenizer_file
from playmetrics.llm.storage import broadcast_if_small, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter); note the language of the rest.

    Only missing language labels are filled in; given ones stay. A table
    without any label teaches no language: its documents stay unlabelled.
    """
    found = language.predict(docs.filter(F.col("text").rlike(r"\p{L}")), language.fit(docs),
                             lang_to="_found", score_to="_score")
    return found.withColumn("lang", F.coalesce("lang", F.nullif(
        "_found", F.lit(language.UNDETERMINED)))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Groups are connected by five-word shingles with a Jaccard similarity of
    80 % or more. Rows without an id are kept. Of rows that share an id, one
    with a text stays, so that later stages can tell documents by their id.
    """
    docs = _one_row_per_id(docs)
    groups = ngram_join.near_copies(docs, words=5, percent=80)
    dropped = stored(groups.filter("component_id < doc_id").select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_if_small(dropped, 16), "doc_id", "left_anti").select(docs.columns)


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text of each repeated id; only repeated rows are moved."""
    repeated = stored(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter(
        "count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    repeated = broadcast_if_small(repeated, 16)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    single = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max(F.struct("text", *others)).alias("_row")).select("doc_id", "_row.*")
    return stored(docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        single), "single")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target words."""
    copies = stored(mixing.mixed_copies(docs).filter("copies <> 1").select(
        F.col("doc_id").alias("_of"), F.col("copies").alias("_copies")), "copies").dropDuplicates(
            ["_of"])
    return (docs.join(broadcast_if_small(copies, 32), F.col("doc_id") == F.col("_of"), "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce(
                F.col("_copies"), F.lit(1)).cast("int"))))
            .select(docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Byte-level BPE token ids of each document taken into the mix."""
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokens)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
