"""The corpus operators applied to the tables of an input folder.

Each function takes ``(spark, root)`` and runs one operator with production
settings over its whole table, ``root/<table>.parquet``. Results carry
digests (counts, offsets, checksums) of what the operators produce.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import (
    byte_bpe,
    language,
    mixing,
    neighbours,
    ngram_join,
    personal_data,
    quality,
    secrets,
    token_store,
    trie_lm,
    urls,
)
from playmetrics.session import run_folder

# Host and path rules of the URL filter; the longest that fits decides.
URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for held-out measurements: a checksum of its id modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of 150 % of all words, sources weighed 5, 2, 1 in turn."""
    copies = mixing.mixed_copies(read(spark, root, "documents"), (5, 2, 1), 1.5, 2)
    return copies.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "copies")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, their digest, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    basic = ("assign", "access", "hex")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return secrets.secret_spans(docs).select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(joined(of_kind(*basic)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit(docs, train=~held_out)
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop(
        "text")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the bytes they decode to."""
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read(spark, root, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of 90 % Jaccard similarity between their 3-word shingles."""
    return ngram_join.near_copies(read(spark, root, "documents"), words=3, percent=90)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the line rules keep it."""
    judged = quality.judge(read(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "clean_words")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as addressable codes, read them back and sum them up."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = run_folder(spark, "tokens")
    token_store.write_tokens(read(spark, root, "documents"), path, vocabulary, end_id=2)
    return token_store.checksums(token_store.read_documents(spark, path))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector, by cosine."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("id") % 50 == 0, k=5)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the classifier learned from them."""
    return urls.judge(read(spark, root, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document; a tenth of them is held out from learning."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = trie_lm.score(docs, train=fold(F.col("doc_id"), 10) != 0)
    return scored.select("doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the standard forms, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def standard(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["by_rule"] & span["kind"].isin(*kinds))

    return personal_data.find(docs, personal_data.fit(docs)).select(
        "doc_id",
        *(F.size(standard(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(joined(standard(*personal_data.KINDS)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
