"""URL filters: host and path rules first, then a classifier over segmented names.

Host names run words together. A unigram model of the pages' own words splits
each label into its likeliest words (Viterbi), and multinomial naive Bayes over
the words of host and path decides on the URLs that no rule covers. Its
training rows are URLs that rules decide, so the classifier extends the rules'
judgement to hosts they do not name.

Defined results: a null URL, or one without ``://``, has an empty host and
path and no rule; without URLs of both verdicts to learn from, uncovered URLs
are allowed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.llm.storage import broadcast_if_small, stored

ALLOW, BLOCK = "allow", "block"
# Rows per verdict that train the classifier.
ROWS_PER_VERDICT = 20_000
LONGEST_WORD = 24


def host_of(url: Column) -> Column:
    """The lower-cased part between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """The part behind the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


@dataclass(frozen=True)
class UrlModel:
    """Each token's evidence for blocking (log odds)."""

    odds: dict[str, float] = field(default_factory=dict)
    prior: float = -1.0


def segment(name: str, words: dict[str, float], rarest: float | None = None) -> list[str]:
    """The likeliest split of ``name`` into words; unknown words cost more the longer they are.

    ``words`` holds log probabilities, and ``rarest`` the lowest of the whole
    language where ``words`` is only a part of it.
    """
    best, cut = [0.0], [0]
    unknown = min(words.values(), default=0.0) if rarest is None else rarest
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            part = name[start:end]
            options.append((best[start] + words.get(part, unknown - 2.5 * len(part)), start))
        score, start = max(options)
        best.append(score)
        cut.append(start)
    out, end = [], len(name)
    while end:
        out.append(name[cut[end]:end])
        end = cut[end]
    return out[::-1]


def tokens(host_words: list[str], path: str) -> Iterator[str]:
    """Words of the host's labels and of the path; numbers are no evidence."""
    yield from ("host " + word for word in host_words)
    yield from ("path " + word for word in re.split(r"[^a-z]+", path.lower()) if word)


def split_hosts(hosts: DataFrame, pages: DataFrame) -> DataFrame:
    """The words of every distinct ``hosts.host``: (host, host_words).

    All words of all pages are counted. Each label of a host meets only the
    counted words that occur in it, through a join, so no task and no driver
    holds the whole vocabulary.
    """
    text = F.regexp_replace("html", r"<[^>]*>", " ")
    counted = stored(pages.select(F.explode(F.split(F.lower(text), r"[^a-z]+")).alias("word"))
                     .filter(f"length(word) between 1 and {LONGEST_WORD}")
                     .groupBy("word").count(), "page_words")
    every = counted.agg(F.sum("count").alias("total"), F.min("count").alias("least")).first()
    total = every["total"] or 1
    rarest = math.log((every["least"] or 1) / total)

    parts = hosts.select("host").distinct().select(
        "host", F.explode(F.split("host", r"[^a-z]+")).alias("label")).filter("label <> ''")
    labels = parts.select("label").distinct()
    size = F.length("label")
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda start: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), size - start + 1)),
        lambda length: F.substr("label", start, length))))
    known = (labels.select("label", F.explode(F.array_distinct(pieces)).alias("word"))
             .join(counted, "word").groupBy("label")
             .agg(F.collect_list("word").alias("words"), F.collect_list("count").alias("counts")))

    def split(batches):
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            found = [segment(label, {w: math.log(n / total) for w, n in zip(words or (), counts or ())}, rarest)
                     for label, words, counts in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))],
                                             names=["label", "label_words"])

    words = labels.join(known, "label", "left").select("label", "words", "counts").mapInArrow(
        split, "label string, label_words array<string>")
    return parts.join(words, "label").groupBy("host").agg(
        F.sort_array(F.flatten(F.collect_list("label_words"))).alias("host_words"))


def _sampled(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of the key."""
    total = max(rows.count(), 1)
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1_000_003)) < 1_000_003 * size / total)


def fit(judged: DataFrame) -> UrlModel:
    """Learn from URLs that rules decide.

    ``judged`` has url, host_words, path and verdict (null where no rule
    decides). At most about ``ROWS_PER_VERDICT`` rows of each verdict train.
    """
    rows: dict[str, list] = {ALLOW: [], BLOCK: []}
    for verdict in rows:
        known = _sampled(judged.filter(F.col("verdict") == verdict), "url", ROWS_PER_VERDICT)
        rows[verdict] = known.groupBy("host_words", F.regexp_replace("path", "[0-9]+", "")
                                      .alias("path")).count().collect()
    if not all(rows.values()):
        return UrlModel()
    seen: dict[str, dict[str, int]] = {ALLOW: {}, BLOCK: {}}
    for verdict, found in rows.items():
        for row in found:
            for token in tokens(row["host_words"], row["path"]):
                seen[verdict][token] = seen[verdict].get(token, 0) + row["count"]
    both = seen[ALLOW].keys() | seen[BLOCK].keys()
    sums = {v: sum(c.values()) + len(both) for v, c in seen.items()}
    odds = {t: math.log((seen[BLOCK].get(t, 0) + 1) / sums[BLOCK])
            - math.log((seen[ALLOW].get(t, 0) + 1) / sums[ALLOW]) for t in sorted(both)}
    return UrlModel(odds, 0.0)


def judge(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id") -> DataFrame:
    """The verdict on every page's URL.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Returns the id,
    host, path, rule (null where none fits), verdict and ``block_odds``, the
    classifier's log odds for blocking.
    """
    url = F.col("url")
    parsed = pages.select(id_col, "url", host_of(url).alias("host"), path_of(url).alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    parsed = parsed.withColumn("verdict", ruled)
    hosts = stored(split_hosts(parsed, pages.select("html")), "host_words")
    words = F.coalesce("host_words", F.array().cast("array<string>")).alias("host_words")
    parsed = parsed.join(broadcast_if_small(hosts, 200), "host", "left").select(*parsed.columns, words)
    shared = pages.sparkSession.sparkContext.broadcast(fit(parsed))
    parsed = parsed.drop("url")
    schema = T.StructType([*parsed.drop("host_words").schema.fields, T.StructField("block_odds", T.DoubleType())])

    def run(batches):
        model = shared.value
        for batch in batches:
            odds = [model.prior + sum(model.odds.get(t, 0.0) for t in tokens(host_words, path))
                    for host_words, path in zip(batch.column(5).to_pylist(), batch.column(2).to_pylist())]
            verdicts = [known or (BLOCK if odd > 0 else ALLOW)
                        for known, odd in zip(batch.column(4).to_pylist(), odds)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(verdicts, pa.string()), pa.array(odds, pa.float64())],
                names=schema.names)
    return parsed.mapInArrow(run, schema)
