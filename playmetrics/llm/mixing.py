"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to reach it, the
chosen document rates stay closest (in relative entropy) to taking every
document once, which makes them exponential in the document's size:
``rate = min(max_repeats, exp(tilt * size / mean size))``. The tilt of each
source is the root of the convex dual's gradient, found by Newton iterations.
The iterations need only how many documents have each size, so Spark
pre-aggregates the sources to that table and solves all sources in parallel;
no task ever holds a source's documents.

Rates become whole copies by error diffusion: in bounded groups of a source,
from the longest text to the shortest, each document is rounded to the side
that keeps the running word count nearest to its expected value.

Defined results: texts without words have size 0 and are taken once; a null
source is a source of its own, last in order; repeated rows are mixed
independently; an empty table gives an empty result. Runs over the same rows
agree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.llm.storage import broadcast_if_small, stored

# Documents rounded together in one task.
ROUNDING_GROUP = 20_000
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float,
                   max_repeats: int) -> DataFrame:
    """Share ``budget`` times all words between the sources by repeating ``weights``.

    Sources take the weights in code point order, null last. No target exceeds
    ``max_repeats`` times its source; the excess is shared again by weight.
    ``sources`` has one row per source: source, docs, source_size.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    ranked = sources.withColumn("place", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn("weight", weight)
    # Sources reach their cap in the order of cap per weight, so running sums settle the level.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    levels = (ranked.withColumn("cap", F.col("source_size") * float(max_repeats))
              .withColumn("capped_before", F.sum("cap").over(order) - F.col("cap"))
              .withColumn("weight_after", F.sum("weight").over(Window.partitionBy())
                          - F.sum("weight").over(order) + F.col("weight"))
              .withColumn("words", F.sum("source_size").over(Window.partitionBy()) * float(budget))
              .withColumn("level", (F.col("words") - F.col("capped_before")) / F.col("weight_after")))
    # The first source below its cap settles the level; later rows can only come out lower.
    level = F.max(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))).over(
        Window.partitionBy())
    return levels.withColumn("target", F.least("cap", F.coalesce(level, F.lit(math.inf))
                                               * F.col("weight"))).select(
        "source", "docs", "source_size", "target")


def solve_tilt(sizes: np.ndarray, counts: np.ndarray, target: float, max_repeats: int) -> float:
    """The tilt at which the expected words reach ``target`` (Newton, kept inside a bracket)."""
    total = float((sizes * counts).sum())
    if target >= max_repeats * total * (1 - 1e-12):
        return math.inf
    feature = sizes * (counts.sum() / total)
    tilt, low, high = 0.0, -math.inf, math.inf
    for _ in range(200):
        with np.errstate(over="ignore"):
            rates = np.minimum(np.exp(tilt * feature), max_repeats)
        gap = float((sizes * counts * rates).sum()) - target
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (low, tilt) if gap > 0 else (tilt, high)
        slope = float((sizes * counts * feature * rates)[rates < max_repeats].sum())
        step = tilt - gap / slope if slope > 0 else math.nan
        if not low < step < high:
            step = (low + high) / 2 if math.isfinite(low) and math.isfinite(high) else (
                2 * tilt + math.copysign(1.0, -gap))
        tilt = step
    return tilt


def _round_to_copies(rows: pa.Table) -> pa.Table:
    """Whole copies for one group of a source's documents, by error diffusion."""
    rows = rows.take(pc.sort_indices(rows, [("size", "descending"), ("id", "descending")]))
    owed, copies = 0.0, []
    for size, rate in zip(rows["size"].to_pylist(), rows["rate"].to_pylist()):
        owed += size * rate
        low = math.floor(rate)
        take = min(max(round(owed / size), low), math.ceil(rate)) if size else 1
        owed -= take * size
        copies.append(take)
    return rows.select(["id", "size", "source_size", "target"]).append_column(
        "copies", pa.array(copies, pa.int64()))


def mixed_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5,
                 max_repeats: int = 2, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: its id, ``size`` in words, its source's
    ``source_size`` and ``target`` in words, and ``copies``.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "sizes")
    by_size = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    sources = by_size.groupBy("source").agg(F.sum("n").alias("docs"),
                                            F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = stored(source_targets(sources, weights, budget, max_repeats), "targets")

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame.iloc[:1]
        tilt = solve_tilt(frame["size"].to_numpy(float), frame["n"].to_numpy(float),
                          float(first["target"].iloc[0]), max_repeats)
        return first[["source", "docs", "source_size", "target"]].assign(tilt=tilt)

    small = broadcast_if_small(targets, 100)
    solved = (by_size.join(small.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .filter("source_size > 0").groupBy("source")
              .applyInPandas(solve, "source string, docs long, source_size long, target double, "
                                    "tilt double"))
    # Sources without any word have nothing to balance.
    tilts = stored(solved.unionByName(targets.filter("source_size = 0").withColumn(
        "tilt", F.lit(0.0))), "tilts")

    tilted = F.exp(F.col("tilt") * F.col("size") * F.col("docs") / F.col("source_size"))
    rate = (F.when((F.col("size") == 0) | (F.col("source_size") == 0), 1.0)
            .when(F.col("tilt") == math.inf, float(max_repeats))
            .otherwise(F.least(tilted, F.lit(float(max_repeats)))))
    group = F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("docs") / ROUNDING_GROUP))
    return (sized.join(broadcast_if_small(tilts, 100).withColumnRenamed("source", "of"),
                       F.col("source").eqNullSafe(F.col("of")))
            .select("id", "source", "size", "source_size", "target", rate.alias("rate"),
                    group.alias("part"))
            .groupBy("source", "part").applyInArrow(
                _round_to_copies, f"id {docs.schema[id_col].dataType.simpleString()}, size long, "
                                  "source_size long, target double, copies long")
            .withColumnRenamed("id", id_col))
