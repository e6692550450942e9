"""Approximate nearest neighbours over shifted Hilbert curves.

Vectors are projected onto a few random directions, shifted, and ordered along
a Hilbert curve; several such orders put most near neighbours close together in
at least one of them. Spark range-partitions all orders into one long sequence.
A query is compared with every vector inside a window around each of its own
places; the windows' best candidates merge and are ranked by exact cosine.

The window is measured, not guessed: for a bounded sample of queries the true
neighbours are found by comparison with all vectors, and the window is made
wide enough to hold the wanted share of them. Vectors without structure need
wide windows, clustered ones narrow windows.

Equal vectors are indexed once. Each stands for its smallest ids, so thousands
of copies neither crowd a window nor hide ties.

Defined results: rows with a null id, and vectors that are null, zero, or hold
null or non-finite components take no part; a query without any other vector
gets no rows; vectors of another length than most are left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.llm.storage import broadcast_if_small, stored

CURVES = 12
DIRECTIONS = 8
BITS = 5
# Vectors read to centre and scale the projections, and queries used to measure the window.
FIT_SAMPLE = 2000
CALIBRATION_QUERIES = 200
# Share of the sampled true neighbours that the windows must hold.
TARGET_RECALL = 0.97
# Indexed places compared in one task.
BUCKET = 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer grid cells, as rows of big-endian bytes."""
    x = cells.astype(np.uint32).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for axis in x:
            flip = (axis >> np.uint32(bit) & np.uint32(1)).astype(bool)
            swap = np.where(flip, np.uint32(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], dtype=np.uint32)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> np.uint32(bit) & np.uint32(1), np.uint32((1 << bit) - 1),
                         np.uint32(0))
    x ^= turn
    planes = [(x.T >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector) that can be compared: finite and not zero."""
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).filter(
        F.col(id_col).isNotNull() & vector.isNotNull() & ~bad & F.exists(vector, lambda v: v != 0))


def _ordered(distinct: DataFrame, seed: int) -> DataFrame:
    """Every vector's place in the sequence of all curves: (id, place)."""
    sample = _unit(np.array([r["vector"] for r in distinct.orderBy(F.xxhash64("id")).limit(
        FIT_SAMPLE).collect()], dtype=np.float64))
    random, centre = np.random.default_rng(seed), sample.mean(axis=0)
    curves = []
    for _ in range(CURVES):
        turn = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0][:, :DIRECTIONS]
        spread = ((sample - centre) @ turn).std(axis=0) + 1e-12
        curves.append((turn / (6 * spread), random.random(turn.shape[1]) / 2))

    def keys(batches):
        for batch in batches:
            rows = _unit(_matrix(batch.column(1))) - centre
            for curve, (turn, shift) in enumerate(curves):
                cells = np.clip((rows @ turn + 0.5 + shift) / 1.5, 0, 1 - 1e-9) * (1 << BITS)
                found = hilbert_keys(cells.astype(np.uint32), BITS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(rows), curve, dtype=np.int32)),
                     pa.array([k.tobytes() for k in found], pa.binary())],
                    names=["id", "curve", "key"])

    def places(batches):
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = np.arange(seen, seen + batch.num_rows)
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(at), part, dtype=np.int32)), pa.array(at)],
                names=["id", "part", "at"])

    local = stored(distinct.mapInArrow(keys, "id long, curve int, key binary")
                   .repartitionByRange("curve", "key", "id")
                   .sortWithinPartitions("curve", "key", "id")
                   .mapInArrow(places, "id long, part int, at long"), "curves")
    before = local.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    return local.join(F.broadcast(before), "part").select(  # one row per written partition
        "id", (F.col("before") + F.col("at")).alias("place"))


def _best(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    return rows.sort_values(["query", "score", "id"], ascending=[True, False, True]).groupby(
        "query").head(k)


def _calibrated_window(distinct: DataFrame, queries: DataFrame, places: DataFrame, k: int) -> int:
    """The half-width that holds ``TARGET_RECALL`` of a query sample's true neighbours."""
    sample = queries.orderBy(F.xxhash64("id")).limit(CALIBRATION_QUERIES).toPandas()
    if not len(sample):
        return 1
    ids, matrix = sample["id"].to_numpy(), _unit(np.stack(sample["vector"]).astype(np.float64))

    def compare(batches):
        for batch in batches:
            scores = matrix @ _unit(_matrix(batch.column(1))).T
            other = batch.column(0).to_numpy()
            scores[ids[:, None] == other] = -2
            top = np.argsort(-scores, axis=1)[:, :k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, top.shape[1])), pa.array(other[top].reshape(-1)),
                 pa.array(np.take_along_axis(scores, top, 1).reshape(-1))],
                names=["query", "id", "score"])

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    pairs = (distinct.mapInArrow(compare, "query long, id long, score double")
             .withColumn("n", F.row_number().over(nearest)).filter(f"n <= {k} and score > -2")
             .select("query", "id"))
    pairs = stored(pairs, "true_neighbours")
    here = places.join(F.broadcast(pairs), "id").select("query", "id", "place")
    there = places.withColumnRenamed("id", "query").join(
        F.broadcast(pairs.select("query").distinct()), "query").select(
            "query", F.col("place").alias("own"))
    apart = (here.join(there, "query").groupBy("query", "id")
             .agg(F.min(F.abs(F.col("place") - F.col("own"))).alias("apart")).toPandas()["apart"])
    return int(np.quantile(apart, TARGET_RECALL, method="higher")) if len(apart) else 1


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", seed: int = 17) -> DataFrame:
    """The ``k`` nearest other vectors by cosine of each row where ``is_query`` holds.

    ``is_query`` is a condition on the column ``id``. Returns query_id, rank
    (from 1), ``id_col`` and score, nearest first, ties to the smaller id.
    Vectors are compared with those of their own length, one length after the
    other.
    """
    rows = _usable(vectors, id_col, vector_col)
    found = vectors.sparkSession.createDataFrame(
        [], f"query_id long, rank int, {id_col} long, score double")
    for row in rows.filter(is_query).select(F.size("vector").alias("n")).distinct().orderBy("n").collect():
        found = found.unionByName(_nearest(rows.filter(F.size("vector") == row["n"]), is_query, k, id_col, seed))
    return found


def _nearest(rows: DataFrame, is_query: Column, k: int, id_col: str, seed: int) -> DataFrame:
    """``nearest`` among usable vectors of one length, at least one of them a query."""
    copies = Window.partitionBy("vector")
    numbered = rows.withColumn("n", F.row_number().over(copies.orderBy("id")))
    # The k + 1 smallest ids of equal vectors can all be neighbours; the first stands for them.
    kept = stored(numbered.filter(f"n <= {k + 1}"), "smallest_ids")
    distinct = kept.filter("n = 1").select("id", "vector")
    asked = stored(rows.filter(is_query).withColumnRenamed("id", "query_id").join(
        distinct, "vector").select("query_id", "id"), "queries")
    queries = distinct.join(asked.select("id").distinct(), "id", "left_semi")
    places = stored(_ordered(distinct, seed), "places")
    window = _calibrated_window(distinct, queries, places, k)
    indexed = places.join(distinct, "id").withColumn("bucket", F.floor(F.col("place") / BUCKET))
    probes = places.join(queries, "id").select(
        F.col("id").alias("query"), F.col("vector").alias("asked"), F.col("place").alias("own"),
        F.explode(F.sequence(F.floor((F.col("place") - window) / BUCKET),
                             F.floor((F.col("place") + window) / BUCKET))).alias("meets"))

    def compare(key: tuple, near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(near) or not len(asking):
            return pd.DataFrame({"query": [], "id": [], "score": []}).astype(
                {"query": "int64", "id": "int64"})
        scores = _unit(np.stack(asking["asked"]).astype(np.float64)) @ _unit(
            np.stack(near["vector"]).astype(np.float64)).T
        apart = np.abs(asking["own"].to_numpy()[:, None] - near["place"].to_numpy())
        scores[apart > window] = -2
        top = np.argsort(-scores, axis=1, kind="stable")[:, :CURVES * (k + 1)]
        found = pd.DataFrame({"query": np.repeat(asking["query"].to_numpy(), top.shape[1]),
                              "id": near["id"].to_numpy()[top].reshape(-1),
                              "score": np.take_along_axis(scores, top, 1).reshape(-1)})
        return _best(found[found["score"] > -2].drop_duplicates(["query", "id"]), k + 1)

    found = indexed.groupBy("bucket").cogroup(probes.groupBy("meets")).applyInPandas(
        compare, "query long, id long, score double")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (found.groupBy("query", "id").agg(F.max("score").alias("score"))
            .withColumn("n", F.row_number().over(by_score)).filter(f"n <= {k + 1}").drop("n"))

    # Exact cosine on the stored vectors, then every vector's equal copies and every asking row.
    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                           F.lit(0.0), lambda total, x: total + x)

    exact = (best.select("query", "id").join(distinct, "id")
             .join(queries.select(F.col("id").alias("query"), F.col("vector").alias("asked")), "query")
             .select("query", "id", (dot("asked", "vector") / F.sqrt(
                 dot("asked", "asked") * dot("vector", "vector"))).alias("score")))
    first = Window.partitionBy("vector")
    members = kept.select(F.min("id").over(first).alias("id"), F.col("id").alias("member"))
    answers = (asked.withColumnRenamed("id", "query").join(exact, "query").join(members, "id")
               .filter("member <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "member")
    return (answers.withColumn("rank", F.row_number().over(order)).filter(f"rank <= {k}")
            .select("query_id", "rank", F.col("member").alias(id_col), "score"))
