"""Neighbour search against comparison with all vectors; URL rules; the pipeline on odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from playmetrics.llm import neighbours, urls


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(1200, 16)).astype(np.float32)
    matrix[400:440] = matrix[0]  # copies: ties go to the smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    out = neighbours.nearest(frame, F.col("id") % 50 == 0).toPandas()
    unit = matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1200, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -9
        true = np.lexsort((np.arange(1200), -scores))[:5]
        found = out[out["query_id"] == query].sort_values("rank")
        assert list(found["rank"]) == [1, 2, 3, 4, 5]
        hits += len(set(true) & set(found["vec_id"]))
        if query in (0, 400):
            assert list(found["vec_id"]) == list(true)
    assert hits >= 0.9 * 5 * 24
    assert neighbours.nearest(frame.limit(0), F.col("id") % 50 == 0).count() == 0


def test_rules_and_names(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "net/es/": "block"}
    found = {"https://A.Example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
             "http://example.com/de/": ("example.com", "/de/", "com/", "allow"),
             "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://b.net/es/2": ("b.net", "/es/2", "net/es/", "block"),
             "http://b.net?q=/es/": ("b.net", "", None, None), "no url": ("", "", None, None)}
    frame = spark.createDataFrame([(i, u, "<p>red fox</p>") for i, u in enumerate([*found, None])],
                                  "page_id long, url string, html string")
    out = {r["page_id"]: r for r in urls.judge(frame, rules).collect()}
    for i, expected in enumerate([*found.values(), ("", "", None, None)]):
        row = out[i]
        assert (row["host"], row["path"], row["rule"]) == expected[:3]
        assert row["verdict"] == expected[3] or expected[3] is None and row["verdict"] in ("allow", "block")
    assert urls.segment("redfoxzq", {"red": -2.0, "fox": -2.0, "re": -4.0}) == ["red", "fox", "zq"]


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(i, [1.0, i / 10]) for i in range(8)] + [(i, [1.0, 0.0, i / 10]) for i in range(50, 53)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                               F.col("id") % 50 == 0, k=2).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [
        (0, 1, 1), (0, 2, 2), (50, 1, 51), (50, 2, 52)]


def test_names_decide_where_no_rule_does(spark):
    rng = np.random.default_rng(8)
    good, bad = ["garden", "recipe", "museum", "library"], ["casino", "bonus", "jackpot", "poker"]
    pages = [(f"http://{''.join(rng.permutation(words)[:2])}{i}.{rule}/", " ".join(words))
             for i in range(60) for words, rule in ((good, "com"), (bad, "net"))]
    asked = {"http://libraryrecipe.info/": "allow", "http://museum-garden.info/": "allow",
             "http://pokerjackpot.info/": "block", "http://www.bonuscasino.info/x": "block"}
    frame = spark.createDataFrame(pages + [(url, None) for url in asked], "url string, html string")
    out = urls.judge(frame.withColumn("page_id", F.monotonically_increasing_id()), {"com/": "allow", "net/": "block"})
    both = frame.withColumn("host", urls.host_of(F.col("url"))).join(out, "host").collect()
    assert {r["url"]: r["verdict"] for r in both if r["url"] in asked} == asked
    split = {r["host"]: r["host_words"] for r in urls.split_hosts(
        frame.select(F.lit("zq.pokerlibrary.io").alias("host")), frame).collect()}
    assert split == {"zq.pokerlibrary.io": ["io", "library", "poker", "zq"]}
    assert urls.judge(frame.limit(0).withColumn("page_id", F.lit(1)), {"com/": "allow"}).count() == 0


def test_pipeline_stages(spark, docs, no_docs, tmp_path):
    for frame in (docs, no_docs):
        rows = frame
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, str(tmp_path))
            assert rows.columns == frame.columns
        encoded = corpus_pipeline.STAGES[-1][1](spark, rows, str(tmp_path))
        assert encoded.count() == rows.count()
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").select("doc_id").toPandas()["doc_id"]
    assert {5, 60, 64} <= set(kept) and not {65, 66} & set(kept)


def test_unlabelled_documents_stay(spark, docs, rows):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, bare, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [
        r[0] for r in rows if any(c.isalpha() for c in r[1] or "")]
    assert {r["lang"] for r in kept} == {None}


def test_a_table_loaded_twice_counts_once(spark, docs):
    def kept(frame):
        return sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, frame, "").collect()))
    assert kept(docs.union(docs)) == kept(docs)
