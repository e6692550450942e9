"""Row numbers of groups that lie in several tasks, and samples that ignore the tasks."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from playmetrics.operators.ranking import numbered
from playmetrics.plans import analytics_reports


def test_numbers_run_on_across_tasks(spark):
    rng = random.Random(3)
    # Most rows share one group, and many are tied in their first sort column.
    rows = [(None if rng.random() < 0.8 else rng.choice("ab"), rng.randrange(5), i) for i in range(5000)]
    found = numbered(spark.createDataFrame(rows, "g string, n int, id int").repartition(7), ["g"],
                     [F.desc("n"), F.asc("id")], "place")
    assert found.columns == ["g", "n", "id", "place"]
    places: dict = {}
    for g, n, i in sorted(rows, key=lambda r: (-r[1], r[2])):
        places.setdefault(g, []).append(i)
    assert {(r.g, r.place): r.id for r in found.collect()} == {
        (g, k): i for g, ids in places.items() for k, i in enumerate(ids, 1)}
    assert numbered(found.drop("place").limit(0), ["g"], [F.asc("id")], "place").count() == 0


def test_sample_does_not_depend_on_tasks(spark, data_dir):
    root, found = os.path.join(data_dir, "sf0.01"), []
    for size in ("134217728", "200000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found.append(sorted(map(str, analytics_reports.sampled_genre_estimates(spark, root).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] and found[0] == found[1]
