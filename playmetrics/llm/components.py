"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.storage import stored


def _to_smallest_around(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest id around that node.

    ``edges`` holds each link once as (node, smaller). The smallest neighbour
    is a pre-aggregated minimum that comes back through an equi-join, so a
    node with very many links is split between tasks. Links never grow in number.
    """
    least = (edges.union(edges.select("smaller", "node")).groupBy(F.col("node").alias("smaller"))
             .agg(F.min("smaller").alias("least")))
    return edges.join(least, "smaller").select(
        "node", F.least("smaller", "least").alias("smaller")).distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of those neighbours."""
    least = edges.groupBy("node").agg(F.min("smaller").alias("least"))
    below = edges.join(least, "node").filter("smaller > least").select(
        F.col("smaller").alias("node"), F.col("least").alias("smaller"))
    return below.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked node: (node, component).

    ``links`` has two id columns in any order; null ids and self-links are
    ignored. Nodes that are the smallest of their component are included. An
    empty link table gives an empty result.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller"))
                   .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                   .distinct(), "links")
    while True:
        # Done when every node has one link and no link ends in a node that has one itself.
        ends = edges.select("smaller").distinct()
        several = edges.groupBy("node").count().filter("count > 1")
        if (several.limit(1).count() == 0
                and edges.join(ends.withColumnRenamed("smaller", "node"), "node", "left_semi")
                .limit(1).count() == 0):
            break
        edges = stored(_to_smallest_below(_to_smallest_around(edges)), "links")
    return edges.toDF("node", "component").union(
        edges.select("smaller", "smaller").distinct())
