"""Row numbers within groups of any size.

A window function sorts each group in one task. Here the rows are sorted by
range over all tasks instead; each task numbers its own stretch of a group,
and the sizes of the stretches before it are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each group from 1 in ``order``, as column ``name``.

    NULL is a group of its own. No task needs to hold a whole group.
    """
    # Saved, because a range sort that runs again may cut elsewhere.
    ranged = (rows.repartitionByRange(*(F.asc_nulls_last(g) for g in groups), *order)
              .withColumn("_stretch", F.spark_partition_id()).checkpoint())
    stretches = ranged.groupBy(*groups, "_stretch").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stretches.select(*(F.col(g).alias(f"_of_{g}") for g in groups),
                               F.col("_stretch").alias("_at"),
                               F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    same = F.col("_stretch") == F.col("_at")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    place = F.row_number().over(Window.partitionBy(*groups, "_stretch").orderBy(*order))
    return ranged.withColumn("_place", place).join(offsets, same).select(
        *rows.columns, (F.col("_place") + F.col("_before")).cast("int").alias(name))
