"""End-to-end jobs: publishing staged items, the gated run, incremental restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from playmetrics.operators import enrich

LOAD_TIME = "2024-07-01 06:00:00"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_replaced_dimension_is_measured_anew(spark, tmp_path):
    from playmetrics.operators.joins import measured_bytes
    path = str(tmp_path / "dim")
    spark.range(3).coalesce(1).write.parquet(path)
    small = measured_bytes(spark.read.parquet(path))
    spark.range(9000).coalesce(1).write.mode("overwrite").parquet(path)
    assert measured_bytes(spark.read.parquet(path)) > 100 * small
