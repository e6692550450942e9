"""Checks on the expected and landed input files.

These work on the file manifest and the landing listing, one row per file,
so they stay small however many plays the files hold. Every problem is
reported (not just the first); a job then fails after reporting.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.parsing import header_names
from playmetrics.schemas import REQUIRED_PLAY_COLUMNS

log = logging.getLogger(__name__)


class InputCheckFailed(RuntimeError):
    """Raised after a check has reported problems with the input files."""


def _missing_names(required: Column, header_line: Column) -> Column:
    """Names of ``required`` (in its order, once each) absent from the header."""
    names = F.coalesce(header_names(header_line), F.array().cast("array<string>"))
    return F.array_distinct(F.filter(required, lambda name: ~F.array_contains(names, name)))


def _landed(landing: DataFrame) -> DataFrame:
    return landing.select("path", "size_bytes", "header_line", "modified_at")


def manifest_audit(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Every expected file that has not landed ('missing') or landed empty ('empty')."""
    joined = manifest.select("path", "kind").join(_landed(landing), "path", "left")
    problem = (F.when(F.col("size_bytes").isNull(), F.lit("missing"))
               .when(F.col("size_bytes") == 0, F.lit("empty")))
    return (joined.select("path", "kind", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def landed_expected_files(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Manifest rows whose file has landed with at least one byte, with its listing."""
    return (manifest.join(_landed(landing), "path", "inner")
            .where(F.col("size_bytes") > 0))


def header_audit(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per (landed non-empty expected file, required column missing from its header)."""
    files = landed_expected_files(manifest, landing)
    return (files.select("path", "kind",
                         F.explode(_missing_names(F.col("required_columns"),
                                                  F.col("header_line"))).alias("column_name")))


def batch_gate(manifest: DataFrame, landing: DataFrame,
               required: tuple[str, ...] = REQUIRED_PLAY_COLUMNS) -> DataFrame:
    """Which landed, non-empty stream files the daily job processes.

    A file whose header lacks one of ``required`` is not accepted; the other
    files go on. ``missing_columns`` lists the absent names in ``required`` order.
    """
    files = landed_expected_files(manifest.where(F.col("kind") == "streams"), landing)
    wanted = F.array(*[F.lit(c) for c in required])
    missing = _missing_names(wanted, F.col("header_line"))
    return files.select("path", F.col("batch_no").cast("int").alias("batch_no"),
                        (F.size(missing) == 0).alias("accepted"),
                        missing.alias("missing_columns"))


def accepted_files(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Paths (with batch_no) of the stream files the daily job processes."""
    return batch_gate(manifest, landing).where("accepted").select("path", "batch_no")


def file_status(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per expected file: 'missing', 'empty', 'bad_header' or 'ok'.

    ``missing_columns`` lists the required names absent from the header in
    ``required_columns`` order, and is empty unless the status is 'bad_header'.
    """
    joined = manifest.select("path", "kind", "required_columns").join(
        _landed(landing), "path", "left")
    missing = _missing_names(F.col("required_columns"), F.col("header_line"))
    status = (F.when(F.col("size_bytes").isNull(), F.lit("missing"))
              .when(F.col("size_bytes") == 0, F.lit("empty"))
              .when(F.size(missing) > 0, F.lit("bad_header"))
              .otherwise(F.lit("ok")))
    return (joined.select("path", "kind", status.alias("status"), missing.alias("_missing"))
            .select("path", "kind", "status",
                    F.when(F.col("status") == "bad_header", F.col("_missing"))
                    .otherwise(F.array().cast("array<string>")).alias("missing_columns")))


def fail_on_rows(report: DataFrame, what: str) -> None:
    """Log every row of a (small, per-file) problem report, then raise if there was any."""
    problems = report.collect()
    for row in problems:
        log.error("%s: %s", what, row.asDict())
    if problems:
        raise InputCheckFailed(f"{what}: {len(problems)} problem(s), first: {problems[0].asDict()}")


def warn_skipped(gate: DataFrame) -> list[str]:
    """Log a warning for each stream file the gate skips; return their paths."""
    skipped = gate.where(~F.col("accepted")).select("path", "missing_columns").collect()
    for row in skipped:
        log.warning("skipping %s: header lacks %s", row.path, list(row.missing_columns))
    return [row.path for row in skipped]
