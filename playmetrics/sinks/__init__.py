"""Sinks: Parquet outputs of the daily job and versioned serving stores."""

from playmetrics.sinks.parquet import (
    read_day,
    read_enriched,
    write_enriched,
    write_table,
)

__all__ = ["read_day", "read_enriched", "write_enriched", "write_table"]
