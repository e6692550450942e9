"""Sources: Parquet table folders, CSV landing files and stored outputs."""

from playmetrics.sources.tables import TableSet, read_table, with_declared_types

__all__ = ["TableSet", "read_table", "with_declared_types"]
