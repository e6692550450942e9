"""Ingestion of stream files as they land: incremental runs and Structured Streaming jobs."""
