"""Social post pipelines: CSV and JSON ingestion into a keyed table, aggregation and search."""
