"""Ingestion from the statistics service: request planning, execution and response parsing."""
