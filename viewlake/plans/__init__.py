"""Batch jobs: the ingest, silver and gold stages, and the daily run that orchestrates them."""
