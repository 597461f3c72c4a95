"""Data quality checks for the feeds, and reconciliation between layers."""
