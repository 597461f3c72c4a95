"""Video-engagement analytics on Spark: ingest six feeds, model them and report on them."""

__version__ = "0.1.0"
