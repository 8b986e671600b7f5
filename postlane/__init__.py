"""Ingest, clean and serve social media posts with Spark, in batch and streaming modes."""

__version__ = "0.2.0"
