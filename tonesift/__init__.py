"""Collect, clean and classify short user comments with Spark, in batch or streaming mode."""

__version__ = "0.1.0"
