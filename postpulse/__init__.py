"""Batch and streaming sentiment labelling and metrics for short posts, built on Apache Spark."""

__version__ = "0.1.0"
