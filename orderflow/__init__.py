"""Streaming and batch analytics for order and payment events, built on PySpark."""

__version__ = "0.1.0"
