"""Gavel: ingest, clean and analyse a real-time feed of auction trades with PySpark."""

__version__ = "0.1.0"
