"""Lakehouse ELT for a movie catalogue and its ratings, as Spark jobs."""

__version__ = "0.1.0"
