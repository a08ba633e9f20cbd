"""Spark jobs that transform raw housing-market workbooks and listing feeds into tested marts."""

__version__ = "0.1.0"
