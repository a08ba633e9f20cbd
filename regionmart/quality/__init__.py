"""Declarative data quality tests and reports for diagnosing failures."""
