"""Parquet tables, the layered warehouse and the cluster's shared working directory."""
