"""Idempotent batch jobs that load, build and update warehouse tables."""
