"""Exceptions that abort a job. Invalid rows are quarantined and never raise an exception."""


class MissingRelationError(LookupError):
    """A required table or column is missing or incomplete."""


class KeyViolationError(RuntimeError):
    """A stored table has a duplicate primary key or references a month not in the dimension."""


class ReconciliationError(RuntimeError):
    """Row counts do not reconcile across the raw table, staging and quarantine."""
