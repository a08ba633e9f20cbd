"""Query plan tests verifying that cleaning only processes sheets from the selected files."""

from __future__ import annotations

import re

import pytest

from regionmart.ingest.consents import consent_sheet_clean
from regionmart.ingest.rates import (
    rate_sheet_layout,
    rate_sheet_melt,
    series_definitions,
)
from regionmart.ingest.registry import SOURCES
from regionmart.ingest.rents import rental_sheet_melt
from tests.support import get_physical_plan, get_sample_dir

CLEANERS = [
    rate_sheet_melt,
    rate_sheet_layout,
    series_definitions,
    rental_sheet_melt,
    consent_sheet_clean,
    *(source.read for source in SOURCES.values()),
]


def find_operators_above_sheet_scans(node, ancestor: str = "") -> list[str]:
    """Return the nearest ancestor of each sheet rows scan that is not a Project or Filter."""
    operator = node.simpleString(9)
    if operator.startswith("Relation"):
        return [ancestor] * ("cells#" in operator)
    ancestor = ancestor if operator.startswith(("Project", "Filter")) else operator
    children = map(node.children().apply, range(node.children().size()))
    return [
        op
        for child in children
        for op in find_operators_above_sheet_scans(child, ancestor)
    ]


@pytest.mark.parametrize("clean", CLEANERS)
def test_files_are_filtered_before_any_row_is_parsed_or_aggregated(spark, clean):
    plan = clean(spark, get_sample_dir("sf0.01"))._jdf.queryExecution().optimizedPlan()
    operators = find_operators_above_sheet_scans(plan)
    assert 0 < len(operators) < 4
    assert all(op.startswith("Join LeftSemi") for op in operators)


def test_rate_sheet_melt_stays_within_shuffle_limit(spark):
    plan = get_physical_plan(rate_sheet_melt(spark, get_sample_dir("sf0.01")))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= 9
