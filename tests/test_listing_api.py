"""Tests for parsing listings API responses. The malformed responses are synthetic."""

from __future__ import annotations

import json

import pytest

from regionmart.plans.listings import load_responses
from regionmart.sources.listing_api import (
    get_accepted_listings,
    parse_responses,
    rejected_entries,
)
from regionmart.storage.warehouse import Layer
from tests.builders import day, make_response
from tests.support import assert_same_rows, frame


@pytest.mark.parametrize(
    "neighbours", [[], [7], ['{"listing_id": 9}', None, [{"listing_id": 9}]]]
)
def test_type_mismatch_nulls_only_the_affected_field(spark, neighbours):
    valid_entry = {
        "listing_id": 1,
        "region": ' "Ōtā"\n',
        "bedrooms": 3,
        "price": {"method": "asking", "amount": 5 * 10**9},
        "listed_on": "2025-06-01T09:00",
        "agent": {"name": "unknown"},
    }
    entries = [
        valid_entry,
        valid_entry
        | {"bedrooms": "3", "price": {"amount": "on request", "method": "tender"}},
        valid_entry
        | {"region": 7, "bedrooms": 2**31, "price": [1], "listed_on": "2025-02-30"},
        {
            "bedrooms": 3.0,
            "listing_id": 1,
            "price": {"amount": 500000.0, "method": True},
        },
        {"listing_id": 1.0},
        {"listing_id": 2**63},
        *neighbours,
    ]
    parsed_df = parse_responses(
        frame(spark, "listing_responses", [make_response(1, entries)])
    )
    assert_same_rows(
        get_accepted_listings(parsed_df).select(
            "entry_idx",
            "region",
            "bedrooms",
            "price_method",
            "asking_price",
            "listed_on",
        ),
        [
            (0, valid_entry["region"], 3, "asking", 5 * 10**9, day("2025-06-01")),
            (1, valid_entry["region"], None, "tender", None, day("2025-06-01")),
            (2, None, None, None, None, None),
            (3, None, None, None, None, None),
        ],
    )


def test_body_must_be_a_complete_json_object_with_listings_array(spark):
    outcomes = {
        ' {"listings": []}\n': "loaded",
        '{"page": "x", "listings": [7, null, [], {"listing_id": 1}]}': "loaded",
        '{"listings": [7, {"listing_id": 1, "agent": {"a": 1, "a": 2}}]}': "loaded",
        '{"listings": [{"listing_id": 1}]}, {"is_end": true, "end_mark": 0}] junk': "bad_body",
        '{"listings": [{"listing_id": 1}]': "bad_body",
        '{"listings": [{"listing_id": "x"}], "total"': "bad_body",
        '{"listings": []} trailing': "bad_body",
        '{"listings": []}, {"listings": []}': "bad_body",
        '[{"listings": []}]': "bad_body",
        "{'listings': []}": "bad_body",
        '{"listings": {"listing_id": 1}}': "bad_body",
        '{"listings": null}': "bad_body",
        "": "bad_body",
        None: "bad_body",
    }
    df = frame(
        spark,
        "listing_responses",
        [make_response(*page) for page in enumerate(outcomes)],
    )
    parsed_df = parse_responses(df).select("response_id", "outcome").distinct()
    assert_same_rows(parsed_df, enumerate(outcomes.values()))


def test_invalid_pages_and_entries_are_quarantined_once(spark, warehouse):
    page = make_response(1, [{"listing_id": "5"}, {"listing_id": 5}])
    pages = [
        page,
        page,
        make_response(2, [{"listing_id": 6}], status=None),
        make_response(3, "<html>"),
    ]
    for _ in range(2):
        listings_df = load_responses(
            warehouse, frame(spark, "listing_responses", pages)
        )
    assert_same_rows(
        listings_df.select("response_id", "entry_idx", "listing_id"), [(1, 1, 5)]
    )
    quarantine_df = warehouse.read(Layer.AUDIT, "listing_quarantine")
    assert_same_rows(
        quarantine_df.select("response_id", "entry_idx", "reason"),
        [(1, 0, "no_listing_id"), (2, None, "http_error"), (3, None, "bad_body")],
    )


def test_rejected_entries_preserve_original_payload(spark):
    entries = [
        {"listing_id": "A5", "bedrooms": "3+", "agent": {"name": "Ōtā"}},
        7,
        None,
        [1.5],
    ]
    df = frame(
        spark,
        "listing_responses",
        [make_response(1, entries[:1]), make_response(2, entries)],
    )
    rejected = sorted(rejected_entries(parse_responses(df)).collect())
    assert [json.loads(row.payload) for row in rejected] == [entries[0], *entries]
