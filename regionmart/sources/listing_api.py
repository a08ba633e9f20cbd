"""Parse listings API pages into typed rows. A malformed field doesn't fail its listing or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

from regionmart.functions.text import as_date
from regionmart.operators.columns import conform_to_schema

LOADED = "loaded"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
NO_LISTING_ID = "no_listing_id"

# Text fields are parsed as variants, because a string field would coerce any JSON value to text.
ENTRY_TYPE = (
    "struct<listing_id bigint, region variant, property_type variant, bedrooms int, "
    "floor_area_sqm int, price struct<method variant, amount bigint>, listed_on variant, "
    "headline variant>"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

LISTING_SCHEMA = (
    "response_id bigint, entry_idx int, fetched_at timestamp_ntz, listing_id bigint, "
    "region string, property_type string, bedrooms int, floor_area_sqm int, price_method string, "
    "asking_price bigint, listed_on date, headline string"
)
REJECT_SCHEMA = (
    "response_id bigint, entry_idx int, fetched_at timestamp_ntz, http_status int, reason string, "
    "payload string"
)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Explode each response into one row per entry, or one with a null `entry_idx` if it has none.

    `outcome`, `page` and `total` are response-level fields. `reason` and `payload` are populated on
    rejected rows. Responses should be deduplicated first.
    """
    typed_page = _extract_page("typed")
    raw_page = _extract_page("plain")
    is_ok = col("http_status").eqNullSafe(200)
    all_have_ids = forall(
        typed_page["listings"], lambda entry: entry["listing_id"].isNotNull()
    )
    # A non-object entry fails the typed parse of the whole page, and an entry without an id is
    # rejected with its raw JSON. Split such pages into per-entry strings and apply the same schema.
    pages_df = (
        responses_df.withColumn("end_mark", xxhash64("body"))
        .withColumn("typed", when(is_ok, _parse_body(ENTRY_TYPE)))
        .withColumn(
            "plain", when(is_ok & ~all_have_ids.eqNullSafe(True), _parse_body("string"))
        )
        .withColumn(
            "listings",
            coalesce(
                typed_page["listings"], transform(raw_page["listings"], _parse_entry)
            ),
        )
    )
    outcome = (
        when(~is_ok, HTTP_ERROR).when(isnull("listings"), BAD_BODY).otherwise(LOADED)
    )
    entries_df = pages_df.select(
        "response_id",
        "fetched_at",
        "http_status",
        "listings",
        raw_page["listings"].alias("texts"),
        *(
            coalesce(typed_page[name], raw_page[name]).alias(name)
            for name in ("page", "total")
        ),
        outcome.alias("outcome"),
        when(isnull("listings"), col("body")).alias("body"),
    ).select("*", posexplode_outer("listings").alias("entry_idx", "entry"))

    is_missing_id = isnotnull("entry_idx") & isnull("entry.listing_id")
    entry_json = coalesce(get("texts", "entry_idx"), lit("null"))
    page_error = nullif("outcome", lit(LOADED))
    return entries_df.select(
        "response_id",
        "entry_idx",
        "fetched_at",
        "http_status",
        "page",
        "total",
        "outcome",
        when(is_missing_id, NO_LISTING_ID).otherwise(page_error).alias("reason"),
        when(is_missing_id, entry_json).otherwise(col("body")).alias("payload"),
        "entry.listing_id",
        _variant_to_string("entry.region").alias("region"),
        _variant_to_string("entry.property_type").alias("property_type"),
        "entry.bedrooms",
        "entry.floor_area_sqm",
        _variant_to_string("entry.price.method").alias("price_method"),
        col("entry.price.amount").alias("asking_price"),
        _variant_to_string("entry.listed_on").alias("listed_on"),
        _variant_to_string("entry.headline").alias("headline"),
    ).withColumn("listed_on", as_date("listed_on"))


def get_accepted_listings(entries_df: DataFrame) -> DataFrame:
    return conform_to_schema(entries_df.where("listing_id IS NOT NULL"), LISTING_SCHEMA)


def rejected_entries(entries_df: DataFrame) -> DataFrame:
    """Return failed responses with their bodies, and entries missing an id with their raw JSON."""
    return conform_to_schema(entries_df.where("reason IS NOT NULL"), REJECT_SCHEMA)


def _parse_body(entry_type: str) -> Column:
    """Parse the body with a sentinel appended, to detect trailing text that `from_json` ignores.

    The sentinel is the body's hash, so a body cannot spoof it.
    """
    wrapped_body = concat(
        lit("["), "body", format_string(',{"end_mark":%s}]', "end_mark")
    )
    fields = f"page bigint, total bigint, listings array<{entry_type}>, end_mark bigint"
    return from_json(wrapped_body, f"array<struct<{fields}>>", STRICT_JSON)


def _extract_page(parsed_col: str) -> Column:
    is_valid = (size(parsed_col) == 2) & (
        get(parsed_col, 1)["end_mark"] == col("end_mark")
    )
    return when(is_valid, get(parsed_col, 0))


def _parse_entry(text: Column, place: Column) -> Column:
    # A string-encoded object has the same text as a real one, so check the body to tell them apart.
    json_path = format_string("$.listings[%s].listing_id", place)
    is_object = call_function("get_json_object", col("body"), json_path).isNotNull()
    return when(is_object, from_json(text, ENTRY_TYPE, STRICT_JSON))


def _variant_to_string(field: str) -> Column:
    return when(schema_of_variant(field) == "STRING", col(field).cast("string"))
