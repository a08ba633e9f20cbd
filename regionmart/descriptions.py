"""Column descriptions for the staging views and marts, as published in the catalog."""

_DWELLING_DESCRIPTIONS = {
    "houses": "Stand-alone houses",
    "apartments": "Apartments",
    "retirement_units": "Units in retirement villages",
    "townhouses": "Townhouses, flats and units",
    "all_dwellings": "Dwellings of all types",
}

# Default descriptions by column name. Individual models can override them.
COLUMN_DESCRIPTIONS = {
    "folder_id": "The landing folder; rows of different folders are never combined.",
    "region": "The region's name in upper case, without outer spaces.",
    "period": "The date of the rent reading, mostly a month's end; null if it was unreadable.",
    "date_id": "The month, as the integer yyyymm.",
    "week_start": "The Monday on which the week begins.",
    "year": "The calendar year.",
    "month": "The month of the year, from 1 to 12.",
    "quarter": "The quarter of the year, from 1 to 4.",
    "rental_price_index": "The level of rents, near 1,000 at the start of a series.",
    **dict.fromkeys(
        ("annual_change_pct", "rental_annual_change_pct"),
        "The published yearly change of rents in percent: one figure for all of a region's months.",
    ),
    "rate_date": "The date of the rate reading; null if it was unreadable.",
    "term": "How long the rate is fixed for, or Floating.",
    "rate_pct": "The mortgage rate in percent a year.",
    "series": "The code of the rate series: special, standard or weighted average.",
    "series_label": "The name of the rate series for display.",
    **dict.fromkeys(
        ("one_year_special_rate", "one_year_rate"),
        "The month's special rate for a one-year term, in percent a year.",
    ),
    "consent_year": "The year in which the dwellings were consented.",
    **{
        f"{prefix}{column}": f"{dwelling_type} consented nationally in the year."
        for column, dwelling_type in _DWELLING_DESCRIPTIONS.items()
        for prefix in ("", "annual_consents_")
    },
    "floor_area_000sqm": "The floor area consented in the year, in thousands of square metres.",
    "value_million_nzd": "The value of the work consented in the year, in millions.",
    "affordability_index": "The rent index or asking price divided by the one-year rate.",
    "supply_pressure": "High if rents rise fast while few homes are consented; or Moderate or Low.",
    "num_listings": "The listings seen in the month, each counted once.",
    "avg_asking_price": "The mean of the asking prices above zero.",
    "days_on_market": "The mean number of days from listing to the month's last sighting.",
    "supply_gap": "The region's share of the month's consents, less its listings.",
    "listing_id": "The listing; a home that is listed again gets a new one.",
    "property_type": "The kind of home, such as house, townhouse or apartment.",
    "asking_price": "The price asked, in whole currency units; null if the listing names none.",
    "listed_on": "The day on which the home was listed.",
}


def _describe_columns(columns: str, **overrides: str) -> dict[str, str]:
    return {
        name: overrides.get(name) or COLUMN_DESCRIPTIONS[name]
        for name in columns.split()
    }


_MART_COLUMNS = (
    "region period year month rental_price_index rental_annual_change_pct one_year_special_rate "
    "affordability_index annual_consents_all_dwellings annual_consents_houses "
    "annual_consents_apartments annual_consents_townhouses supply_pressure"
)
_RENT_PER_RATE_DESCRIPTION = (
    "The rent index divided by the one-year rate; null unless that is above zero."
)

# Public columns of each model. Any other columns are for internal bookkeeping.
MODEL_COLUMNS = {
    "stg_building_consents": _describe_columns(
        f"consent_year {' '.join(_DWELLING_DESCRIPTIONS)} floor_area_000sqm value_million_nzd"
    ),
    "stg_rental_index": _describe_columns(
        "region period rental_price_index annual_change_pct"
    ),
    "stg_mortgage_rates": _describe_columns(
        "rate_date term rate_pct series series_label"
    ),
    "mart_affordability": _describe_columns(
        _MART_COLUMNS, affordability_index=_RENT_PER_RATE_DESCRIPTION
    ),
    "mart_affordability_current": _describe_columns(
        f"{_MART_COLUMNS} update_id",
        affordability_index=_RENT_PER_RATE_DESCRIPTION,
        update_id="The update that the row was rebuilt from; null if no release has changed it.",
    ),
    "rental_series": _describe_columns(
        "region date_id period rental_price_index annual_change_pct release_month update_id",
        period="The date of the reading that stands for the month.",
        annual_change_pct="The yearly change of rents in percent, as published with the reading.",
        release_month="The newest release that gave this reading; null if it is the raw table's.",
        update_id="The update that gave this reading; null if it is the raw table's.",
    ),
    "weekly_listings": _describe_columns(
        "listing_id week_start seen_at region property_type asking_price listed_on",
        seen_at="When the listing was last seen in the week, in a snapshot or on an API page.",
        region="The region as the listing spells it; it may be padded, misspelt or null.",
    ),
    "fact_listings_current": _describe_columns(
        "date_id region avg_asking_price num_listings days_on_market"
    ),
}


def column_description(model: str, column: str) -> str | None:
    return MODEL_COLUMNS.get(model, {}).get(column) or COLUMN_DESCRIPTIONS.get(column)
