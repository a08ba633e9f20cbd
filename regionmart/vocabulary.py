"""Domain names and codes that must match the source data and downstream warehouse consumers."""

# Values of the `source` column of landed and uploaded workbooks.
CONSENTS = "building_consents"
RENTS = "hud_rental_index"
RATES = "mortgage_rates"

# Mortgage-rate series and their display labels.
SPECIAL_SERIES = "mortgage_special_rates"
STANDARD_SERIES = "mortgage_standard_rates"
WEIGHTED_SERIES = "mortgage_weighted_avg"
SERIES_LABELS = {
    SPECIAL_SERIES: "Special (Discounted)",
    STANDARD_SERIES: "Standard (Carded)",
    WEIGHTED_SERIES: "Weighted Average",
}

# The standard mortgage terms, shortest first.
TERMS = (
    "Floating",
    "6 months",
    "1 year",
    "18 months",
    "2 years",
    "3 years",
    "4 years",
    "5 years",
)

# The rate that affordability is measured against.
BENCHMARK_TERM = "1 year"
BENCHMARK_SERIES = SPECIAL_SERIES

# Dwelling types that consents are counted by; `all_dwellings` is their published total.
DWELLING_TYPES = ("houses", "apartments", "retirement_units", "townhouses")

# Supply-pressure bands, highest first.
HIGH_PRESSURE = "High Pressure"
MODERATE_PRESSURE = "Moderate Pressure"
LOW_PRESSURE = "Low Pressure"
PRESSURE_BANDS = (HIGH_PRESSURE, MODERATE_PRESSURE, LOW_PRESSURE)

# Valid year range for a consents period; other numbers in that column are invalid.
FIRST_YEAR = 2001
LAST_YEAR = 2099
