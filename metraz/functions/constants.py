"""Fixed values of the housing model: member labels, thresholds, colours and defaults."""

from __future__ import annotations

# Member label that the source uses for "all markets" and "all sizes".
TOTAL = "total"
# Market members of the source cube.
MARKET_PRIMARY = "primary"
MARKET_SECONDARY = "secondary"

# Display order of the size bands; any other label sorts as 9.
SIZE_BAND_ORDER = {
    "total": 1,
    "up to 40 m2": 2,
    "40.1 to 60 m2": 3,
    "60.1 to 80 m2": 4,
    "over 80 m2": 5,
}
UNKNOWN_SIZE_ORDER = 9

# Variable categories feeding the market fact; every other non-null category feeds context.
MARKET_CATEGORIES = ("prices", "transactions")

# Measure columns of the two facts, with their stored types.
MARKET_MEASURES = {
    "median_price_sqm": "decimal(12,2)",
    "avg_price_sqm": "decimal(12,2)",
    "avg_dwelling_price": "decimal(14,2)",
    "dwellings_sold": "int",
    "floor_area_sold": "decimal(14,2)",
}
CONTEXT_MEASURES = {
    "avg_gross_salary": "decimal(12,2)",
    "population": "int",
    "dwellings_completed": "int",
    "floor_area_completed": "decimal(14,2)",
    "dwellings_per_1000": "decimal(10,2)",
    "persons_per_dwelling": "decimal(10,2)",
    "floor_area_per_person": "decimal(10,2)",
}

# Reliability bands by number of sales: (key, label, min, max).
RELIABILITY_BANDS = [
    (1, "unknown", None, None),
    (2, "low", 1, 9),
    (3, "medium", 10, 49),
    (4, "high", 50, None),
]
RELIABILITY_MEDIUM_FROM = 10
RELIABILITY_HIGH_FROM = 50
SMALL_SAMPLE_BELOW = 10

# County numbers (characters 8-9 of a code) from this value on are city counties.
CITY_COUNTY_MIN_DIGITS = 61

# Statuses whose zero is a genuine figure, and the status name of a real value.
TRUE_ZERO_STATUSES = (94, 98)
VALUE_STATUS_NAME = "value"

# Calendar and base year of the analytics.
CALENDAR_START = "2010-01-01"
CALENDAR_END = "2025-12-31"
BASE_YEAR = 2010
FIRST_DATA_YEAR = 2010
DEFAULT_REPORT_YEAR = 2024
DEFAULT_AS_OF = "2022-06-30"
# Default clock of the audit and seeding jobs, as a UTC instant.
DEFAULT_NOW = "2026-01-01T00:00:00Z"

# Mortgage defaults: base rate, loan term in years and dwelling area in m2.
DEFAULT_RATE = 0.0575
DEFAULT_LOAN_YEARS = 25
DEFAULT_FLOOR_AREA = 50

# Credit parameter names that the measures read.
PARAM_NET_TO_GROSS = "net_to_gross"
PARAM_BANK_MARGIN = "bank_margin"
PARAM_MIN_DOWN_PAYMENT = "min_down_payment"

# Payment-to-income bands and their colours.
PTI_HIGH = 0.50
PTI_MID = 0.35
COLOUR_BAND_HIGH = "#D1495B"
COLOUR_BAND_MID = "#E08A3C"
COLOUR_BAND_LOW = "#3BA99C"
# Rank colours: small samples and the middle band of years of work.
COLOUR_SMALL_SAMPLE = "#5A6472"
COLOUR_WORK_MID = "#E8C547"
YEARS_OF_WORK_HIGH = 10
YEARS_OF_WORK_LOW = 5

# Scenario grids as (first, last, step); rates and shares are fractions.
RATE_GRID = (0.0, 0.12, 0.0025)
DOWN_PAYMENT_GRID = (0.10, 0.50, 0.05)
LOAN_YEARS_GRID = (15, 35, 5)
FLOOR_AREA_GRID = (25, 120, 5)
RATE_AXIS = (0.0, 0.12, 0.0005)

# Rules that tag raw API variables: by subject id, then by variable id.
SUBJECT_RULES = [
    ("K1101", "prices", "median_price_sqm"),
    ("K1102", "prices", "avg_price_sqm"),
    ("K1103", "prices", "avg_dwelling_price"),
    ("K1104", "transactions", "dwellings_sold"),
    ("K1105", "transactions", "floor_area_sold"),
]
VARIABLE_RULES = [
    (845101, "income", "avg_gross_salary"),
    (845102, "demography", "population"),
    (845103, "supply", "dwellings_completed"),
    (845104, "supply", "floor_area_completed"),
    (845105, "housing_stock", "dwellings_per_1000"),
    (845106, "housing_stock", "persons_per_dwelling"),
    (845107, "housing_stock", "floor_area_per_person"),
]
CATALOG_NAME_MAX = 400
CATALOG_UNIT_LEVEL = 5
