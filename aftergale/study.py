"""Study parameters and constants shared by all jobs."""

STUDY_YEARS = range(2006, 2023)

# Rates are per 1,000 people, using the July population as the mid-year estimate.
RATE_BASE = 1000
MID_YEAR_MONTH = 7

# Sustained wind speed is reported in metres per second and classified in knots.
KNOTS_PER_METRE_PER_SECOND = 1.94384
STORM_KNOTS = 34
TYPHOON_KNOTS = 64
CATEGORY_LIMITS = (STORM_KNOTS, TYPHOON_KNOTS)
CATEGORIES = (
    "Below Tropical Storm",
    "Tropical Storm / Severe Tropical Storm",
    "Typhoon / Super Typhoon",
)
EXPOSED_CATEGORIES = CATEGORIES[1:]

# Exposure is lagged by up to three months. A window of span n covers the current month and the
# n preceding months.
LAGS = (1, 2, 3)
WINDOW_SPANS = (1, 3)

# Death, wind and temperature data use different IDs, so they can only be joined via the unit name.
CODE_PREFIX = "PH"
CODE = "correspondence_code"
NAME = "adm2_name"
UNIT = "adm2_merge_key"
UNIT_MONTH_KEYS = (UNIT, "year", "month")

# Composite key of a reported death count.
REPORT_KEYS = ("adm2", "office_id", "year", "month", "sex", "age_group")

# Names for codes missing from the national register; used when an import has no overrides table.
DEFAULT_OVERRIDES = {
    "153800000": "Maguindanao",
    "137600000": "Fourth District",
    "137500000": "Third District",
    "137400000": "Second District",
    "129800000": "Cotabato City",
}

# Maps register names to boundary names; used when an import has no aliases table.
DEFAULT_ALIASES = {
    "City of Manila": "NCR, City of Manila, First District",
    "Second District": "NCR, Second District",
    "Third District": "NCR, Third District",
    "Fourth District": "NCR, Fourth District",
    "City of Isabela (Not a Province)": "City of Isabela",
    "Davao de Oro": "Compostela Valley",
}
