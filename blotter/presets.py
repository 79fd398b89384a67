"""Default settings of the incident analysis.

Every operator takes these as overridable arguments; this module only holds
the values the analysis uses by default.
"""

from __future__ import annotations

# Columns the cleaning job removes before looking for incomplete rows.
DROPPED_COLUMNS = (
    "case_number",
    "ward",
    "community_area",
    "fbi_code",
    "x_coordinate",
    "y_coordinate",
)

# Row key of the raw export; dropped after the duplicate check.
ID_COLUMN = "id"

# Category spellings unified by the cleaning job (exact, case- and
# space-sensitive match), old spelling -> new spelling.
CATEGORY_RECODE = {
    "NON-CRIMINAL (SUBJECT SPECIFIED)": "NON-CRIMINAL",
    "NON - CRIMINAL": "NON-CRIMINAL",
    "CRIM SEXUAL ASSAULT": "CRIMINAL SEXUAL ASSAULT",
}

# Area codes stored as text after cleaning.
TEXT_CODE_COLUMNS = ("district", "beat")

# Occurrence text format of the export (12-hour clock, no zone).
EXPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Parts of the day: (lowest hour, highest hour, label), tested as
# low < hour <= high.  Hours that fall in no bin (20-23, 0 and null) take
# FALLBACK_PERIOD; the midnight hour therefore lands in the evening bin.
DAY_PERIOD_BINS = (
    (0, 5, "Wee Hours(0-5)"),
    (5, 8, "Morning(6-8)"),
    (8, 11, "Forenoon(9-11)"),
    (11, 13, "Noon(12-13)"),
    (13, 16, "Afternoon(14-16)"),
    (16, 19, "Nightfull(17-19)"),
)
FALLBACK_PERIOD = "Evening(20-24)"

# Column names of the category-by-period matrix, in label order.
PERIOD_COLUMNS = (
    ("wee_hours", "Wee Hours(0-5)"),
    ("morning", "Morning(6-8)"),
    ("forenoon", "Forenoon(9-11)"),
    ("noon", "Noon(12-13)"),
    ("afternoon", "Afternoon(14-16)"),
    ("nightfull", "Nightfull(17-19)"),
    ("evening", "Evening(20-24)"),
)

# Quartile band labels, lowest first.
QUARTILE_BANDS = ("Bottom Quartile", "Second Quartile", "Third Quartile", "Top Quartile")

# Rank error of the quartile sketch.  Tighter than the 0.01 of the original
# analysis so that cut points are exact observed counts for small tables.
QUARTILE_RELATIVE_ERROR = 0.0001

# Kernel density over years: bandwidth factor and grid size.
DENSITY_BANDWIDTH_FACTOR = 0.8
DENSITY_GRID_POINTS = 200
DENSITY_CUT = 3.0

# Heat-map grid cell in degrees.
GEO_CELL_DEGREES = 0.05

# Classifier settings.
SPLIT_SEED = 42
TRAIN_FRACTION_TENTHS = 8
SHARD_ROW_CAP = 10_000
SHARD_FILE_PATTERN = r"part-\d"
FOREST_NUM_TREES = 50
FOREST_MAX_DEPTH = 15
FOREST_SEED = 42
MODEL_CATEGORICAL = ("primary_type", "location")
MODEL_CALENDAR = ("year", "month", "day_of_week", "hour")

# Number of score thresholds of the binned AUC.
AUC_CUTS = 200
