"""Canonical incident schema and the fixed vocabularies the jobs rely on.

Everything here is plain data: column lists, token lists, alias tables and
palettes.  The operators import these so that one definition drives both the
Spark jobs and the SQL cross-checks in the test-suite.
"""

from __future__ import annotations

# Columns of a raw report row as delivered (every value text except feed_id, loaded_at).
REPORT_COLUMNS = [
    "incident_id", "date", "time", "crime_category", "area", "district",
    "latitude", "longitude", "location_type", "description",
    "victim_name", "reporter_phone", "feed_id", "loaded_at",
]

# The ten canonical incident fields a feed header can map to, in mapping order.
CANONICAL_FIELDS = [
    "incident_id", "date", "time", "crime_category", "area", "district",
    "latitude", "longitude", "location_type", "description",
]

# Fields whose absence makes a feed unusable for the core analyses.
CRITICAL_FIELDS = ["date", "crime_category", "latitude", "longitude"]

# Descriptive text columns that are trimmed, title-cased and filled with 'Unknown'.
CATEGORICAL_COLUMNS = ["crime_category", "area", "district", "location_type", "description"]

UNKNOWN = "Unknown"

# Missing-value spellings that common open-data CSV readers turn into nulls
# (matched whole, case-sensitive, without trimming).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Aliases per canonical field, in priority order, used by the header mapper.
FIELD_ALIASES = {
    "incident_id": ["incident_id", "id", "case_number", "dr_no", "report_num", "incident_num", "record_id"],
    "date": ["date", "incident_date", "date_occ", "occurred_date", "reported_date", "date_reported", "event_date"],
    "time": ["time", "incident_time", "time_occ", "occurred_time", "reported_time", "event_time"],
    "crime_category": ["crime_category", "crime_type", "primary_type", "offense_type", "offense_description",
                       "type", "crime", "charge_description"],
    "area": ["area", "area_name", "neighborhood", "zone", "ward", "community", "precinct", "borough"],
    "district": ["district", "district_id", "police_district", "sector", "division", "beat"],
    "latitude": ["latitude", "lat", "y_coordinate", "y", "location_latitude", "lat_deg"],
    "longitude": ["longitude", "lon", "long", "x_coordinate", "x", "location_longitude", "lon_deg"],
    "location_type": ["location_type", "premise_desc", "location_description", "premise", "place_type", "venue"],
    "description": ["description", "narrative", "offense_details", "summary", "notes"],
}

# Column names that denote personal data (whole normalised name must match).
PII_KEYWORDS = [
    "name", "victim_name", "first_name", "last_name", "phone", "phone_number",
    "ssn", "social_security", "sin", "aadhaar", "driver_license", "dl_num",
    "email", "address", "street_address", "home_address", "dob", "birth_date",
    "officer_name", "suspect_name", "witness_name",
]

# Accepted occurrence-date layouts: (Spark datetime pattern, whole-match regex).
DATE_FORMATS = [
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("MM/dd/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
]

# Accepted time-of-day layouts: (Spark datetime pattern, whole-match regex of its shape).
TIME_FORMATS = [
    ("HH:mm:ss", r"^\d{2}:\d{2}:\d{2}$"),
    ("HH:mm", r"^\d{2}:\d{2}$"),
    ("h:mm a", r"^\d{1,2}:\d{2} [AaPp][Mm]$"),
    ("h:mm:ss a", r"^\d{1,2}:\d{2}:\d{2} [AaPp][Mm]$"),
    ("HHmm", r"^\d{4}$"),
]

# Time periods of the day by hour: Night 22-3, Morning 4-9, Afternoon 10-15, Evening 16-21.
TIME_PERIODS = ["Night", "Morning", "Afternoon", "Evening"]

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Map marker colour per cleaned category; anything else gets DEFAULT_MARKER_COLOR.
CATEGORY_COLORS = {
    "Theft / Larceny": "#2563EB",
    "Burglary": "#D97706",
    "Assault": "#DC2626",
    "Motor Vehicle Theft": "#7C3AED",
    "Vandalism": "#059669",
    "Public Disorder": "#DB2777",
    "Robbery": "#B91C1C",
    "Fraud": "#4B5563",
    "Narcotics": "#0891B2",
}
DEFAULT_MARKER_COLOR = "#3B82F6"

# Hotspot palette, indexed by cluster_id mod 15; noise points are drawn in NOISE_COLOR.
CLUSTER_PALETTE = [
    "#EF4444", "#3B82F6", "#10B981", "#F59E0B", "#8B5CF6", "#EC4899", "#06B6D4", "#F97316",
    "#84CC16", "#6366F1", "#14B8A6", "#E11D48", "#A855F7", "#D97706", "#059669",
]
NOISE_COLOR = "#64748B"

# Fallback map centre when there is no located incident (San Francisco city hall area).
DEFAULT_CENTER = (37.7749, -122.4194)

# Census profile used for areas that have no row in the area profile table.
DEFAULT_PROFILE = {"population": 45000, "median_income": 75000.0, "unemployment_rate": 5.5, "poverty_rate": 12.0}

# Mean Earth radius in km used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0088

# Weights of the five quality pillars in the overall score.
QUALITY_WEIGHTS = {"completeness": 0.30, "uniqueness": 0.20, "validity": 0.25, "consistency": 0.15, "coverage": 0.10}

# Columns of the stored incident table.
STORED_COLUMNS = ["incident_id", "date", "time", "crime_category", "area", "latitude", "longitude", "location_type"]
