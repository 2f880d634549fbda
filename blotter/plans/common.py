"""Shared inputs of the query plans, plus the same derivations written in portable SQL.

``FEATURES_SQL`` restates the cleaning and feature steps as a chain of SQL
common table expressions over the raw ``incident_reports`` table.  The
test-suite runs it in an independent engine and compares each query's Spark
result with the SQL written on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import CLEAN_COLUMNS, Cleaned, clean_reports
from blotter.operators.features import FEATURE_COLUMNS, add_features
from blotter.schema import NA_TOKENS, REPORT_COLUMNS
from blotter.sinks.materialized import materialized
from blotter.sources.tables import INCIDENT_REPORTS, read_reports, table_path


# Only the detail views, exports and deliveries show these.
DETAIL_COLUMNS = ["description", "victim_name", "reporter_phone"]


def cleaned(spark: SparkSession, data_dir: str, in_place: bool = False) -> Cleaned:
    return clean_reports(read_reports(spark, data_dir), in_place)


def featured_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned incidents with calendar and time-of-day features.

    Built once per version of the raw reports and stored (partitioned by
    year-month); later queries read the stored table, pruning columns and
    months, instead of re-cleaning the raw reports.  ``year_month`` (yyyy-MM) comes
    after the other columns.
    """
    table = materialized(spark, "incident_features", [table_path(data_dir, INCIDENT_REPORTS)],
                         lambda: add_features(cleaned(spark, data_dir, in_place=True).rows), partition_by="year_month",
                         date_col="date", keep_folders=True)
    return table.select(*CLEAN_COLUMNS, *FEATURE_COLUMNS, "year_month")


def featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned incidents with their features, without the month folder."""
    return featured_by_month(spark, data_dir).drop("year_month")


def analysed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned incidents with their features, without free text and personal details.

    Counts, series, maps and clusters read this table.  It is stored once per version
    of the raw reports, each row written where it was read; features are derived on reading.
    """
    table = materialized(spark, "incidents", [table_path(data_dir, INCIDENT_REPORTS)],
                         lambda: cleaned(spark, data_dir, in_place=True).rows.drop(*DETAIL_COLUMNS))
    return add_features(table)


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_NA_LIST = ", ".join(_sql_str(t) for t in NA_TOKENS)
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(lower({expr}), '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda t: upper(t[1]) || t[2:]), '')")


def _clean_cat(c: str) -> str:
    t = _title(_strip(c))
    return f"CASE WHEN {c} IS NULL OR {t} = '' THEN 'Unknown' ELSE {t} END AS {c}"


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA_LIST}) THEN NULL ELSE {c} END AS {c}"


_STRING_COLS = [c for c in REPORT_COLUMNS if c not in ("feed_id", "loaded_at")]
_DS = _strip("date")
_TS = _strip("time")
_T24 = r"^(\d{2}):(\d{2})(?::(\d{2}))?$"
_T12 = r"^(\d{1,2}):(\d{2})(?::(\d{2}))? ([AaPp][Mm])$"
_TC = r"^(\d{2})(\d{2})$"


def _grp(rx: str, i: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({_TS}, '{rx}', {i}), '') AS INTEGER)"


_HOUR = (f"CASE WHEN regexp_matches({_TS}, '{_T24}') THEN {_grp(_T24, 1)} "
         f"WHEN regexp_matches({_TS}, '{_T12}') THEN CASE WHEN {_grp(_T12, 1)} BETWEEN 1 AND 12 THEN "
         f"{_grp(_T12, 1)} % 12 + CASE WHEN lower(regexp_extract({_TS}, '{_T12}', 4)) = 'pm' THEN 12 ELSE 0 END END "
         f"WHEN regexp_matches({_TS}, '{_TC}') THEN {_grp(_TC, 1)} END")
_MIN = (f"CASE WHEN regexp_matches({_TS}, '{_T24}') THEN {_grp(_T24, 2)} "
        f"WHEN regexp_matches({_TS}, '{_T12}') THEN {_grp(_T12, 2)} "
        f"WHEN regexp_matches({_TS}, '{_TC}') THEN {_grp(_TC, 2)} END")
_SEC = (f"COALESCE(CASE WHEN regexp_matches({_TS}, '{_T24}') THEN {_grp(_T24, 3)} "
        f"WHEN regexp_matches({_TS}, '{_T12}') THEN {_grp(_T12, 3)} END, 0)")
_COORD_RX = r"^[+-]?\d+(\.\d+)?$"


def _coord(c: str) -> str:
    return f"CASE WHEN regexp_matches({_strip(c)}, '{_COORD_RX}') THEN TRY_CAST({_strip(c)} AS DOUBLE) END"


# Raw reports -> tokens nulled -> distinct rows with copy counts -> parsed and
# flagged -> cleaned rows -> featured rows.  Views: na, dedup, ann, clean, features.
FEATURES_SQL = f"""
WITH na AS (
  SELECT {", ".join(_na(c) for c in _STRING_COLS)}, feed_id, loaded_at FROM incident_reports
),
dedup AS (
  SELECT *, count(*) AS copies FROM na GROUP BY ALL
),
parsed AS (
  SELECT *,
    (crime_category IS NULL)::INT + (area IS NULL)::INT + (district IS NULL)::INT
      + (location_type IS NULL)::INT + (description IS NULL)::INT AS null_cats,
    CASE
      WHEN regexp_matches({_DS}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({_DS}, '%Y-%m-%d')::DATE
      WHEN regexp_matches({_DS}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN try_strptime({_DS}, '%m/%d/%Y')::DATE
      WHEN regexp_matches({_DS}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}$') THEN try_strptime({_DS}, '%Y-%m-%dT%H:%M:%S')::DATE
      WHEN regexp_matches({_DS}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') THEN try_strptime({_DS}, '%Y-%m-%d %H:%M:%S')::DATE
    END AS day,
    {_HOUR} AS t_h, {_MIN} AS t_m, {_SEC} AS t_s,
    {_coord("latitude")} AS lat, {_coord("longitude")} AS lon
  FROM dedup
),
ann AS (
  SELECT incident_id, date, time, {", ".join(_clean_cat(c) for c in ["crime_category", "area", "district", "location_type", "description"])},
    latitude, longitude, victim_name, reporter_phone, feed_id, loaded_at, copies, null_cats, day, lat, lon,
    (t_h BETWEEN 0 AND 23 AND t_m BETWEEN 0 AND 59 AND t_s BETWEEN 0 AND 59) IS TRUE AS time_ok,
    CASE WHEN (t_h BETWEEN 0 AND 23 AND t_m BETWEEN 0 AND 59 AND t_s BETWEEN 0 AND 59) IS TRUE
         THEN t_h ELSE 0 END AS hh,
    CASE WHEN (t_h BETWEEN 0 AND 23 AND t_m BETWEEN 0 AND 59 AND t_s BETWEEN 0 AND 59) IS TRUE
         THEN t_m ELSE 0 END AS mi,
    CASE WHEN (t_h BETWEEN 0 AND 23 AND t_m BETWEEN 0 AND 59 AND t_s BETWEEN 0 AND 59) IS TRUE
         THEN t_s ELSE 0 END AS ss,
    day IS NOT NULL AS date_ok,
    COALESCE(lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
             AND NOT (lat = 0 AND lon = 0), FALSE) AS coord_ok
  FROM parsed
),
clean AS (
  SELECT incident_id, day AS date, time, day + make_time(hh, mi, ss) AS datetime,
    crime_category, area, district, lat AS latitude, lon AS longitude, location_type, description,
    victim_name, reporter_phone, feed_id, loaded_at
  FROM ann WHERE date_ok AND coord_ok
),
features AS (
  SELECT *, year(datetime)::INT AS year, month(datetime)::INT AS month, monthname(datetime) AS month_name,
    day(datetime)::INT AS day, dayname(datetime) AS day_of_week, (isodow(datetime) - 1)::INT AS day_of_week_num,
    hour(datetime)::INT AS hour, quarter(datetime)::INT AS quarter, isodow(datetime) >= 6 AS is_weekend,
    CASE WHEN hour(datetime) >= 22 OR hour(datetime) < 4 THEN 'Night' WHEN hour(datetime) < 10 THEN 'Morning'
         WHEN hour(datetime) < 16 THEN 'Afternoon' ELSE 'Evening' END AS time_period
  FROM clean
)
"""
