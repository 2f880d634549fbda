import math

import pytest
from pyspark.sql import functions as F

from blotter.functions.datetime import parse_occurrence_date, parse_time_of_day, time_period
from blotter.functions.distributions import chi2_sf, f_sf
from blotter.functions.geo import plain_decimal
from blotter.functions.text import clean_category, na_to_null, strip, title_case


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_after_any_non_letter(spark):
    vals = ["O'NEIL", "motor-vehicle theft", "3RD", "THEFT / LARCENY", "a\tb", "café flats", "x", ""]
    assert _one(spark, vals, title_case) == [v.title() for v in vals]


def test_clean_category_fills_unknown(spark):
    vals = [None, "", "  \t ", "  burglary ", " ROBBERY　"]
    assert _one(spark, vals, clean_category) == ["Unknown", "Unknown", "Unknown", "Burglary", "Robbery"]


def test_strip_unicode_white_space(spark):
    vals = [" a ", "\ta b\n", " x ", "y"]
    assert _one(spark, vals, strip) == ["a", "a b", "x", "y"]


def test_missing_tokens_whole_value_only(spark):
    vals = ["NULL", "null", " NULL", "N/A", "n/a", "", "  ", "nan", "NaN", "value", "<NA>", "#N/A N/A"]
    got = _one(spark, vals, na_to_null)
    assert got == [None, None, " NULL", None, None, None, "  ", None, None, "value", None, None]


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29", "2024-02-29"), ("02/28/2021", "2021-02-28"), ("2021-03-01T10:11:12", "2021-03-01"),
    ("2019-11-04 00:00:00", "2019-11-04"), (" 2021-03-01 ", "2021-03-01"), ("2023-02-30", None),
    ("13/45/2021", None), ("not-a-date", None), ("2021-3-1", None), ("", None), (None, None),
])
def test_occurrence_dates(spark, text, expected):
    got = _one(spark, [text], parse_occurrence_date)[0]
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize("text,hms", [
    ("14:46:34", (14, 46, 34)), ("02:51", (2, 51, 0)), ("7:01 PM", (19, 1, 0)), ("12:00 am", (0, 0, 0)),
    ("12:30 PM", (12, 30, 0)), ("7:01:05 pm", (19, 1, 5)), ("2122", (21, 22, 0)), ("0028", (0, 28, 0)),
    ("99:99", None), ("25:10", None), ("unknown", None), ("9:05", None), ("0:30 AM", None), ("2400", None),
])
def test_time_of_day(spark, text, hms):
    got = _one(spark, [text], parse_time_of_day)[0]
    assert (None if got is None else (got.hour, got.minute, got.second)) == hms


def test_time_periods_and_edges(spark):
    hours = [23, 2, 6, 11, 18, 3, 4, 9, 10, 15, 16, 21, 22]
    want = ["Night", "Night", "Morning", "Afternoon", "Evening", "Night", "Morning", "Morning", "Afternoon",
            "Afternoon", "Evening", "Evening", "Night"]
    assert _one(spark, hours, time_period, "int") == want


def test_plain_decimal(spark):
    vals = ["41.5", "-87.9", "+1", " 2.5 ", "37.7d", "1e3", "", "abc", ".5", "5.", None]
    assert _one(spark, vals, plain_decimal) == [41.5, -87.9, 1.0, 2.5, None, None, None, None, None, None, None]


def test_tail_probabilities_match_tables():
    assert chi2_sf(7.815, 3) == pytest.approx(0.05, abs=1e-4)
    assert chi2_sf(3.841, 1) == pytest.approx(0.05, abs=1e-4)
    assert chi2_sf(0.0, 4) == 1.0
    assert f_sf(4.10, 2, 10) == pytest.approx(0.0501, abs=2e-4)
    assert f_sf(3.0, 5, 1000) == pytest.approx(0.0106, abs=5e-4)
    assert math.isclose(chi2_sf(100.0, 2), math.exp(-50.0), rel_tol=1e-9)
