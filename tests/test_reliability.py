"""Figures on the reliability of feeds, against SQL and on made-up reports."""

import os
from datetime import datetime

import pytest
from oracle import assert_same_rows

from blotter.operators.reliability import feed_reliability
from blotter.plans import cleaning
from blotter.schema import REPORT_COLUMNS
from blotter.streaming.incidents import REPORT_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(cleaning.feed_reliability(spark, folder), folder, cleaning.FEED_RELIABILITY_SQL)


def test_made_up_feeds(spark):
    # Feed 1 has an id with a new spelling and one with a new category; feed 2 has nothing to count over.
    def report(feed, incident, category, day="2024-01-01", latitude="41.5"):
        row = dict.fromkeys(REPORT_COLUMNS) | {"feed_id": feed, "incident_id": incident, "crime_category": category, "date": day, "latitude": latitude, "longitude": latitude and "-87.5", "loaded_at": datetime(2024, 1, 3, 5)}
        return tuple(row[c] for c in REPORT_COLUMNS)

    rows = [report(1, "a", "theft"), report(1, "a", " Theft"), report(1, "b", "theft"), report(1, "b", "fraud", "2024-01-05", "41.6"), report(1, "c", None, "soon", "150"), report(2, None, None, None, None)]
    got = {r.feed_id: tuple(r)[1:] for r in feed_reliability(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()}
    assert got[1] == (5, pytest.approx(52), 20.0, 75.0, 2.0, 2.0, pytest.approx(100 / 3))
    assert got[2] == (1, 100.0, 100.0, None, None, None, None)
