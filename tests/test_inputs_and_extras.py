import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from blotter.operators.privacy import suppress_pii
from blotter.operators.series import zero_filled_counts
from blotter.sinks import store as S
from blotter.sinks.report import render_markdown
from blotter.sources.csv_files import load_csv
from blotter.sources.feeds import map_headers


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_load_csv_latin1_mapping_and_pii(spark):
    folder = tempfile.mkdtemp(prefix="blotter-csv-")
    # Made-up delivery for the test: Latin-1 bytes, a quoted comma, a missing-value token and a personal-data column.
    text = ('Date_Occurred,Offense_Type,Area_Name,LAT,LON,Victim Name\n'
            '2024-01-02,THEFT,"Café, North",41.2,-87.9,Subject A\n'
            '2024-01-03,N/A,South,41.3,-87.8,\n')
    _write(os.path.join(folder, "a.csv"), text.encode("latin-1"))
    got = load_csv(spark, folder)
    assert got.encoding == "latin-1" and got.missing_critical == [] and got.pii_columns == ["Victim Name"]
    assert got.mapping == {"date": "Date_Occurred", "crime_category": "Offense_Type", "area": "Area_Name",
                           "latitude": "LAT", "longitude": "LON"}
    rows = sorted(got.reports.select("date", "crime_category", "area").collect())
    assert [tuple(r) for r in rows] == [("2024-01-02", "THEFT", "Café, North"), ("2024-01-03", None, "South")]
    forced = load_csv(spark, folder, encoding="latin-1", overrides={"area": None})
    assert "area" not in forced.mapping and "Area_Name" in forced.reports.columns


def test_strict_mapping_ignores_short_aliases():
    heads = [(1, "Index"), (2, "Sky"), (3, "Date")]
    loose = {f: h for f, h, _, _ in map_headers(heads)}
    strict = {f: h for f, h, _, _ in map_headers(heads, strict=True)}
    assert loose["latitude"] == "Sky" and strict["latitude"] is None and strict["date"] == "Date"


def test_pii_mask_keeps_rows(spark):
    df = spark.createDataFrame([("a", "Jo"), ("b", None)], "incident_id string, victim_name string")
    masked = suppress_pii(df, "mask").collect()
    assert [r.incident_id for r in masked] == ["a", "b"] and masked[1].victim_name is None
    assert len(masked[0].victim_name) == 64 and masked[0].victim_name != "Jo"
    assert suppress_pii(df).columns == ["incident_id"]


def test_hourly_series(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 1, 10),), (datetime(2024, 1, 1, 1, 50),), (datetime(2024, 1, 1, 4, 0),)],
                               "datetime timestamp_ntz")
    got = [(r.period.hour, r.incident_count) for r in zero_filled_counts(df, [], "h", date_col="datetime").orderBy("period").collect()]
    assert got == [(1, 2), (2, 0), (3, 0), (4, 1)]


def test_initialize_tables_once(spark):
    root = tempfile.mkdtemp(prefix="blotter-init-")
    assert S.initialize_tables(spark, root) == ["incidents", "data_quality", "forecasts"]
    assert S.initialize_tables(spark, root) == []
    assert S.read_incidents(spark, root).count() == 0


def test_report_markdown(spark):
    rows = [("kpi", 1, None, "total_incidents", "10"), ("quality", 1, None, "overall", "97.50"),
            ("top_category", 1, "Theft", "incident_count", "6"), ("top_category", 1, "Theft", "pct", "60.00"),
            ("hotspot", 1, "Hotspot 1", "incident_count", "4")]
    text = render_markdown(spark.createDataFrame(rows, "section string, rank int, item string, metric string, value string"))
    assert "- total incidents: 10" in text and "1. Theft (incident count 6, pct 60.00)" in text
    assert text.index("Headline figures") < text.index("Top hotspots") < text.index("Caveats")
