import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean_incidents
from blotter.operators.features import add_features
from blotter.plans.common import cleaned
from blotter.schema import REPORT_COLUMNS
from blotter.sinks import store as S
from blotter.streaming import incidents as ST


def _root():
    return tempfile.mkdtemp(prefix="blotter-store-")


def test_incident_table_replaced_and_eight_columns(spark, sf0001):
    root = _root()
    rows = cleaned(spark, sf0001).rows
    S.write_incidents(rows, root)
    first = sorted(map(tuple, S.read_incidents(spark, root).collect()))
    path = S.write_incidents(rows, root)
    again = S.read_incidents(spark, root)
    assert again.columns == ["incident_id", "date", "time", "crime_category", "area", "latitude", "longitude",
                             "location_type"]
    assert sorted(map(tuple, again.collect())) == first and len(first) == rows.count()
    months = [d for d in os.listdir(path) if d.startswith("year_month=")]
    assert len(months) > 12


def test_refresh_flags_personal_data_and_returns_the_audit(spark, sf0001):
    from blotter.plans import cleaning, storage
    from blotter.session import warehouse_dir
    from blotter.sinks.versions import current_version

    assert storage.incident_refresh(spark, sf0001).first() == cleaning.clean_audit(spark, sf0001).first()
    flagged = spark.read.parquet(current_version(spark, os.path.join(warehouse_dir(spark), "incident_personal_data")))
    assert [r.column_name for r in flagged.collect()] == ["victim_name"]


def test_quality_log_appends(spark):
    root = _root()
    m = spark.createDataFrame([("completeness", 99.2), ("validity", 98.5)], "metric string, value double")
    a = S.append_quality(m, root, datetime(2024, 1, 1))
    b = S.append_quality(m, root, datetime(2024, 1, 2))
    assert a.count() == 2 and b.count() == 2
    assert spark.read.parquet(os.path.join(root, S.DATA_QUALITY)).count() == 4


def test_forecast_log_defaults(spark):
    root = _root()
    recs = spark.createDataFrame([(None, "2024-01-01", 3.0, None)], "area string, period string, actual double, forecast double")
    r = S.append_forecasts(recs, root, datetime(2024, 1, 1)).first()
    assert (r.area, r.crime_category, r.forecast, r.lower_bound) == ("All Areas", "All Categories", 0.0, None)
    empty = recs.limit(0)
    assert S.append_forecasts(empty, root, datetime(2024, 1, 2)).count() == 0


def _read_text_csv(folder):
    import csv
    import glob

    header, rows = None, []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as fh:
            r = list(csv.reader(fh))
        if r:
            header = r[0]
            rows += [tuple(x) for x in r[1:]]
    return header, rows


def test_csv_export_round_trip(spark, sf0001):
    # Made-up awkward texts for the test: commas, quotes, a line break and an empty string.
    extra = spark.createDataFrame([("a,b", 'say "hi"', "two\nlines", "", None)], "w string, x string, y string, z string, n string")
    folder = os.path.join(_root(), "export")
    assert S.export_csv(extra, folder) == 1
    header, rows = _read_text_csv(folder)
    assert header == ["w", "x", "y", "z", "n"] and rows == [("a,b", 'say "hi"', "two\nlines", "", "")]
    feats = add_features(cleaned(spark, sf0001).rows)
    folder2 = os.path.join(_root(), "export2")
    assert S.export_csv(feats, folder2) == feats.count()
    header, rows = _read_text_csv(folder2)
    want = [tuple("" if v is None else (str(v).lower() if isinstance(v, bool) else str(v)) for v in r)
            for r in feats.select([F.col(c).cast("string").alias(c) for c in feats.columns]).collect()]
    assert header == feats.columns and sorted(rows) == sorted(want)


def test_only_select_statements(spark, sf0001):
    root = _root()
    S.write_incidents(cleaned(spark, sf0001).rows, root)
    assert S.run_select(spark, root, "SELECT count(*) AS n FROM incidents").first().n > 0
    for bad in ["DROP TABLE incidents", "SELECT 1; DROP TABLE incidents", "INSERT INTO incidents SELECT * FROM incidents"]:
        with pytest.raises(ValueError):
            S.run_select(spark, root, bad)


def test_version_upsert_is_idempotent(spark, sf0001):
    from blotter.operators.versions import latest_versions
    from blotter.sources.tables import read_reports

    root = _root()
    raw = read_reports(spark, sf0001)
    first = sorted(map(tuple, S.upsert_versions(raw, root).collect()))
    second = sorted(map(tuple, S.upsert_versions(raw, root).collect()))
    assert first == second == sorted(map(tuple, latest_versions(raw).collect()))


def _made_up_reports(spark):
    # Made-up report rows for the test: an exact re-delivery split across arrivals,
    # a report loaded months late, a bad date, bad coordinates, and weeks out of load
    # order one more re-delivery and one new report.
    base = dict(incident_id="T-1", date="2024-01-05", time="10:00", crime_category="theft", area=" oak park",
                district="1", latitude="41.2", longitude="-87.9", location_type=None, description=None,
                victim_name=None, reporter_phone=None, feed_id=1, loaded_at=datetime(2024, 1, 6, 8, 0))
    rows = [
        [base, dict(base, incident_id="T-2", time="7:15 PM", loaded_at=datetime(2024, 1, 6, 9, 0))],
        [dict(base), dict(base, incident_id="T-3", date="2023-02-30", loaded_at=datetime(2024, 2, 1))],
        [dict(base, incident_id="T-4", date="2023-06-01", latitude="0", longitude="0", loaded_at=datetime(2024, 3, 1)),
         dict(base, incident_id="T-5", date="2023-06-02", loaded_at=datetime(2024, 3, 2)),
         dict(base), dict(base, incident_id="T-6", loaded_at=datetime(2024, 1, 7))],
    ]
    schema = ST.REPORT_SCHEMA
    return [spark.createDataFrame([tuple(r[c] for c in REPORT_COLUMNS) for r in batch], schema) for batch in rows]


def test_stream_clean_equals_batch_and_survives_restart(spark):
    base = _root()
    landing, out, counts, ckpt = (os.path.join(base, x) for x in ("landing", "out", "counts", "ckpt"))
    batches = _made_up_reports(spark)
    for i, b in enumerate(batches[:2]):
        b.coalesce(1).write.parquet(os.path.join(landing, f"a{i}"))
    glob = os.path.join(landing, "a*")
    ST.start_clean_ingest(spark, glob, out, counts, ckpt, files_per_batch=1).awaitTermination()
    batches[2].coalesce(1).write.parquet(os.path.join(landing, "a2"))
    ST.start_clean_ingest(spark, glob, out, counts, ckpt, files_per_batch=1).awaitTermination()
    ST.start_clean_ingest(spark, glob, out, counts, ckpt, files_per_batch=1).awaitTermination()
    got = ST.read_clean_table(spark, out)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = clean_incidents(everything)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 4
    assert ST.read_drop_counts(spark, counts).first().asDict() == {
        "duplicates_removed": 2, "invalid_dates_removed": 1, "invalid_coords_removed": 1, "rows_kept": 4}


def test_reports_a_microsecond_apart_are_both_kept(spark):
    base = _root()
    report = _made_up_reports(spark)[0].limit(1)
    rows = [report.withColumn("loaded_at", F.lit(datetime(2024, 1, 6, 8, 0, 0, us)).cast("timestamp_ntz")) for us in (1, 2, 2, 3)]
    for i, df in enumerate((rows[0].union(rows[1]), rows[2].union(rows[3]))):
        df.coalesce(1).write.parquet(os.path.join(base, "landing", f"a{i}"))
    landing = os.path.join(base, "landing", "a*")
    ST.start_clean_ingest(spark, landing, *(os.path.join(base, x) for x in ("out", "counts", "ckpt")), files_per_batch=1).awaitTermination()
    assert ST.read_clean_table(spark, os.path.join(base, "out")).count() == 3
    ST.start_daily_category_counts(spark, landing, os.path.join(base, "days"), os.path.join(base, "ckpt2"), files_per_batch=1).awaitTermination()
    assert [r.incident_count for r in ST.read_latest_counts(spark, os.path.join(base, "days")).collect()] == [3]


def test_stream_daily_counts(spark):
    base = _root()
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    batches = _made_up_reports(spark)
    for i, b in enumerate(batches):
        b.coalesce(1).write.parquet(os.path.join(landing, f"a{i}"))
    ST.start_daily_category_counts(spark, os.path.join(landing, "a*"), out, ckpt, files_per_batch=1).awaitTermination()
    got = sorted((r.date.isoformat(), r.crime_category, r.incident_count) for r in ST.read_latest_counts(spark, out).collect())
    assert got == [("2023-06-02", "Theft", 1), ("2024-01-05", "Theft", 3)]


def test_new_rows_of_a_batch_stay_where_they_are(spark):
    # Made-up digests: each number is one, 3 comes twice and 5 was seen before.
    rows = spark.range(0, 16, 1, 4).unionByName(spark.range(3, 4)).select(F.lit("2024-01").alias("load_month"), F.col("id").cast("string").alias("digest"))
    seen = rows.filter("digest = '5'").unionByName(rows.select("load_month", F.lit("old").alias("digest")).limit(2))
    for most in (0, 100):
        fresh = ST._unseen_in_place(rows, seen, most)
        assert sorted(int(r.digest) for r in fresh.collect()) == [i for i in range(16) if i != 5]
    placed = fresh.filter("digest != '3'").select("digest", F.spark_partition_id().alias("at")).collect()
    assert all(r["at"] == int(r.digest) // 4 for r in placed)
