from datetime import date

from pyspark.sql import functions as F

from blotter.operators import cleaning as C
from blotter.operators import profile as P
from blotter.operators.features import add_features
from blotter.operators.series import lag_features
from blotter.plans.cleaning import ORDER_COLUMNS, number_rows
from blotter.plans.common import DETAIL_COLUMNS, analysed, featured
from blotter.sources.tables import read_reports


def _reports(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_clean_small_frame_counts(spark):
    cols = ["date", "time", "crime_category", "latitude", "longitude"]
    rows = [("2024-01-01", "12:00:00", "Theft", "37.77", "-122.41"),
            ("2024-01-01", "12:00:00", "Theft", "37.77", "-122.41"),
            ("2024-01-02", "15:30:00", None, "37.78", "-122.42"),
            ("2024-01-03", "02:00:00", "Assault", "150.0", "-122.40"),
            ("2024-01-04", "23:00:00", "Burglary", "0.0", "0.0")]
    run = C.clean_reports(_reports(spark, rows, cols))
    audit = run.audit.first().asDict()
    assert audit == {"initial_rows": 5, "duplicates_removed": 1, "imputed_categorical_cells": 1,
                     "invalid_dates_removed": 0, "invalid_coords_removed": 2, "final_rows": 2,
                     "retention_rate_pct": 40.0}
    got = sorted(run.rows.select("crime_category", "date").collect())
    assert [r.crime_category for r in got] == ["Theft", "Unknown"]
    assert {r.date for r in got} == {date(2024, 1, 1), date(2024, 1, 2)}
    steps = C.clean_steps(run.audit).collect()
    assert [s.status for s in steps] == ["Passed", "Removed", "Imputed", "Validated", "Validated", "Active"]
    assert steps[0].impacted == "5 records"


def test_clean_without_time_column_is_midnight(spark):
    df = _reports(spark, [("2024-05-01", "Theft", "41.0", "-87.0")], ["date", "crime_category", "latitude", "longitude"])
    row = add_features(C.clean_incidents(df)).first()
    # An absent optional column disables its step: no time gives midnight, no area stays null.
    assert row.datetime.hour == 0 and row.time_period == "Night" and row.area is None


def test_clean_empty_input(spark):
    df = spark.createDataFrame([], "date string, time string, crime_category string, latitude string, longitude string")
    audit = C.clean_reports(df).audit.first()
    assert audit.initial_rows == 0 and audit.final_rows == 0 and audit.retention_rate_pct == 100.0


def test_profile_small_frame(spark):
    df = spark.createDataFrame([(1.0, "x"), (2.0, "y"), (2.0, "y"), (None, "z")], "a double, b string")
    prof = {r.column_name: r for r in P.profile_missing(df).collect()}
    assert prof["a"].missing_count == 1 and prof["a"].missing_pct == 25.0
    assert prof["a"].overall_missing_pct == 12.5 and prof["b"].total_rows == 4
    dup = P.profile_duplicates(C.count_copies(df)).first()
    assert (dup.total_rows, dup.distinct_rows, dup.duplicate_rows) == (4, 3, 1)


def test_features_small_frame(spark):
    df = spark.sql("SELECT * FROM VALUES (timestamp_ntz'2024-03-15 14:30:00', 'Theft'), "
                   "(timestamp_ntz'2024-03-16 23:45:00', 'Assault') AS t(datetime, crime_category)")
    rows = add_features(df).orderBy("datetime").collect()
    assert [(r.year, r.month, r.month_name, r.quarter) for r in rows] == [(2024, 3, "March", 1)] * 2
    assert [r.day_of_week for r in rows] == ["Friday", "Saturday"]
    assert [r.day_of_week_num for r in rows] == [4, 5]
    assert [r.is_weekend for r in rows] == [False, True]
    assert [r.time_period for r in rows] == ["Afternoon", "Night"]


def test_lag_features_small_series(spark):
    df = spark.createDataFrame([(date.fromordinal(date(2024, 1, 1).toordinal() + i), i) for i in range(40)],
                               "period date, incident_count long").withColumn("k", F.lit("a"))
    rows = lag_features(df, ["k"], (1, 7), (7,)).orderBy("period").collect()
    assert rows[10].lag_1 == 9 and rows[10].lag_7 == 3 and rows[10].rolling_mean_7 == 6.0
    assert rows[6].rolling_mean_7 is None and rows[7].rolling_mean_7 == 3.0


def test_numbering_is_total_and_partition_independent(spark, sf0001):
    from blotter.plans.common import cleaned

    rows = cleaned(spark, sf0001).rows.select(*ORDER_COLUMNS)
    a = number_rows(rows.repartition(1), ORDER_COLUMNS).select("_n", *ORDER_COLUMNS).collect()
    b = number_rows(rows.repartition(17), ORDER_COLUMNS).select("_n", *ORDER_COLUMNS).collect()
    assert sorted(r._n for r in a) == list(range(1, len(a) + 1))

    def key(r):
        return tuple((v is not None, v) for v in r[1:])

    assert [r._n for r in sorted(a, key=key)] == [r._n for r in sorted(b, key=key)]


def test_quality_scores_empty_input_are_zero(spark):
    df = spark.createDataFrame([], "incident_id string, date string, time string, crime_category string, "
                                    "latitude string, longitude string")
    got = {r.metric: r.value for r in P.quality_scores(C.clean_reports(df).annotated).collect()}
    assert got == {m: 0.0 for m in ["completeness", "uniqueness", "validity", "consistency", "coverage", "overall"]}


def test_refresh_stores_table_logs_quality_and_returns_audit(spark, sf0001):
    import os

    from blotter.plans import cleaning as PC
    from blotter.plans import storage as PS
    from blotter.session import warehouse_dir
    from blotter.sinks import store as S

    audit = PS.incident_refresh(spark, sf0001).first().asDict()
    assert audit == PC.clean_audit(spark, sf0001).first().asDict()
    root = warehouse_dir(spark)
    stored = S.read_incidents(spark, root)
    assert stored.count() == audit["final_rows"] and "victim_name" not in stored.columns
    log = spark.read.parquet(os.path.join(root, S.DATA_QUALITY))
    assert log.select("metric").distinct().count() == 6


def test_filters_do_not_parse_raw_rows_before_deduplication(spark, sf0001):
    plan = C.validate_coords(read_reports(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    distinct, below = plan.split("Aggregate [", 1)
    raw = below.split("\n", 1)[1]  # the rest of the first line is what the distinct rows are turned into
    assert "RLIKE" in distinct and "parquet" in raw and "RLIKE" not in raw


def test_rows_without_a_copy_stay_where_they_are(spark):
    ids = spark.range(0, 80, 1, 8).select("id", F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("text"))
    rows = ids.unionByName(ids.filter("id % 10 = 0")).unionByName(ids.filter("id = 20"))
    found = C.count_copies_in_place(rows)
    counts = {r.id: r[C.COPIES] for r in found.collect()}
    assert found.count() == 80 and counts == {i: 3 if i == 20 else 2 if i % 10 == 0 else 1 for i in range(80)}
    placed = found.filter(F.col(C.COPIES) == 1).select("id", F.spark_partition_id().alias("at")).collect()
    assert all(r["at"] == r.id // 10 for r in placed)
    everything_moved = C.count_copies_in_place(rows, most=3)
    assert everything_moved.exceptAll(found).count() == found.exceptAll(everything_moved).count() == 0


def test_analysed_table_has_all_rows_without_details(spark, sf0001):
    brief, full = analysed(spark, sf0001), featured(spark, sf0001).drop(*DETAIL_COLUMNS)
    assert brief.columns == full.columns
    assert brief.exceptAll(full).count() == full.exceptAll(brief).count() == 0
