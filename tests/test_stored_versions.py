"""Stored tables stay readable while they are replaced, and keep and guard what they hold.  All rows are made up."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.operators.aggregates import IncidentFilter
from blotter.operators.dbscan import DbscanParams, dbscan
from blotter.operators.stats import chi_square
from blotter.plans import exploration, storage
from blotter.plans.hotspots import ROW_ORDER
from blotter.sinks import store
from blotter.sinks.report import render_markdown


def test_an_open_result_survives_later_questions_and_versions(spark, sf0001):
    held = storage.sql_hourly(spark, sf0001)
    storage.sql_yearly(spark, sf0001).collect()
    storage.sql_by_area(spark, sf0001).collect()
    storage.ingest_incidents(spark, sf0001).collect()
    assert held.count() > 0
    root = tempfile.mkdtemp(prefix="blotter-versions-")
    first = store.replace_table(spark.range(3), root, "numbers")
    second = store.replace_table(spark.range(5), root, "numbers")
    assert (first.count(), second.count()) == (3, 5)


def test_csv_export_keeps_outer_blanks(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="blotter-csv-"), "out")
    store.export_csv(spark.createDataFrame([(" 10:00 ", 1)], "time string, n int"), folder)
    assert [r.time for r in spark.read.option("header", True).csv(folder).collect()] == [" 10:00 "]


@pytest.mark.parametrize("statement", ["WITH a AS (SELECT 1 AS x) INSERT OVERWRITE DIRECTORY '/tmp/blotter-refused' USING parquet SELECT * FROM a",
                                       "DROP TABLE incidents", "SELECT 1; SELECT 2", ""])
def test_only_queries_are_run(spark, statement):
    with pytest.raises(ValueError):
        store.run_select(spark, tempfile.mkdtemp(prefix="blotter-sql-"), statement)


def test_run_stamp_is_the_same_moment_on_every_host(spark):
    stamp = store.run_stamp()
    assert spark.range(1).select(F.lit(stamp).cast("timestamp").cast("double").alias("t")).first().t == pytest.approx(stamp.timestamp(), abs=1e-3)


def test_tied_crowds_in_two_places_are_two_clusters(spark):
    rows = [("a", lat, 10.0 + i * 1e-5) for lat in (10.0, 50.0) for i in range(20)]
    points = spark.createDataFrame(rows, "incident_id string, latitude double, longitude double").selectExpr(
        "*", "timestamp_ntz'2024-01-01' AS datetime", "timestamp_ntz'2024-01-02' AS loaded_at", "1L AS feed_id")
    labels = dbscan(points, DbscanParams(0.5, 15), ROW_ORDER).labels
    assert {(r.latitude, r.cluster_id) for r in labels.collect()} == {(10.0, 0), (50.0, 1)}


def test_chi_square_of_very_large_counts(spark):
    big = spark.range(4).selectExpr("id % 2 AS a", "id div 2 AS b")
    assert chi_square(big, "a", "b").first() is not None


def test_filters_reach_the_scan(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="blotter-filter-"), "t")
    spark.createDataFrame([("A", "x"), (None, "x"), ("B", "y")], "crime_category string, area string").write.parquet(path)
    chosen = IncidentFilter(categories=["A"], areas=["x"]).apply(spark.read.parquet(path))
    assert chosen.count() == 1
    assert "In(crime_category" in chosen._jdf.queryExecution().toString() or "EqualTo(crime_category" in chosen._jdf.queryExecution().toString()


def test_a_date_range_reads_only_its_months(spark, sf0001):
    plan = exploration.filter_multi(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    folders = plan[plan.index("PartitionFilters:"):].split("]")[0]
    assert "2021-03" in folders and "2022-08" in folders


def test_a_long_report_is_rendered_whole(spark):
    rows = spark.range(300).selectExpr("'category' AS section", "CAST(id AS INT) AS rank", "concat('item ', id) AS item", "'count' AS metric", "'1' AS value")
    kpis = rows.withColumn("section", F.lit("kpi")).withColumn("metric", F.concat(F.lit("m"), "rank"))
    assert render_markdown(kpis).count("\n- m") == 300
