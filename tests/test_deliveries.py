"""The delivered-incidents table, filled at once, month by month, and repeatedly."""

import os
import tempfile

import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from blotter.plans import storage
from blotter.plans.common import FEATURES_SQL, featured
from blotter.sinks.deliveries import COLUMNS, add_deliveries, read_deliveries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_growth_of_each_month(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(storage.delivery_refresh(spark, folder), folder, storage.DELIVERY_REFRESH_SQL)


def test_deliveries_one_by_one_and_again(spark, sf0001):
    rows = featured(spark, sf0001).where("loaded_at >= '2024-07-01' AND loaded_at < '2025-01-01'")
    table = os.path.join(tempfile.mkdtemp(prefix="blotter-deliveries-"), "table")
    log = {}
    for month in range(7, 13):
        delivery = rows.where(F.month("loaded_at") == month)
        files = set(read_deliveries(spark, table).inputFiles() if log else [])
        for r in add_deliveries(delivery, table).collect():
            log[r.delivery_month, r.month] = tuple(r)[2:]
        # Earlier files stay as they are, and new ones lie only in months with new rows.
        new = set(read_deliveries(spark, table).inputFiles()) - files
        assert files <= set(read_deliveries(spark, table).inputFiles())
        assert {f.split("year_month=")[1][:7] for f in new} == {m.strftime("%Y-%m") for d, m in log if d.month == month}
    together = add_deliveries(rows, table + "-together").collect()
    assert log == {(r.delivery_month, r.month): tuple(r)[2:] for r in together}

    stored = sorted(map(str, read_deliveries(spark, table).select(*COLUMNS).collect()))
    assert stored == sorted(map(str, rows.select(*COLUMNS).collect()))
    assert add_deliveries(rows.where(F.month("loaded_at") == 9), table).count() == 0
    assert sorted(map(str, read_deliveries(spark, table).select(*COLUMNS).collect())) == stored


def test_reports_that_differ_only_in_personal_data_are_both_kept(spark, sf0001):
    one = featured(spark, sf0001).limit(1).drop("victim_name")
    # Made-up names.
    both = one.withColumn("victim_name", F.explode(F.array(F.lit("A. Example"), F.lit("B. Example"))))
    table = os.path.join(tempfile.mkdtemp(prefix="blotter-deliveries-"), "table")
    add_deliveries(both.where("victim_name = 'A. Example'"), table)
    assert [r.rows_added for r in add_deliveries(both, table).collect()] == [1]
    assert add_deliveries(both, table).count() == 0 and read_deliveries(spark, table).count() == 2


def test_sql_counts_every_feature_row(sf0001):
    total = duck(sf0001, FEATURES_SQL + "SELECT count(*) FROM features")[1][0][0]
    assert sum(r[3] for r in duck(sf0001, storage.DELIVERY_REFRESH_SQL)[1]) == total
