from pyspark.sql import functions as F

from blotter.operators import spatial as S
from blotter.plans.common import featured


def test_bounded_sample_laws(spark, sf001):
    f = featured(spark, sf001).select("incident_id", "datetime", "latitude", "longitude", "loaded_at")
    a = S.bounded_sample(f, 1500, 42).collect()
    b = S.bounded_sample(f.repartition(13), 1500, 42).collect()
    assert len(a) == 1500 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert {tuple(r) for r in a} <= {tuple(r) for r in f.collect()}
    c = S.bounded_sample(f, 1500, 7).collect()
    assert sorted(map(tuple, c)) != sorted(map(tuple, a))
    small = f.limit(10)
    assert S.bounded_sample(small, 1500, 42).count() == 10


def test_heat_grid_counts_sum_to_rows(spark, sf001):
    f = featured(spark, sf001)
    assert S.heat_grid(f).agg(F.sum("incident_count")).first()[0] == f.count()


def test_spatial_summary_default_centre_when_empty(spark):
    empty = spark.createDataFrame([], "latitude double, longitude double")
    r = S.spatial_summary(empty).first()
    assert (r.center_lat, r.center_lon, r.valid_points, r.lat_min) == (37.7749, -122.4194, 0, None)


def test_median_even_count(spark):
    df = spark.createDataFrame([(1.0, 10.0), (2.0, 20.0), (3.0, 30.0), (10.0, 40.0)], "latitude double, longitude double")
    r = S.spatial_summary(df).first()
    assert (r.center_lat, r.center_lon) == (2.5, 25.0)


def test_median_is_exact_with_small_sketches(spark):
    rows = spark.range(0, 200_001, 1, 20).select((F.pmod(F.xxhash64("id"), F.lit(10**9)) / 1e7).alias("latitude"))
    values = sorted(r.latitude for r in rows.collect())
    median = S.exact_median(rows, [], "latitude")
    assert median.first().latitude == values[100_000]
    # The sketches of all tasks meet in one: 10,000 values each, not all that a task has read.
    plan = median._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile_approx(_v" in plan and ", 10000, " in plan and ", 100000, " not in plan
