import os
import tempfile

from pyspark.sql import functions as F

from blotter.sinks.materialized import input_fingerprint, materialized


def test_built_once_per_input_version(spark):
    src = os.path.join(tempfile.mkdtemp(prefix="blotter-src-"), "t.parquet")
    spark.range(5).withColumn("d", F.to_date(F.lit("2024-01-02"))).write.parquet(src)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(src).withColumn("twice", F.col("id") * 2)

    first = materialized(spark, "doubled", [src], build, partition_by="year_month", date_col="d")
    again = materialized(spark, "doubled", [src], build, partition_by="year_month", date_col="d")
    assert len(builds) == 1 and sorted(r.twice for r in again.collect()) == [0, 2, 4, 6, 8]
    assert first.columns == ["id", "d", "twice"]
    before = input_fingerprint(spark, src)
    spark.range(5, 7).withColumn("d", F.to_date(F.lit("2024-02-03"))).write.mode("append").parquet(src)
    assert input_fingerprint(spark, src) != before
    newer = materialized(spark, "doubled", [src], build, partition_by="year_month", date_col="d")
    assert len(builds) == 2 and newer.count() == 7
    assert sorted(r.twice for r in again.collect()) == [0, 2, 4, 6, 8]
