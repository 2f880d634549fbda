"""A stored table of featured incidents that grows delivery by delivery.

A delivery is what was loaded in one calendar month.  Its rows go to new files in the
folders of the months in which the incidents occurred, and nothing else is written.  Rows are
compared with the stored ones of the same load times first, so a delivery that comes
again, or whose first attempt broke off, adds only what is missing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.cleaning import CLEAN_COLUMNS
from blotter.operators.features import FEATURE_COLUMNS

PERSONAL_COLUMNS = ["victim_name", "reporter_phone"]
COLUMNS = [c for c in (*CLEAN_COLUMNS, *FEATURE_COLUMNS) if c not in PERSONAL_COLUMNS]
PARTITION = "year_month"


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored incidents, or None before the first delivery."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _held(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows by delivery and month; a row for each pair, so it stays small."""
    table = read_deliveries(spark, folder)
    if table is None:
        return spark.createDataFrame([], "delivery_month date, month date, rows long")
    return table.groupBy(F.trunc("loaded_at", "month").alias("delivery_month"), F.to_date(F.concat(PARTITION, F.lit("-01"))).alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def missing_rows(rows: DataFrame, folder: str) -> DataFrame:
    """The ``rows`` that the table in ``folder`` lacks; rows that are equal count as often as they occur."""
    table = read_deliveries(rows.sparkSession, folder)
    if table is None:
        return rows
    first, last = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    # Files of other deliveries are skipped by their range of load times.
    stored = table.where(F.col("loaded_at").between(F.lit(first), F.lit(last)) | F.col("loaded_at").isNull())
    both = rows.select(*COLUMNS, F.lit(1).alias("more")).union(stored.select(*COLUMNS, F.lit(-1)))
    lacking = both.groupBy(*COLUMNS).agg(F.sum("more").alias("more")).where("more > 0")
    return lacking.select(*COLUMNS, F.explode(F.sequence(F.lit(1), F.col("more").cast("int"))).alias("copy")).drop("copy")


def add_deliveries(featured: DataFrame, folder: str) -> DataFrame:
    """Add featured incidents of one or more deliveries to the table in ``folder``.

    Returns for each delivery and month of occurrence to which it added rows
    ``delivery_month``, ``month`` (first days), ``rows_before``, ``rows_added`` and
    ``rows_after``, as if the deliveries had come one after the other.  The figures are
    counted in the stored table.  Columns with personal data are left out.
    """
    spark = featured.sparkSession
    before = {(r.delivery_month, r.month): r.rows for r in _held(spark, folder).collect()}
    new = missing_rows(featured.select(*COLUMNS), folder).withColumn(PARTITION, F.date_format("date", "yyyy-MM"))
    new.hint("rebalance", "date").write.mode("append").partitionBy(PARTITION).parquet(folder)

    known = spark.createDataFrame([(*k, n) for k, n in before.items()], "delivery_month date, month date, before long")
    change = _held(spark, folder).join(known, ["delivery_month", "month"], "left").select(
        "delivery_month", "month", F.coalesce("before", F.lit(0)).alias("before"), (F.col("rows") - F.coalesce("before", F.lit(0))).alias("rows_added"))
    earlier = Window.partitionBy("month").orderBy("delivery_month").rowsBetween(Window.unboundedPreceding, -1)
    rows_before = F.sum("before").over(Window.partitionBy("month")) + F.coalesce(F.sum("rows_added").over(earlier), F.lit(0))
    return change.select("delivery_month", "month", rows_before.alias("rows_before"), "rows_added", (rows_before + F.col("rows_added")).alias("rows_after")).where("rows_added > 0")
