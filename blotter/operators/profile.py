"""Profiling of raw reports: missing cells, duplicates and the five-pillar quality score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.cleaning import COPIES
from blotter.schema import CANONICAL_FIELDS, CATEGORICAL_COLUMNS, QUALITY_WEIGHTS


def profile_missing(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column plus the overall missing percentage.

    One aggregate pass computes every column's null count; the wide row is
    then unpivoted to one row per column.
    """
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    stacked = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("long").alias("missing_count"), F.lit(i).alias("_ord"))
        for i, c in enumerate(cols)
    ])
    all_missing = sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0))
    n_cells = F.col("_total") * len(cols)
    long = wide.select(
        F.col("_total").cast("long").alias("total_rows"),
        F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(F.round(all_missing * 100.0 / n_cells, 2)).alias("overall_missing_pct"),
        F.inline(stacked),
    )
    return long.select(
        "column_name", "total_rows", "missing_count",
        F.when(F.col("total_rows") == 0, F.lit(0.0))
        .otherwise(F.round(F.col("missing_count") * 100.0 / F.col("total_rows"), 2)).alias("missing_pct"),
        "overall_missing_pct",
    )


def profile_duplicates(copies: DataFrame) -> DataFrame:
    """Total, distinct and duplicate row counts from rows grouped with their copy counts."""
    return copies.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def quality_scores(annotated: DataFrame) -> DataFrame:
    """Completeness, uniqueness, validity, consistency, coverage and the weighted overall score.

    Computed in one aggregate over the deduplicated, annotated rows: raw-row
    quantities are recovered by weighting each distinct row by its copies.
    """
    present = [c for c in CANONICAL_FIELDS if c in annotated.columns]
    # Null cells among the canonical fields before imputation: imputed columns
    # are counted through _null_cats, the others checked directly.
    other = [c for c in present if c not in CATEGORICAL_COLUMNS]
    row_missing = F.col("_null_cats") + sum((F.col(c).isNull().cast("int") for c in other), F.lit(0))
    has_time = F.col("time").isNotNull() & (F.col("time") != "") if "time" in annotated.columns else F.lit(False)
    clean = F.col("_date_ok") & F.col("_coord_ok")
    agg = annotated.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).alias("total"),
        F.count(F.lit(1)).alias("distinct"),
        F.coalesce(F.sum(F.col(COPIES) * row_missing), F.lit(0)).alias("missing"),
        F.count_if(clean).alias("valid"),
        F.count_if(has_time).alias("with_time"),
        F.count_if(has_time & F.col("_tod").isNotNull()).alias("time_ok"),
        F.count_distinct(F.when(clean, F.col("_day"))).alias("days"),
        F.min(F.when(clean, F.col("_day"))).alias("dmin"),
        F.max(F.when(clean, F.col("_day"))).alias("dmax"),
    )
    n_fields = len(CANONICAL_FIELDS)
    empty = F.col("total") == 0
    pillars = {
        "completeness": 100.0 - F.col("missing") * 100.0 / (F.col("total") * n_fields),
        "uniqueness": 100.0 * (1.0 - (F.col("total") - F.col("distinct")) / F.col("total")),
        "validity": F.col("valid") * 100.0 / F.col("distinct"),
        "consistency": F.when(F.col("with_time") == 0, F.lit(100.0))
        .otherwise(F.col("time_ok") * 100.0 / F.col("with_time")),
        "coverage": F.when(F.col("days") == 0, F.lit(0.0))
        .otherwise(F.col("days") * 100.0 / (F.date_diff("dmax", "dmin") + 1)),
    }
    scored = agg.select(*[F.when(empty, F.lit(0.0)).otherwise(v).alias(k) for k, v in pillars.items()])
    overall = sum((F.col(k) * w for k, w in QUALITY_WEIGHTS.items()), F.lit(0.0))
    scored = scored.withColumn("overall", overall)
    names = list(pillars) + ["overall"]
    rows = F.array(*[F.struct(F.lit(k).alias("metric"), F.round(F.col(k), 2).alias("value")) for k in names])
    return scored.select(F.inline(rows))
