"""Counts, shares and trends over featured incidents.

Totals for shares are taken with a window over the already-aggregated groups
(a handful of rows), so the incident rows are scanned once per query.
Spines (weekdays, hours, months, the 168-cell week grid) are generated
literals joined to the aggregated counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.schema import MONTH_ABBR, REPORT_COLUMNS, TIME_PERIODS, WEEKDAY_NAMES

def _whole() -> Window:
    """Window over all rows of an already-aggregated (small) frame."""
    return Window.partitionBy()


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 decimals; 0 for an empty whole."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.round(part * 100.0 / whole, 2))


def kpis(annotated: DataFrame, approx: bool = False) -> DataFrame:
    """Headline figures in one pass over the annotated (deduplicated) raw rows.

    Incident-level figures use the rows that survive cleaning; the missing
    percentage and the duplicate count weight each distinct raw row by its copies.
    """
    clean = F.col("_date_ok") & F.col("_coord_ok")
    cats = F.when(clean, F.col("crime_category"))
    areas = F.when(clean, F.col("area"))
    others = [c for c in REPORT_COLUMNS if c in annotated.columns and c not in
              ("crime_category", "area", "district", "location_type", "description")]
    row_missing = F.col("_null_cats") + sum((F.col(c).isNull().cast("int") for c in others), F.lit(0))
    distinct = (lambda c: F.approx_count_distinct(c, 0.02)) if approx else F.count_distinct
    agg = annotated.agg(
        F.count_if(clean).cast("long").alias("total_incidents"),
        distinct(cats).cast("long").alias("unique_categories"),
        distinct(areas).cast("long").alias("areas_covered"),
        F.min(F.when(clean, F.col("_day"))).alias("min_date"),
        F.max(F.when(clean, F.col("_day"))).alias("max_date"),
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("_total"),
        F.count(F.lit(1)).alias("_distinct"),
        F.coalesce(F.sum(F.col("_copies") * row_missing), F.lit(0)).alias("_missing"),
    )
    n_cols = len(REPORT_COLUMNS)
    return agg.select(
        "total_incidents", "unique_categories", "areas_covered", "min_date", "max_date",
        F.when(F.col("total_incidents") == 0, F.lit("N/A"))
        .otherwise(F.concat_ws(" to ", F.date_format("min_date", "yyyy-MM-dd"), F.date_format("max_date", "yyyy-MM-dd")))
        .alias("date_range"),
        pct(F.col("_missing"), F.col("_total") * n_cols).alias("missing_data_pct"),
        (F.col("_total") - F.col("_distinct")).cast("long").alias("duplicates_removed"),
    )


def category_counts(features: DataFrame, top_n: int = 12) -> DataFrame:
    """Top ``top_n`` categories by count (ties by name) with their share of all rows."""
    g = features.groupBy("crime_category").agg(F.count(F.lit(1)).alias("incident_count"))
    g = g.withColumn("_total", F.sum("incident_count").over(_whole())).filter(F.col("crime_category").isNotNull())
    top = g.orderBy(F.desc("incident_count"), F.asc("crime_category")).limit(top_n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("incident_count"), F.asc("crime_category"))))
    return ranked.select("rank", "crime_category", "incident_count",
                         pct(F.col("incident_count"), F.col("_total")).alias("pct"))


def trend_year(features: DataFrame) -> DataFrame:
    """Incidents per observed year and the percent change against the previous observed year."""
    g = features.groupBy("year").agg(F.count(F.lit(1)).alias("incident_count"))
    prev = F.lag("incident_count").over(Window.orderBy("year"))
    return g.withColumn("yoy_pct", F.round((F.col("incident_count") - prev) * 100.0 / prev, 2)).orderBy("year")


def trend_month(features: DataFrame) -> DataFrame:
    """Incidents per observed year-month ('yyyy-MM')."""
    return (features.groupBy(F.date_format("date", "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("incident_count")).orderBy("year_month"))


def _spine(spark, n: int, start: int = 0) -> DataFrame:
    return spark.range(start, start + n).select(F.col("id").cast("int").alias("_k"))


def trend_dow(features: DataFrame) -> DataFrame:
    """Seven rows Monday..Sunday with counts (0 when none) and share of all rows."""
    g = features.groupBy(F.col("day_of_week_num").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    out = F.broadcast(_spine(features.sparkSession, 7)).join(g, "_k", "left")
    out = out.withColumn("_n", F.coalesce("_n", F.lit(0)).cast("long"))
    return out.select(
        F.col("_k").alias("day_of_week_num"),
        F.element_at(names, F.col("_k") + 1).alias("day_of_week"),
        F.col("_n").alias("incident_count"),
        pct(F.col("_n"), F.sum("_n").over(_whole())).alias("pct"),
    ).orderBy("day_of_week_num")


def trend_hour(features: DataFrame) -> DataFrame:
    """Twenty-four rows, one per hour, with 'HH:00' labels and zero-filled counts."""
    g = features.groupBy(F.col("hour").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    out = F.broadcast(_spine(features.sparkSession, 24)).join(g, "_k", "left")
    return out.select(
        F.col("_k").alias("hour"),
        F.format_string("%02d:00", F.col("_k")).alias("hour_label"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("incident_count"),
    ).orderBy("hour")


def seasonal_month(features: DataFrame) -> DataFrame:
    """Twelve rows, month of year pooled over all years, zero-filled."""
    g = features.groupBy(F.col("month").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    abbr = F.array(*[F.lit(m) for m in MONTH_ABBR])
    out = F.broadcast(_spine(features.sparkSession, 12, 1)).join(g, "_k", "left")
    return out.select(
        F.col("_k").alias("month"),
        F.element_at(abbr, F.col("_k")).alias("month_abbr"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("incident_count"),
    ).orderBy("month")


def crosstab_period(features: DataFrame) -> DataFrame:
    """Category x time-period counts over periods that occur, empty cells as 0.

    Pivot with the literal period list (no extra distinct job), then back to
    long form; periods with no incident at all are dropped.
    """
    wide = features.groupBy("crime_category").pivot("time_period", TIME_PERIODS).agg(F.count(F.lit(1))).na.fill(0)
    cells = F.array(*[
        F.struct(F.lit(p).alias("time_period"), F.lit(i + 1).alias("period_order"),
                 F.col(f"`{p}`").cast("long").alias("incident_count"))
        for i, p in enumerate(TIME_PERIODS)
    ])
    long = wide.select("crime_category", F.inline(cells))
    long = long.withColumn("_p", F.sum("incident_count").over(Window.partitionBy("time_period")))
    return long.filter(F.col("_p") > 0).drop("_p")


def dow_hour_matrix(features: DataFrame) -> DataFrame:
    """All 168 (weekday, hour) cells with names and zero-filled counts."""
    g = features.groupBy(F.col("day_of_week_num").alias("_d"), F.col("hour").alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    spine = features.sparkSession.range(168).select(
        (F.col("id") / 24).cast("int").alias("_d"), (F.col("id") % 24).cast("int").alias("_h"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    out = F.broadcast(spine).join(g, ["_d", "_h"], "left")
    return out.select(
        F.col("_d").alias("day_of_week_num"), F.col("_h").alias("hour"),
        F.element_at(names, F.col("_d") + 1).alias("day_of_week"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("incident_count"),
    )


def modal_value(count_col: str, value_col: str) -> Column:
    """Most frequent value given pre-counted (value, count) rows; ties to the smallest value."""
    return F.min_by(F.col(value_col), F.struct((-F.col(count_col)).alias("c"), F.col(value_col).alias("v")))


def area_summary(features: DataFrame) -> DataFrame:
    """Per area: count, share of all rows and most frequent category.

    Pre-aggregates (area, category) pairs, so a dominant area is reduced
    map-side before anything is shuffled by area.
    """
    pairs = features.groupBy("area", "crime_category").agg(F.count(F.lit(1)).alias("_n"))
    per_area = pairs.groupBy("area").agg(
        F.sum("_n").cast("long").alias("incident_count"),
        modal_value("_n", "crime_category").alias("top_category"),
    )
    return per_area.select(
        "area", "incident_count",
        pct(F.col("incident_count"), F.sum("incident_count").over(_whole())).alias("pct"),
        "top_category",
    )


@dataclass
class IncidentFilter:
    """AND of optional conditions; an empty or missing list means no condition on that column."""

    date_from: str | None = None
    date_to: str | None = None
    categories: list[str] = field(default_factory=list)
    areas: list[str] = field(default_factory=list)
    districts: list[str] = field(default_factory=list)
    time_periods: list[str] = field(default_factory=list)
    days_of_week: list[str] = field(default_factory=list)

    def conditions(self, df: DataFrame) -> list[Column]:
        """One condition for each criterion that is set and whose column ``df`` has.

        In a table with a folder for each ``year_month``, the dates also select folders.
        """
        preds = []
        if self.date_from and self.date_to and "date" in df.columns:
            preds.append(F.col("date").between(F.lit(self.date_from).cast("date"), F.lit(self.date_to).cast("date")))
            if "year_month" in df.columns:
                preds.append(F.col("year_month").between(self.date_from[:7], self.date_to[:7]))
        for col, values in (("crime_category", self.categories), ("area", self.areas), ("district", self.districts),
                            ("time_period", self.time_periods), ("day_of_week", self.days_of_week)):
            if values and col in df.columns:
                preds.append(F.col(col).isin(values))
        return preds

    def predicate(self, df: DataFrame) -> Column:
        """Whether a row meets all conditions; false where a value is missing."""
        return F.coalesce(reduce(and_, self.conditions(df), F.lit(True)), F.lit(False))

    def apply(self, df: DataFrame) -> DataFrame:
        """The rows that meet all conditions; plain conditions reach the table scan."""
        return df.filter(reduce(and_, self.conditions(df), F.lit(True)))


def recent_change(df: DataFrame, days: int = 28, year: int = 364) -> DataFrame:
    """Counts per area and category in the last ``days`` days, those before them, and those ``year`` days earlier.

    ``year`` is a whole number of weeks, so both windows hold the same weekdays.
    A change is null where the earlier count is 0.
    """
    aged = df.select("area", "crime_category", F.date_diff(df.agg(F.max("date")).scalar(), F.col("date")).alias("_age"))
    windows = {"current_count": 0, "previous_count": days, "year_ago_count": year}
    inside = {name: F.col("_age").between(start, start + days - 1) for name, start in windows.items()}
    counts = aged.filter(reduce(or_, inside.values())).groupBy("area", "crime_category").agg(
        *[F.count_if(rows).alias(name) for name, rows in inside.items()])

    def change(earlier: str) -> Column:
        return F.round(F.try_divide(100.0 * (F.col("current_count") - F.col(earlier)), F.col(earlier)), 2)

    return counts.select("*", change("previous_count").alias("change_pct"), change("year_ago_count").alias("yoy_pct"))


def record_counts(features: DataFrame, flt: IncidentFilter) -> DataFrame:
    """Selected and total rows in one pass, with the selected share."""
    agg = features.agg(F.count_if(flt.predicate(features)).alias("selected_rows"), F.count(F.lit(1)).alias("total_rows"))
    return agg.select(F.col("selected_rows").cast("long"), F.col("total_rows").cast("long"),
                      pct(F.col("selected_rows"), F.col("total_rows")).alias("selected_pct"))


def filter_domains(features: DataFrame) -> DataFrame:
    """Values a user can filter on: sorted distinct categories and areas, and the date bounds."""
    cats = features.select(F.lit("category").alias("kind"), F.col("crime_category").alias("value")).distinct()
    areas = features.select(F.lit("area").alias("kind"), F.col("area").alias("value")).distinct()
    ranked = cats.unionByName(areas).filter(F.col("value").isNotNull()).withColumn(
        "position", F.row_number().over(Window.partitionBy("kind").orderBy("value")))
    bounds = features.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).filter(F.col("lo").isNotNull())
    dates = bounds.select(F.inline(F.array(
        F.struct(F.lit("min_date").alias("kind"), F.date_format("lo", "yyyy-MM-dd").alias("value"), F.lit(1).alias("position")),
        F.struct(F.lit("max_date").alias("kind"), F.date_format("hi", "yyyy-MM-dd").alias("value"), F.lit(1).alias("position")),
    )))
    return ranked.unionByName(dates)
