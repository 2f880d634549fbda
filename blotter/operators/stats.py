"""Hypothesis tests and descriptive statistics from sufficient statistics.

Every test reduces the incident rows to small aggregates first (cell counts,
per-group sums and sums of squares); the statistic is a formula over those,
and only the final scalar tail probability is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions.distributions import chi2_pvalue, f_pvalue, format_pvalue
from blotter.schema import DEFAULT_PROFILE

def _whole() -> Window:
    """Window over all rows of an already-aggregated (small) frame."""
    return Window.partitionBy()


def chi_square(df: DataFrame, col1: str, col2: str) -> DataFrame:
    """Pearson chi-square test of independence of two categorical columns (nulls ignored).

    With cell counts O, margins R, C and total n: for dof != 1 the statistic is
    n * (sum O^2 / (R*C) - 1), which needs only the non-empty cells.  For a 2x2
    table (dof = 1) the Yates-corrected sum over all four cells is used; the
    empty cells' terms follow from the margins.
    """
    cells = (df.filter(F.col(col1).isNotNull() & F.col(col2).isNotNull())
             .groupBy(col1, col2).agg(F.count(F.lit(1)).cast("double").alias("_o")))
    cells = cells.withColumns({
        "_r": F.sum("_o").over(Window.partitionBy(col1)),
        "_c": F.sum("_o").over(Window.partitionBy(col2)),
        "_n": F.sum("_o").over(_whole()),
    }).withColumn("_e", F.col("_r") * F.col("_c") / F.col("_n"))
    yates = F.abs(F.col("_o") - F.col("_e")) - F.least(F.lit(0.5), F.abs(F.col("_o") - F.col("_e")))
    s = cells.agg(
        F.count_distinct(col1).alias("k1"), F.count_distinct(col2).alias("k2"),
        F.sum(F.col("_o") * F.col("_o") / (F.col("_r") * F.col("_c"))).alias("s_o2"),
        F.sum(F.pow(yates, 2) / F.col("_e")).alias("s_yates_present"),
        F.sum(F.pow(F.col("_e") - F.least(F.lit(0.5), F.col("_e")), 2) / F.col("_e")).alias("s_empty_present"),
        F.first("_n").alias("n"),
        F.min_by("_r", col1).alias("r_lo"), F.max_by("_r", col1).alias("r_hi"),
        F.min_by("_c", col2).alias("c_lo"), F.max_by("_c", col2).alias("c_hi"),
    )
    dof = ((F.col("k1") - 1) * (F.col("k2") - 1)).cast("int")

    def as_empty(r: str, c: str):
        e = F.col(r) * F.col(c) / F.col("n")
        return F.pow(e - F.least(F.lit(0.5), e), 2) / e

    # Yates terms of all four cells of a 2x2 table as if empty (from the two row and two
    # column margins); present cells' "as empty" terms are swapped for their real terms.
    all_as_empty = sum(as_empty(r, c) for r in ("r_lo", "r_hi") for c in ("c_lo", "c_hi"))
    stat = (F.when(dof == 0, F.lit(0.0))
            .when(dof == 1, all_as_empty - F.col("s_empty_present") + F.col("s_yates_present"))
            .otherwise(F.col("n") * (F.col("s_o2") - 1.0)))
    out = s.select(stat.alias("chi2"), dof.alias("dof"))
    p = F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_pvalue(F.col("chi2"), F.col("dof")))
    out = out.withColumn("p_value", p)
    return out.select(
        F.round("chi2", 3).alias("chi2_stat"), "dof", "p_value",
        format_pvalue(F.col("p_value")).alias("p_value_formatted"),
        (F.col("p_value") < 0.05).alias("is_significant"),
    )


def _area_day_stats(features: DataFrame, group_col: str, date_col: str) -> tuple[DataFrame, DataFrame]:
    """Per group: sum and sum of squares of daily counts, and the number of dates with any row."""
    daily = features.groupBy(group_col, date_col).agg(F.count(F.lit(1)).alias("_c"))
    per_group = daily.groupBy(group_col).agg(
        F.sum("_c").cast("double").alias("_s"), F.sum(F.col("_c") * F.col("_c")).cast("double").alias("_q"))
    days = daily.agg(F.count_distinct(date_col).alias("_d"))
    return per_group, days


def anova_area_means(features: DataFrame, group_col: str = "area", date_col: str = "date") -> DataFrame:
    """Mean and sample std of each group's daily counts, zero-filled over dates seen in any group.

    Zero days add nothing to the sums, so the dense group x date matrix is never built.
    """
    per_group, days = _area_day_stats(features, group_col, date_col)
    n = days.scalar().cast("double")
    k = F.count(F.lit(1)).over(_whole())
    out = per_group.withColumns({"_n": n, "_k": k})
    out = out.filter((F.col("_n") > 10) & (F.col("_k") >= 2))
    mean = F.col("_s") / F.col("_n")
    var = (F.col("_q") - F.col("_s") * F.col("_s") / F.col("_n")) / (F.col("_n") - 1)
    return out.select(F.col(group_col), F.round(mean, 2).alias("mean_daily"),
                      F.round(F.sqrt(F.greatest(var, F.lit(0.0))), 2).alias("std_daily"))


def _anova(features: DataFrame, group_col: str, date_col: str) -> DataFrame:
    """Status, groups, days, unrounded F and p-value; no F without two groups and over ten days."""
    per_group, days = _area_day_stats(features, group_col, date_col)
    n = days.scalar().cast("double")
    s = per_group.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("_s").alias("s_all"),
        F.sum(F.col("_s") * F.col("_s")).alias("s2"),
        F.sum("_q").alias("q_all"),
    ).withColumn("d", n)
    k, d = F.col("k").cast("double"), F.col("d")
    grand = F.col("s_all") / (k * d)
    ssb = F.col("s2") / d - k * d * grand * grand
    ssw = F.col("q_all") - F.col("s2") / d
    df_b, df_w = k - 1, k * d - k
    f = F.try_divide(ssb / df_b, ssw / df_w)
    ok = (F.col("d") > 10) & (F.col("k") >= 2)
    out = s.select(
        F.when(ok, "success").otherwise("error").alias("status"),
        F.col("k").cast("long").alias("areas"), F.col("d").cast("long").alias("days"),
        F.when(ok, f).alias("_f"), df_b.alias("_d1"), df_w.alias("_d2"),
    )
    return out.withColumn("p_value", F.when(F.col("status") == "success", f_pvalue(F.col("_f"), F.col("_d1"), F.col("_d2"))))


def anova_area(features: DataFrame, group_col: str = "area", date_col: str = "date") -> DataFrame:
    """One-way ANOVA of zero-filled daily counts between groups, from per-group sums."""
    return _anova(features, group_col, date_col).select(
        "status",
        F.when(F.col("status") == "success", F.col("areas")).alias("areas"),
        F.when(F.col("status") == "success", F.col("days")).alias("days"),
        F.round("_f", 3).alias("f_stat"), "p_value",
        F.when(F.col("p_value").isNotNull(), format_pvalue(F.col("p_value"))).alias("p_value_formatted"),
        F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05).alias("is_significant"),
    )


def _association(features: DataFrame, col1: str, col2: str) -> DataFrame:
    """Chi-square test as a report row."""
    yes = (f"Statistically significant association detected (p = %.4e < 0.05). "
           f"The distribution of '{col1}' depends significantly on '{col2}'.")
    no = (f"No statistically significant association detected (p = %.4e >= 0.05). "
          f"'{col1}' and '{col2}' appear statistically independent.")
    text = F.when(F.col("is_significant"), F.format_string(yes, "p_value")).otherwise(F.format_string(no, "p_value"))
    return chi_square(features, col1, col2).select(
        F.lit(f"category_{col2}").alias("test"), F.col("chi2_stat").alias("statistic"), "p_value", "is_significant",
        text.alias("interpretation"))


def _area_variation(features: DataFrame) -> DataFrame:
    """Analysis of variance between areas as a report row."""
    yes = ("Statistically significant variation across areas (F = %.2f, p = %.4e < 0.05). "
           "Average daily incident counts differ significantly between geographic areas.")
    no = "No statistically significant variation across areas (F = %.2f, p = %.4f >= 0.05)."
    text = (F.when(F.col("status") == "error", "Insufficient areas with data for ANOVA.")
            .when(F.col("_f").isNull() | F.isnan("_f"), "The test is undefined: daily incident counts do not vary within any area.")
            .when(F.col("p_value") < 0.05, F.format_string(yes, "_f", "p_value"))
            .otherwise(F.format_string(no, "_f", "p_value")))
    return _anova(features, "area", "date").select(
        F.lit("area_daily").alias("test"), F.round("_f", 3).alias("statistic"), "p_value",
        (F.col("p_value") < 0.05).alias("is_significant"), text.alias("interpretation"))


def hypothesis_report(features: DataFrame) -> DataFrame:
    """Category against time of day and district, and daily volume between areas, each with a plain sentence."""
    return (_association(features, "crime_category", "time_period")
            .unionByName(_association(features, "crime_category", "district"))
            .unionByName(_area_variation(features)))


def daily_stats(features: DataFrame, date_col: str = "date") -> DataFrame:
    """Descriptive statistics of incidents per observed day (no zero days).

    Skewness and kurtosis are the bias-corrected sample forms, derived from
    Spark's population moments.
    """
    daily = features.groupBy(date_col).agg(F.count(F.lit(1)).alias("x"))
    a = daily.agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.percentile("x", [0.25, 0.5, 0.75]).alias("q"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.skewness("x").alias("g1"), F.kurtosis("x").alias("g2"),
    )
    n = F.col("n").cast("double")
    skew = F.when(n >= 3, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n >= 4, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * F.col("g2") + 6))
    q1, med, q3 = (F.col("q")[i] for i in range(3))
    return a.select(
        F.col("n").cast("long").alias("total_days"), F.round("mean", 2).alias("mean"), F.round("std", 2).alias("std"),
        F.round(med, 2).alias("median"), F.col("min").cast("long").alias("min"), F.col("max").cast("long").alias("max"),
        F.round(q1, 2).alias("q1"), F.round(q3, 2).alias("q3"), F.round(q3 - q1, 2).alias("iqr"),
        F.round(skew, 3).alias("skewness"), F.round(kurt, 3).alias("kurtosis"),
    )


def socioeconomic(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per area: incidents, census profile (default when missing) and incidents per 1,000 residents.

    The profile table is a fixed lookup (one row per area); the join is left
    to the planner, which broadcasts it by its measured size.
    """
    counts = features.groupBy("area").agg(F.count(F.lit(1)).alias("total_incidents"))
    prof = profiles.select("area", "population", "median_income", "unemployment_rate", "poverty_rate",
                           F.lit(True).alias("_has"))
    j = counts.join(prof, "area", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    pop = F.when(has, F.col("population")).otherwise(F.lit(DEFAULT_PROFILE["population"])).cast("long")
    return j.select(
        "area", F.col("total_incidents").cast("long"), pop.alias("population"),
        F.round(F.col("total_incidents") / pop * 1000, 2).alias("rate_per_1k"),
        F.when(has, F.col("median_income")).otherwise(F.lit(DEFAULT_PROFILE["median_income"])).cast("double").alias("median_income"),
        F.when(has, F.col("unemployment_rate")).otherwise(F.lit(DEFAULT_PROFILE["unemployment_rate"])).cast("double").alias("unemployment_rate"),
        F.when(has, F.col("poverty_rate")).otherwise(F.lit(DEFAULT_PROFILE["poverty_rate"])).cast("double").alias("poverty_rate"),
        has.alias("has_profile"),
    )


def socio_corr(socio: DataFrame) -> DataFrame:
    """Pearson correlation of the rounded rate with unemployment and with income (non-null incomes).

    Null when a variable is constant over the rows used; both 0.0 with fewer than 3 areas.
    """
    def guarded(x: str, y: str, cond=None):
        # Pearson r as cov / (sd_x * sd_y); try_divide yields null for a constant
        # variable where the built-in corr would raise under ANSI arithmetic.
        xs = F.col(x) if cond is None else F.when(cond, F.col(x))
        ys = F.col(y) if cond is None else F.when(cond, F.col(y))
        xs, ys = F.when(ys.isNotNull(), xs), F.when(xs.isNotNull(), ys)
        return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))

    a = socio.agg(
        F.count(F.lit(1)).alias("n"),
        guarded("rate_per_1k", "unemployment_rate").alias("cu"),
        guarded("rate_per_1k", "median_income", F.col("median_income").isNotNull()).alias("ci"),
    )
    return a.select(
        F.when(F.col("n") < 3, F.lit(0.0)).otherwise(F.round("cu", 3)).alias("corr_unemployment"),
        F.when(F.col("n") < 3, F.lit(0.0)).otherwise(F.round("ci", 3)).alias("corr_income"),
    )
