from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.distributions import chi2_sf, f_sf
from blotter.operators import stats as ST
from blotter.plans.common import featured


def _chi2_brute(pairs):
    rows = sorted({a for a, _ in pairs})
    cols = sorted({b for _, b in pairs})
    o = np.zeros((len(rows), len(cols)))
    for a, b in pairs:
        o[rows.index(a), cols.index(b)] += 1
    e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
    dof = (len(rows) - 1) * (len(cols) - 1)
    if dof == 0:
        return 0.0, 0, 1.0
    d = np.abs(o - e)
    if dof == 1:
        d = d - np.minimum(0.5, d)
    stat = float((d ** 2 / e).sum())
    return stat, dof, chi2_sf(stat, dof)


@pytest.mark.parametrize("pairs", [
    [("a", "x")] * 10 + [("a", "y")] * 3 + [("b", "x")] * 2 + [("b", "y")] * 9,
    [("a", "x")] * 7 + [("b", "y")] * 5 + [("a", "y")] * 1,
    [("a", "x")] * 4 + [("b", "x")] * 6,
    [(c, p) for c, p, n in [("a", "N", 5), ("a", "M", 1), ("b", "E", 7), ("c", "N", 2), ("c", "A", 9)] for _ in range(n)],
])
def test_chi_square_matches_dense_computation(spark, pairs):
    df = spark.createDataFrame(pairs, "c string, p string")
    got = ST.chi_square(df, "c", "p").first()
    stat, dof, p = _chi2_brute(pairs)
    assert got.dof == dof and got.chi2_stat == pytest.approx(round(stat, 3), abs=1e-9)
    assert got.p_value == pytest.approx(p, rel=1e-9, abs=1e-12)
    swapped = ST.chi_square(df, "p", "c").first()
    assert swapped.chi2_stat == got.chi2_stat and swapped.dof == got.dof


def test_chi_square_on_incidents(spark, sf001):
    f = featured(spark, sf001).select("crime_category", "time_period")
    got = ST.chi_square(f, "crime_category", "time_period").first()
    stat, dof, p = _chi2_brute([tuple(r) for r in f.collect()])
    assert got.dof == dof and got.chi2_stat == pytest.approx(round(stat, 3))
    assert got.p_value_formatted == (f"{p:.4e}" if p < 1e-4 else f"{p:.4f}")


def test_anova_matches_dense_matrix(spark, sf001):
    f = featured(spark, sf001).select("area", "date")
    got = ST.anova_area(f).first()
    rows = f.collect()
    dates = sorted({r.date for r in rows})
    areas = sorted({r.area for r in rows})
    m = np.zeros((len(areas), len(dates)))
    for r in rows:
        m[areas.index(r.area), dates.index(r.date)] += 1
    k, n = m.shape
    grand = m.mean()
    ssb = n * ((m.mean(1) - grand) ** 2).sum()
    ssw = ((m - m.mean(1, keepdims=True)) ** 2).sum()
    fstat = (ssb / (k - 1)) / (ssw / (k * n - k))
    assert got.status == "success" and got.areas == k and got.days == n
    assert got.f_stat == pytest.approx(round(fstat, 3))
    assert got.p_value == pytest.approx(f_sf(fstat, k - 1, k * n - k), abs=1e-12)
    means = {r.area: r for r in ST.anova_area_means(f).collect()}
    i = areas.index(max(areas, key=lambda a: m[areas.index(a)].sum()))
    assert means[areas[i]].std_daily == pytest.approx(round(m[i].std(ddof=1), 2))


def test_anova_needs_enough_days(spark):
    df = spark.createDataFrame([("a", "2024-01-01"), ("b", "2024-01-02")], "area string, date string")
    got = ST.anova_area(df.withColumn("date", F.to_date("date"))).first()
    assert got.status == "error" and got.f_stat is None and got.p_value is None
    assert ST.anova_area_means(df.withColumn("date", F.to_date("date"))).count() == 0


def test_daily_stats_bias_corrected_moments(spark):
    counts = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    rows = [(f"2024-01-{i + 1:02d}",) for i, c in enumerate(counts) for _ in range(c)]
    df = spark.createDataFrame(rows, "d string").withColumn("date", F.to_date("d"))
    got = ST.daily_stats(df).first()
    x = np.array(counts, float)
    n = len(x)
    m2, m3, m4 = ((x - x.mean()) ** 2).mean(), ((x - x.mean()) ** 3).mean(), ((x - x.mean()) ** 4).mean()
    g1, g2 = m3 / m2 ** 1.5, m4 / m2 ** 2 - 3
    skew = g1 * np.sqrt(n * (n - 1)) / (n - 2)
    kurt = (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6)
    assert got.total_days == n and got.median == np.median(x)
    assert got.q1 == pytest.approx(np.percentile(x, 25)) and got.q3 == pytest.approx(np.percentile(x, 75))
    assert got.skewness == pytest.approx(round(skew, 3)) and got.kurtosis == pytest.approx(round(kurt, 3))


def test_socio_corr_small_and_constant(spark):
    two = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 1.0, 5.0)],
                                "rate_per_1k double, unemployment_rate double, median_income double")
    assert tuple(ST.socio_corr(two).first()) == (0.0, 0.0)
    const = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 2.0, 5.0), (4.0, 2.0, None)],
                                  "rate_per_1k double, unemployment_rate double, median_income double")
    got = ST.socio_corr(const).first()
    assert got.corr_unemployment is None and got.corr_income == pytest.approx(1.0)


def test_hypothesis_report_says_what_the_tests_found(spark):
    # Made-up incidents: the category decides the period but not the district; one area is busier.
    rows = [(c, "Night" if c == "Theft" else "Day", d, a, date(2024, 1, 1 + day))
            for day in range(12) for c in ("Theft", "Fraud") for d in ("1", "2") for a, n in (("A", 1), ("B", 3 + day % 2)) for _ in range(n)]
    df = spark.createDataFrame(rows, "crime_category string, time_period string, district string, area string, date date")
    got = {r.test: r for r in ST.hypothesis_report(df).collect()}
    assert len(got) == 3
    period, district, areas = (got[k] for k in ("category_time_period", "category_district", "area_daily"))
    assert period.is_significant and period.interpretation == (
        f"Statistically significant association detected (p = {period.p_value:.4e} < 0.05). "
        "The distribution of 'crime_category' depends significantly on 'time_period'.")
    assert district.p_value == 1 and district.interpretation == (
        "No statistically significant association detected (p = 1.0000e+00 >= 0.05). "
        "'crime_category' and 'district' appear statistically independent.")
    assert areas.is_significant and areas.interpretation.startswith(f"Statistically significant variation across areas (F = {areas.statistic:.2f}, p = ")
    alone = {r.test: r for r in ST.hypothesis_report(df.filter("area = 'A'")).collect()}["area_daily"]
    assert tuple(alone) == ("area_daily", None, None, None, "Insufficient areas with data for ANOVA.")
