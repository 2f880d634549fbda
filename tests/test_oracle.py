"""Every plan that has a ``<NAME>_SQL`` constant beside it must equal that SQL run in DuckDB."""

import importlib

import pytest

from oracle import assert_same_rows

MODULES = ["cleaning", "exploration", "series", "statistics", "feeds", "forecasting", "storage", "hotspots"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"blotter.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr != "FEATURES_SQL":
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    out.append((m, name))
    return out


CASES = _cases()
# Shapes with nulls, repeated rows and repeated keys exercise the cleaning and grouping edges.
ODD_MODULES = {"cleaning", "exploration", "storage"}


def test_cases_were_found():
    assert len(CASES) >= 50


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
def test_matches_sql(spark, sf001, module, name):
    mod = importlib.import_module(f"blotter.plans.{module}")
    assert_same_rows(getattr(mod, name)(spark, sf001), sf001, getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", [c for c in CASES if c[0] in ODD_MODULES],
                         ids=[f"{m}.{n}" for m, n in CASES if m in ODD_MODULES])
def test_matches_sql_on_odd_rows(spark, odd_dir, module, name):
    mod = importlib.import_module(f"blotter.plans.{module}")
    assert_same_rows(getattr(mod, name)(spark, odd_dir), odd_dir, getattr(mod, name.upper() + "_SQL"))
