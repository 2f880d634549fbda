"""Personal-data detection on column names and suppression of flagged columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.schema import PII_KEYWORDS


def normalise_pii_name(name: str) -> str:
    """Lower-case with every character outside a-z0-9 replaced by '_'."""
    return re.sub(r"[^a-z0-9]", "_", name.lower())


def is_pii_name(name: str) -> bool:
    """Whole-name match of the normalised name against the sensitive keywords."""
    return normalise_pii_name(name) in PII_KEYWORDS


def pii_name_flag(header: Column) -> Column:
    """Column form of :func:`is_pii_name` for a table of header names."""
    return F.regexp_replace(F.lower(header), "[^a-z0-9]", "_").isin(PII_KEYWORDS)


def suppress_pii(df: DataFrame, mode: str = "drop") -> DataFrame:
    """Remove (``drop``) or pseudonymise (``mask``: SHA-256 of the text) columns that denote personal data.

    All rows and all other columns are kept unchanged.
    """
    if mode == "drop":
        return df.select([c for c in df.columns if not is_pii_name(c)])
    if mode == "mask":
        return df.select([F.sha2(F.col(c).cast("string"), 256).alias(c) if is_pii_name(c) else F.col(c)
                          for c in df.columns])
    raise ValueError("mode must be 'drop' or 'mask'")
