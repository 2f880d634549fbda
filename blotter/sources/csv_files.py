"""Reading incident reports from plain CSV files, as delivered by open-data portals.

Every field is read as text (types come from the cleaning step).  The
encoding is detected from the bytes when not given: files that are valid
UTF-8 are read as UTF-8, anything else as Latin-1, which decodes every byte.
Headers are mapped to the canonical fields and personal-data columns are
flagged in the same call.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import null_missing_tokens
from blotter.operators.privacy import is_pii_name
from blotter.schema import CRITICAL_FIELDS
from blotter.sources.feeds import map_headers


@dataclass
class LoadedCsv:
    reports: DataFrame  # canonical names where mapped, other columns kept; tokens nulled
    mapping: dict[str, str]  # canonical field -> source column
    missing_critical: list[str]
    pii_columns: list[str]
    encoding: str


def detect_encoding(spark: SparkSession, path: str) -> str:
    """'utf-8' when every line is valid UTF-8, else 'latin-1' (one distributed pass, stops early)."""
    lines = spark.read.option("wholetext", False).text(path)
    bad = lines.filter(~F.is_valid_utf8(F.col("value"))).limit(1).count()
    return "latin-1" if bad else "utf-8"


def load_csv(spark: SparkSession, path: str, encoding: str | None = None,
             overrides: dict[str, str | None] | None = None) -> LoadedCsv:
    """Read CSV files with a header row, map them to canonical names and flag personal data.

    ``overrides`` replaces the automatic choice for a field (None = not mapped).
    """
    enc = encoding or detect_encoding(spark, path)
    charset = "ISO-8859-1" if enc.lower().replace("_", "-") in ("latin-1", "latin1", "iso-8859-1") else "UTF-8"
    raw = (spark.read.option("header", True).option("encoding", charset).option("multiLine", True)
           .option("escape", '"').option("inferSchema", False).csv(path))
    mapped = {f: h for f, h, _, _ in map_headers(list(enumerate(raw.columns, 1))) if h}
    for field, header in (overrides or {}).items():
        if header is None:
            mapped.pop(field, None)
        else:
            mapped[field] = header
    renamed = rename_to_canonical(raw, mapped)
    return LoadedCsv(
        reports=null_missing_tokens(renamed),
        mapping=mapped,
        missing_critical=[f for f in CRITICAL_FIELDS if f not in mapped],
        pii_columns=[c for c in raw.columns if is_pii_name(c)],
        encoding=enc,
    )


def rename_to_canonical(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename mapped source columns to their canonical names (one projection).

    When two fields map to one source column, the later field in canonical
    order takes the name.
    """
    by_source = {}
    for field, source in mapping.items():
        if source in df.columns:
            by_source[source] = field
    return df.select([F.col(f"`{c}`").alias(by_source.get(c, c)) for c in df.columns])
