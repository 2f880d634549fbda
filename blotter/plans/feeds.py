"""Query plans over delivered feed files: scanning, encoding detection, header mapping, ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import feed_loading as L
from blotter.schema import PII_KEYWORDS
from blotter.session import warehouse_dir
from blotter.sinks import store as S
from blotter.sources import feeds as FD
from blotter.sources.tables import read_feed_columns, read_feed_lines


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every data line of the delivered files, beside its header."""
    return FD.csv_fields(read_feed_lines(spark, data_dir), read_feed_columns(spark, data_dir))


def encoding_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected versus declared encoding per delivered file."""
    return FD.encoding_probe(read_feed_lines(spark, data_dir), read_feed_columns(spark, data_dir))


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical field -> published header per feed, with critical gaps flagged."""
    return FD.column_mapping(read_feed_columns(spark, data_dir))


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed headers that name personal data."""
    return FD.pii_headers(read_feed_columns(spark, data_dir))


PII_SCAN_SQL = f"""
SELECT DISTINCT feed_id, ordinal, header FROM feed_columns
WHERE regexp_replace(lower(header), '[^a-z0-9]', '_', 'g') IN ({", ".join("'" + k + "'" for k in PII_KEYWORDS)})"""


def feed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical text rows of all well-formed data lines of the delivered files.

    Alongside the rows, the run records lines quarantined for a wrong field
    count, the header mapping per feed (with unmapped critical fields) and
    the personal-data headers per feed, each as a stored table.
    """
    root = warehouse_dir(spark)
    run = FD.ingest_feed_files(read_feed_lines(spark, data_dir), read_feed_columns(spark, data_dir))
    S.replace_table(run.quarantine, root, "feed_quarantine")
    S.replace_table(run.mapping, root, "feed_mapping")
    S.replace_table(run.pii, root, "feed_personal_data")
    return S.replace_table(run.rows, root, "feed_rows")


def feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files as clean incidents and account for every data line of each feed.

    One table, ``feed_load``, keeps what became of every line, in a folder for each outcome:
    ``outcome=stored`` holds the incidents, ``outcome=wrong_field_count`` file and number
    of the lines that could not be read.  Headers that name personal data are listed in
    ``feed_personal_data``; their values are not stored.
    """
    root, lines, columns = warehouse_dir(spark), read_feed_lines(spark, data_dir), read_feed_columns(spark, data_dir)
    S.replace_table(FD.pii_headers(columns), root, "feed_personal_data")
    outcomes = S.replace_table(L.line_outcomes(lines, columns), root, "feed_load", partition_by=L.OUTCOME)
    return L.load_account(outcomes, lines)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values and suggested data type of every column of the delivered feeds, before any mapping."""
    return L.profile_feed_columns(read_feed_lines(spark, data_dir), read_feed_columns(spark, data_dir))
