"""Readers for the incident tables kept as Parquet folders or files under one data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INCIDENT_REPORTS = "incident_reports"
FEED_LINES = "feed_lines"
FEED_COLUMNS = "feed_columns"
AREA_PROFILES = "area_profiles"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (``<name>.parquet``) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident reports: every field text except ``feed_id`` and ``loaded_at``."""
    return read_table(spark, data_dir, INCIDENT_REPORTS)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def read_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_COLUMNS)


def read_area_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AREA_PROFILES)
