"""Incident analytics on Spark: ingest, clean, explore, cluster, test and forecast incident reports.

Subpackages: ``functions`` (column expressions), ``sources`` (tables and feed
files), ``operators`` (DataFrame transformations), ``sinks`` (stored tables),
``streaming`` (Structured Streaming jobs) and ``plans`` (one function per query,
``(spark, data_dir) -> DataFrame``).
"""

__version__ = "0.1.0"
