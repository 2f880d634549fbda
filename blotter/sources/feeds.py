"""Delivered CSV feed files stored line by line: decoding, field splitting, header mapping.

A feed file arrives as rows (file_name, line_no, raw bytes); line 1 is the
header.  Decoding, splitting and mapping are column expressions and joins on
small per-feed tables, so files of any size are processed in parallel and no
file is ever gathered in one task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import na_to_null
from blotter.operators.privacy import pii_name_flag
from blotter.schema import CANONICAL_FIELDS, CRITICAL_FIELDS, FIELD_ALIASES

# A field after its comma, read from the left: plain characters and quoted parts; a quote that is never closed runs to the end.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'


def feed_encodings(feed_columns: DataFrame) -> DataFrame:
    """One row per feed with its declared encoding."""
    return feed_columns.groupBy("feed_id").agg(F.first("encoding").alias("encoding"))


def decode_line(raw: Column, encoding: Column) -> Column:
    """Text of a line's bytes in the declared encoding ('utf-8' or 'latin-1').

    Latin-1 decodes every byte; invalid UTF-8 sequences become U+FFFD instead
    of failing the job.
    """
    utf8 = F.make_valid_utf8(raw.cast("string"))
    return F.when(F.lower(encoding).isin("latin-1", "latin1", "iso-8859-1"), F.decode(raw, "ISO-8859-1")).otherwise(utf8)


def split_fields(line: Column) -> Column:
    """Fields of one CSV line: commas outside quotes separate; a quoted field loses its quotes, "" -> "."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, 2, F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(parts, unquote)


def decoded_lines(feed_lines: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """Lines with their text (declared encoding) and fields; blank lines dropped."""
    enc = feed_encodings(feed_columns)
    lines = feed_lines.join(enc, "feed_id", "left").withColumn("text", decode_line(F.col("raw"), F.col("encoding")))
    lines = lines.filter(F.col("text") != "")
    return lines.withColumn("fields", split_fields(F.col("text"))).drop("raw")


def csv_fields(feed_lines: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """One row per field of every non-blank data line, next to the header field at its position."""
    lines = decoded_lines(feed_lines, feed_columns)
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.posexplode("fields").alias("pos", "header")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("ordinal"), "header")
    data = lines.filter(F.col("line_no") > 1).select(
        "file_name", "line_no", F.posexplode("fields").alias("pos", "value")).select(
        "file_name", F.col("line_no").cast("int"), (F.col("pos") + 1).cast("int").alias("ordinal"), "value")
    return data.join(headers, ["file_name", "ordinal"], "left").select("file_name", "line_no", "ordinal", "header", "value")


def encoding_probe(feed_lines: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """Per file: 'utf-8' when every line is valid UTF-8, else 'latin-1'; compared with the declaration."""
    per_file = feed_lines.groupBy("file_name", "feed_id").agg(
        F.bool_and(F.is_valid_utf8(F.col("raw").cast("string"))).alias("_utf8"))
    enc = feed_encodings(feed_columns).withColumnRenamed("encoding", "declared_encoding")
    out = per_file.join(enc, "feed_id", "left")
    detected = F.when(F.col("_utf8"), "utf-8").otherwise("latin-1")
    return out.select("file_name", "feed_id", detected.alias("detected_encoding"), "declared_encoding",
                      F.coalesce(detected == F.col("declared_encoding"), F.lit(False)).alias("matches"))


def normalise_header(name: str) -> str:
    """Lower-case with every character outside a-z0-9 removed."""
    return re.sub(r"[^a-z0-9]", "", str(name).lower())


def map_headers(headers: list[tuple[int, str]], strict: bool = False) -> list[tuple[str, str | None, int | None, str | None]]:
    """Map one feed's (ordinal, header) list to the canonical fields.

    Fields are taken in canonical order.  Exact pass: the first alias whose
    normalised form equals a header's, lowest ordinal.  Failing that, partial
    pass: the first alias for which a header not mapped to an earlier field
    contains it or is contained in it, lowest ordinal.  ``strict`` skips
    aliases shorter than three characters (``id``, ``x``, ``y``) and empty
    normalised headers in the partial pass, which otherwise match almost anything.
    """
    cols = sorted(headers)
    norm = [(o, h, normalise_header(h)) for o, h in cols]
    used: set[int] = set()
    out = []
    for field in CANONICAL_FIELDS:
        hit = None
        for alias in FIELD_ALIASES[field]:
            a = normalise_header(alias)
            hit = next(((o, h, "exact") for o, h, n in norm if n == a), None)
            if hit:
                break
        if hit is None:
            for alias in FIELD_ALIASES[field]:
                a = normalise_header(alias)
                if strict and len(a) < 3:
                    continue
                hit = next(((o, h, "partial") for o, h, n in norm
                            if (a in n or n in a) and o not in used and not (strict and n == "")), None)
                if hit:
                    break
        if hit:
            used.add(hit[0])
            out.append((field, hit[1], hit[0], hit[2]))
        else:
            out.append((field, None, None, None))
    return out


MAPPING_SCHEMA = ("feed_id long, canonical_field string, header string, ordinal int, match_kind string, "
                  "critical_missing boolean")


def _map_feed(pdf: pd.DataFrame) -> pd.DataFrame:
    feed = int(pdf["feed_id"].iloc[0])
    rows = map_headers(list(zip(pdf["ordinal"].astype(int), pdf["header"].astype(str))))
    return pd.DataFrame(
        [(feed, f, h, o, k, h is None and f in CRITICAL_FIELDS) for f, h, o, k in rows],
        columns=["feed_id", "canonical_field", "header", "ordinal", "match_kind", "critical_missing"],
    ).astype({"ordinal": "Int32"})


def column_mapping(feed_columns: DataFrame) -> DataFrame:
    """Canonical field -> header per feed; each group is one feed's header list (tens of names)."""
    heads = feed_columns.select("feed_id", "ordinal", "header").dropDuplicates(["feed_id", "ordinal"])
    return heads.groupBy("feed_id").applyInPandas(_map_feed, MAPPING_SCHEMA)


def pii_headers(feed_columns: DataFrame) -> DataFrame:
    """Headers whose whole normalised name is a personal-data keyword."""
    heads = feed_columns.select("feed_id", "ordinal", "header").dropDuplicates(["feed_id", "ordinal"])
    return heads.filter(pii_name_flag(F.col("header")))


@dataclass
class FeedIngest:
    """Products of one feed ingestion run (all lazy)."""

    rows: DataFrame  # canonical text rows of well-formed data lines
    quarantine: DataFrame  # data lines with a wrong field count
    mapping: DataFrame  # canonical field -> header per feed, critical gaps flagged
    pii: DataFrame  # personal-data headers per feed (never carried into rows)


def ingest_feed_files(feed_lines: DataFrame, feed_columns: DataFrame) -> FeedIngest:
    """Decode, split and map delivered feed files into canonical text rows."""
    mapping = column_mapping(feed_columns)
    ords = (mapping.groupBy("feed_id").pivot("canonical_field", CANONICAL_FIELDS).agg(F.first("ordinal")))
    widths = feed_columns.groupBy("feed_id").agg(F.count_distinct("ordinal").alias("_width"))
    lines = decoded_lines(feed_lines, feed_columns).filter(F.col("line_no") > 1)
    lines = lines.join(widths, "feed_id", "left").join(ords, "feed_id", "left")
    good = F.size("fields") == F.col("_width")
    quarantine = lines.filter(~F.coalesce(good, F.lit(False))).select(
        "file_name", F.col("line_no").cast("int"), "feed_id", F.size("fields").alias("field_count"),
        F.col("_width").alias("expected_fields"))
    kept = lines.filter(good)
    rows = kept.select(
        "file_name", F.col("line_no").cast("int"), "feed_id",
        *[na_to_null(F.when(F.col(f).isNotNull(), F.element_at("fields", F.col(f)))).alias(f) for f in CANONICAL_FIELDS],
    )
    return FeedIngest(rows=rows, quarantine=quarantine, mapping=mapping, pii=pii_headers(feed_columns))
