"""Loading and profiling of feed files against a plain Python reading of the same files."""

import collections
import csv
import datetime
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.operators import feed_loading as L
from blotter.plans import feeds
from blotter.schema import NA_TOKENS
from blotter.sources.feeds import map_headers
from blotter.sources.tables import read_feed_columns, read_feed_lines, table_path

LAYOUTS = {r"\d{4}-\d{2}-\d{2}": "%Y-%m-%d", r"\d{2}/\d{2}/\d{4}": "%m/%d/%Y", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}": "%Y-%m-%dT%H:%M:%S",
           r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}": "%Y-%m-%d %H:%M:%S"}


def plain_lines(folder):
    """Headers of each feed, and (feed, fields or None for a wrong count) of every data line, tokens as None."""
    heads, encoding = collections.defaultdict(dict), {}
    for h in pq.read_table(table_path(folder, "feed_columns")).to_pylist():
        heads[h["feed_id"]][h["ordinal"]] = h["header"]
        encoding[h["feed_id"]] = h["encoding"]
    lines = []
    for line in pq.read_table(table_path(folder, "feed_lines")).to_pylist():
        text = line["raw"].decode(encoding[line["feed_id"]], errors="replace")
        if line["line_no"] > 1 and text:
            fields = next(csv.reader(io.StringIO(text)))
            lines.append((line["feed_id"], tuple(None if f in NA_TOKENS else f for f in fields) if len(fields) == len(heads[line["feed_id"]]) else None))
    return heads, lines


def is_date(text):
    text = (text or "").strip()
    for shape, layout in LAYOUTS.items():
        if re.fullmatch(shape, text):
            try:
                return bool(datetime.datetime.strptime(text, layout))
            except ValueError:
                return False
    return False


def is_place(latitude, longitude):
    values = [(v or "").strip() for v in (latitude, longitude)]
    if not all(re.fullmatch(r"[+-]?\d+(\.\d+)?", v) for v in values):
        return False
    x, y = map(float, values)
    return -90 <= x <= 90 and -180 <= y <= 180 and (x, y) != (0, 0)


def plain_account(folder):
    heads, lines = plain_lines(folder)
    seen, account = set(), {}
    for feed, fields in lines:
        at = {f: o for f, _, o, _ in map_headers(sorted(heads[feed].items())) if o}
        row = account.setdefault(feed, [0] * 6)
        row[0] += 1
        if fields is None:
            row[1] += 1
        elif (feed, fields) in seen:
            row[2] += 1
        else:
            seen.add((feed, fields))
            value = {f: fields[o - 1] for f, o in at.items()}
            located = "latitude" in at and "longitude" in at
            row[3 if not is_date(value.get("date")) else 4 if located and not is_place(value["latitude"], value["longitude"]) else 5] += 1
    return {k: tuple(v) for k, v in account.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_line_is_accounted_for(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.feed_id: tuple(r)[1:] for r in feeds.feed_load(spark, folder).collect()}
    assert got == plain_account(folder)
    assert all(row[0] == sum(row[1:]) for row in got.values())


def test_stored_incidents(spark, sf001):
    outcomes = L.line_outcomes(read_feed_lines(spark, sf001), read_feed_columns(spark, sf001))
    rows = L.loaded_incidents(outcomes)
    assert rows.columns == L.INCIDENT_COLUMNS and not {"victim_name", "reporter_phone"} & set(outcomes.columns)
    made = rows.where("incident_id LIKE 'INC-%' AND length(incident_id) = 36").select("incident_id")
    assert made.count() == made.distinct().count() > 0
    assert rows.where("date IS NULL OR area IS NULL OR area = ''").count() == 0
    assert L.quarantined_lines(outcomes).where("file_name IS NULL OR line_no IS NULL").count() == 0


def made_up_feed(spark):
    # Made-up feeds: one without id and coordinates, one without a date, one that sent its header alone.
    columns = spark.createDataFrame(
        [(1, i, h, "utf-8") for i, h in enumerate(["Date", "Type", "Phone", "Remark"], 1)] + [(2, i, h, "latin-1") for i, h in enumerate(["id", "lat", "lon"], 1)] + [(3, 1, "Date", "utf-8")],
        "feed_id long, ordinal int, header string, encoding string")
    files = {("a", 1): ["Date,Type,Phone,Remark", "2024-01-05,theft,555-0100,x", "2024-01-05,theft,555-0100,x", "2024-01-05,theft,555-0100,y", "", "2024-01-05,theft", "soon,theft,NA,"],
             ("b", 2): ["id,lat,lon", "7,41.5,-87.5"], ("c", 3): ["Date"]}
    rows = [(name, feed, n, bytearray(line.encode())) for (name, feed), lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, feed_id long, line_no int, raw binary"), columns


def test_a_file_delivered_again_adds_only_duplicates(spark):
    lines, columns = made_up_feed(spark)
    account = {r.feed_id: tuple(r)[1:] for r in L.load_account(L.line_outcomes(lines, columns), lines).collect()}
    assert account == {1: (5, 1, 1, 1, 0, 2), 2: (1, 0, 0, 1, 0, 0), 3: (0, 0, 0, 0, 0, 0)}
    twice = lines.union(lines.withColumn("file_name", F.concat("file_name", F.lit("-again"))))
    outcomes = L.line_outcomes(twice, columns)
    assert {r.feed_id: tuple(r)[1:] for r in L.load_account(outcomes, twice).collect()} == {1: (10, 2, 5, 1, 0, 2), 2: (2, 0, 1, 1, 0, 0), 3: (0, 0, 0, 0, 0, 0)}
    ids = [{r.incident_id for r in L.loaded_incidents(o).collect()} for o in (outcomes, L.line_outcomes(lines, columns))]
    assert ids[0] == ids[1] and len(ids[0]) == 2
    assert sorted(map(tuple, L.quarantined_lines(outcomes).collect())) == [(1, "a", 6, 2), (1, "a-again", 6, 2)]


def suggested(values):
    present = [v for v in values if v is not None]
    if not values:
        return "object"
    if not present:
        return "float64"
    if len(present) == len(values) and set(present) <= {"True", "False", "TRUE", "FALSE", "true", "false"}:
        return "bool"
    if len(present) == len(values) and all(re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) and -2**63 <= int(v) < 2**63 for v in present):
        return "int64"
    return "float64" if all(re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", v) for v in present) else "object"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_equals_a_plain_reading(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    heads, lines = plain_lines(folder)
    values = collections.defaultdict(list)
    for feed, fields in lines:
        for ordinal, value in enumerate(fields or (), 1):
            values[feed, ordinal].append(value)
    got = {(r.feed_id, r.ordinal): tuple(r)[2:] for r in feeds.feed_profile(spark, folder).collect()}
    for feed, names in heads.items():
        for ordinal, header in names.items():
            column = values[feed, ordinal]
            missing = column.count(None)
            name, total, gaps, percent, kind = got.pop((feed, ordinal))
            assert (name, total, gaps, kind) == (header, len(column), missing, suggested(column)), (feed, ordinal)
            assert percent == pytest.approx(100 * missing / len(column) if column else 0, abs=0.0051)
    assert not got


def test_suggested_types(spark):
    # Made-up columns, one for each rule.
    columns = {"whole": [" 1", "-2 "], "gaps": ["1", "NA"], "large": ["1", "9223372036854775808"], "real": ["1.", "-.5e3"], "flags": ["TRUE", "false"],
               "flag gaps": ["True", ""], "empty": ["", "NULL"], "point": [".", "1"], "words": ["1", "one"]}
    head = spark.createDataFrame([(1, i, name, "utf-8") for i, name in enumerate(columns, 1)], "feed_id long, ordinal int, header string, encoding string")
    texts = [",".join(columns), *(",".join(v[i] for v in columns.values()) for i in range(2))]
    lines = spark.createDataFrame([("a", 1, n, bytearray(t.encode())) for n, t in enumerate(texts, 1)], "file_name string, feed_id long, line_no int, raw binary")
    assert {r.header: r.data_type for r in L.profile_feed_columns(lines, head).collect()} == {
        "whole": "int64", "gaps": "float64", "large": "float64", "real": "float64", "flags": "bool", "flag gaps": "object", "empty": "float64", "point": "object", "words": "object"}
