import csv
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.sources import feeds as FD
from blotter.sources.tables import read_feed_columns, read_feed_lines, table_path


def _python_parse(data_dir):
    """Decode every line with the declared codec and split it with the csv module."""
    lines = pq.read_table(table_path(data_dir, "feed_lines")).to_pylist()
    heads = pq.read_table(table_path(data_dir, "feed_columns")).to_pylist()
    enc = {h["feed_id"]: h["encoding"] for h in heads}
    out = {}
    for ln in lines:
        codec = "latin-1" if enc[ln["feed_id"]] == "latin-1" else "utf-8"
        text = ln["raw"].decode(codec, errors="replace")
        if text == "":
            continue
        out[(ln["file_name"], ln["line_no"])] = (ln["feed_id"], next(csv.reader(io.StringIO(text))))
    return out, heads


@pytest.fixture(scope="module")
def parsed(sf001):
    return _python_parse(sf001)


def test_csv_fields_match_python_reader(spark, sf001, parsed):
    lines, _ = parsed
    got = FD.csv_fields(read_feed_lines(spark, sf001), read_feed_columns(spark, sf001)).collect()
    want = []
    for (f, n), (_, fields) in lines.items():
        if n == 1:
            continue
        header = lines[(f, 1)][1]
        for i, v in enumerate(fields):
            want.append((f, n, i + 1, header[i] if i < len(header) else None, v))
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_encoding_probe_matches_byte_decoding(spark, sf001):
    lines = pq.read_table(table_path(sf001, "feed_lines")).to_pylist()
    ok = {}
    for ln in lines:
        try:
            ln["raw"].decode("utf-8")
            good = True
        except UnicodeDecodeError:
            good = False
        ok[ln["file_name"]] = ok.get(ln["file_name"], True) and good
    got = {r.file_name: r.detected_encoding for r in FD.encoding_probe(read_feed_lines(spark, sf001),
                                                                     read_feed_columns(spark, sf001)).collect()}
    assert got == {f: ("utf-8" if g else "latin-1") for f, g in ok.items()}


def test_header_mapping_fixture():
    heads = ["Date_Occurred", "Time_Occurred", "Offense_Type", "Area_Name", "LAT", "LON"]
    got = {f: h for f, h, _, _ in FD.map_headers(list(enumerate(heads, 1))) if h}
    assert got == {"date": "Date_Occurred", "time": "Time_Occurred", "crime_category": "Offense_Type",
                   "area": "Area_Name", "latitude": "LAT", "longitude": "LON"}


def test_header_mapping_exact_before_partial():
    # 'Incident Date' only matches date partially; 'event_date' is an exact alias and wins.
    got = {f: (h, k) for f, h, _, k in FD.map_headers([(1, "Incident Date"), (2, "event_date"), (3, "x")])}
    assert got["date"] == ("Incident Date", "exact")
    assert got["longitude"] == ("x", "exact")


def test_pii_names(spark):
    from blotter.operators.privacy import is_pii_name

    assert [is_pii_name(n) for n in ["victim_name", "Phone Number", "SSN", "date", "customer_phone", "crime_type"]] == [
        True, True, True, False, False, False]


def test_feed_ingest_matches_python(spark, sf001, parsed):
    lines, heads = parsed
    res = FD.ingest_feed_files(read_feed_lines(spark, sf001), read_feed_columns(spark, sf001))
    mapping = {}
    for r in res.mapping.collect():
        mapping.setdefault(r.feed_id, {})[r.canonical_field] = r.ordinal
    widths = {}
    for h in heads:
        widths[h["feed_id"]] = max(widths.get(h["feed_id"], 0), h["ordinal"])
    from blotter.schema import CANONICAL_FIELDS, NA_TOKENS

    want, bad = [], []
    for (f, n), (feed, fields) in lines.items():
        if n == 1:
            continue
        if len(fields) != widths[feed]:
            bad.append((f, n))
            continue
        row = []
        for c in CANONICAL_FIELDS:
            o = mapping[feed].get(c)
            v = fields[o - 1] if o else None
            row.append(None if v in NA_TOKENS else v)
        want.append((f, n, feed, *row))
    assert sorted(tuple(r) for r in res.rows.collect()) == sorted(want)
    assert sorted((r.file_name, r.line_no) for r in res.quarantine.collect()) == sorted(bad)


def test_fields_are_split_from_the_left(spark):
    # Made-up lines with stray, escaped and unclosed quotes.
    lines = {'a,5" pipe,b': ["a", '5" pipe,b'], ',"x, ""y""",': ["", 'x, "y"', ""], "": [""], "a,,b": ["a", "", "b"], 'a,"b': ["a", '"b']}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r.line: r.f for r in df.select("line", FD.split_fields(F.col("line")).alias("f")).collect()} == lines
