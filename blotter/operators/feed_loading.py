"""Load delivered feed files as clean incidents, and profile their columns before that.

Feeds differ in their columns, so a repeated line is recognised by all its fields, mapped
or not, before they are brought to the canonical ones.  Every line ends in one row of the
result with what became of it, so the figures of a feed come from the stored table itself
and always add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.datetime import combine_date_time
from blotter.functions.text import na_to_null
from blotter.operators.cleaning import annotate
from blotter.operators.privacy import pii_name_flag
from blotter.schema import CANONICAL_FIELDS
from blotter.sources.feeds import column_mapping, decode_line, feed_encodings, split_fields

STORED, WRONG_FIELD_COUNT, INVALID_DATE, INVALID_COORDS = "stored", "wrong_field_count", "invalid_date", "invalid_coords"
OUTCOME = "outcome"

INCIDENT_COLUMNS = ["incident_id", "date", "time", "datetime", "crime_category", "area", "district",
                    "latitude", "longitude", "location_type", "description", "feed_id"]

# A number: optional sign, digits with at most one decimal point, optional exponent; white space around it doesn't matter.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_WHOLE = r"^\s*[+-]?\d+\s*$"
_BOOLEANS = [spelling for word in ("True", "False") for spelling in (word, word.upper(), word.lower())]


def feed_layouts(feed_columns: DataFrame) -> DataFrame:
    """One row for each feed: encoding, number of fields, and the position of each canonical field.

    Headers that name personal data have no position, so their values are never read.
    """
    mapped = column_mapping(feed_columns).withColumn("ordinal", F.when(~pii_name_flag("header"), F.col("ordinal")))
    positions = mapped.groupBy("feed_id").agg(*(F.max(F.when(F.col("canonical_field") == f, F.col("ordinal"))).alias(f"at_{f}") for f in CANONICAL_FIELDS))
    widths = feed_columns.groupBy("feed_id").agg(F.count_distinct("ordinal").alias("width"))
    return feed_encodings(feed_columns).join(widths, "feed_id").join(positions, "feed_id")


def data_lines(feed_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every non-blank line after the header with its ``fields`` (missing-value tokens null) and its feed's layout."""
    lines = feed_lines.where("line_no > 1").join(layouts, "feed_id", "left")
    lines = lines.withColumn("text", decode_line(F.col("raw"), F.col("encoding"))).where("text != ''")
    return lines.withColumn("fields", F.transform(split_fields(F.col("text")), na_to_null)).drop("raw", "text", "encoding")


def line_outcomes(feed_lines: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """What became of every data line: the incident columns, ``outcome`` and ``copies``.

    A row stands for all copies of a line in its feed, under whatever file names they came.
    Lines with a wrong field count are not compared; they keep ``file_name``,
    ``line_no`` and ``field_count`` and have no incident columns.  Feeds without an id column
    get ids made from the line's content, the same in every run.  A feed without
    coordinates skips the check of them; one without a date loses all lines to the date check.
    """
    lines = data_lines(feed_lines, feed_layouts(feed_columns))
    wrong = ~F.coalesce(F.size("fields") == F.col("width"), F.lit(False))
    at = [f"at_{f}" for f in CANONICAL_FIELDS]
    lines = lines.select("feed_id", *at, F.when(~wrong, F.col("fields")).alias("fields"),
                         *(F.when(wrong, value).alias(name) for name, value in (("file_name", F.col("file_name")), ("line_no", F.col("line_no").cast("int")), ("field_count", F.size("fields")))))
    # The positions are the same in all of a feed's lines; as keys they would only make the rows longer.
    distinct = lines.groupBy("feed_id", "fields", "file_name", "line_no", "field_count").agg(F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in at))

    content_id = F.concat(F.lit("INC-"), F.substring(F.sha2(F.to_json(F.struct("feed_id", "fields")), 256), 1, 32))
    canonical = {f: F.when(F.col(f"at_{f}").isNotNull(), F.get("fields", F.col(f"at_{f}") - 1)) for f in CANONICAL_FIELDS}
    canonical["incident_id"] = F.when(F.col("at_incident_id").isNull(), content_id).otherwise(canonical["incident_id"])
    rows = annotate(distinct.withColumns(canonical))
    located = F.col("at_latitude").isNotNull() & F.col("at_longitude").isNotNull()
    outcome = F.when(F.col("file_name").isNotNull(), WRONG_FIELD_COUNT).when(~F.col("_date_ok"), INVALID_DATE).when(
        located & ~F.coalesce("_coord_ok", F.lit(False)), INVALID_COORDS).otherwise(STORED)
    typed = {"date": F.col("_day"), "datetime": combine_date_time(F.col("_day"), F.col("_tod")), "latitude": F.col("_lat"), "longitude": F.col("_lon"), "feed_id": F.col("feed_id")}
    read = F.col("file_name").isNull()
    return rows.select(*((typed.get(c, F.col(c)) if c == "feed_id" else F.when(read, typed.get(c, F.col(c)))).alias(c) for c in INCIDENT_COLUMNS),
                       "file_name", "line_no", "field_count", "copies", outcome.alias(OUTCOME))


def loaded_incidents(outcomes: DataFrame) -> DataFrame:
    """The clean incidents among stored line outcomes."""
    return outcomes.where(F.col(OUTCOME) == STORED).select(*INCIDENT_COLUMNS)


def quarantined_lines(outcomes: DataFrame) -> DataFrame:
    """File and number of the lines whose field count differs from their header's."""
    return outcomes.where(F.col(OUTCOME) == WRONG_FIELD_COUNT).select("feed_id", "file_name", "line_no", "field_count")


def load_account(outcomes: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """For each delivering feed, how many data lines came and what became of them."""
    def rows(kind: str) -> Column:
        return F.count_if(F.col(OUTCOME) == kind)

    compared = F.when(F.col(OUTCOME) != WRONG_FIELD_COUNT, F.col("copies") - 1)
    counts = outcomes.groupBy("feed_id").agg(
        F.sum("copies").alias("data_lines"), F.sum(F.when(F.col(OUTCOME) == WRONG_FIELD_COUNT, F.col("copies"))).alias("wrong_field_count"), F.sum(compared).alias("duplicates_removed"),
        rows(INVALID_DATE).alias("invalid_dates_removed"), rows(INVALID_COORDS).alias("invalid_coords_removed"), rows(STORED).alias("stored_rows"))
    # Feeds that sent headers alone have no outcomes.
    feeds = feed_lines.select("feed_id").distinct()
    return feeds.join(counts, "feed_id", "left").select("feed_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]))


def profile_feed_columns(feed_lines: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """Rows, missing values and the type that the values suggest, for every header of every feed.

    Types are ruled out value by value, so tasks keep one flag for each type that still fits
    and the flags are combined.  A column is ``bool`` or ``int64`` only if no value is
    missing; numbers with gaps, and columns without any value, are ``float64``.
    """
    lines = data_lines(feed_lines, feed_layouts(feed_columns)).where(F.size("fields") == F.col("width"))
    value, cells = F.col("value"), lines.select("feed_id", F.posexplode("fields").alias("at", "value"))
    whole = value.rlike(_WHOLE) & F.trim(F.regexp_replace(value, r"\s+", "")).try_cast("bigint").isNotNull()
    seen = cells.groupBy("feed_id", (F.col("at") + 1).alias("ordinal")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(value.isNull()).alias("missing_count"),
        F.bool_and(value.isin(_BOOLEANS)).alias("booleans"), F.bool_and(whole).alias("whole"), F.bool_and(value.rlike(_NUMBER)).alias("numbers"))
    full = F.col("missing_count") == 0
    kind = (F.when(F.col("total_rows").isNull(), "object").when(F.col("missing_count") == F.col("total_rows"), "float64")
            .when(full & F.col("booleans"), "bool").when(full & F.col("whole"), "int64").when(F.col("numbers"), "float64").otherwise("object"))
    headers = feed_columns.select("feed_id", "ordinal", "header")
    return headers.join(seen, ["feed_id", "ordinal"], "left").select(
        "feed_id", F.col("ordinal").cast("int").alias("ordinal"), "header", F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("missing_count", F.lit(0)).cast("bigint").alias("missing_count"),
        F.coalesce(F.round(F.col("missing_count") * 100.0 / F.col("total_rows"), 2), F.lit(0.0)).cast("double").alias("missing_pct"), kind.alias("data_type"))
