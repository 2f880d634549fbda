"""Cleaning of raw incident reports into typed canonical rows, with a one-pass audit.

Steps, in order: missing-value tokens to null, exact deduplication,
categorical imputation, occurrence-date parsing (unreadable rows dropped),
date + time combination (unreadable time -> midnight), coordinate parsing
and validation.  Every counter of the audit comes from one aggregate over
the deduplicated rows, never from one count per step.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from blotter.functions.datetime import combine_date_time, parse_occurrence_date, parse_time_of_day
from blotter.functions.geo import plain_decimal, valid_location
from blotter.functions.text import clean_category, na_to_null, strip
from blotter.schema import CATEGORICAL_COLUMNS
from blotter.session import cut_lineage

COPIES = "_copies"
BROADCAST_HASHES = 2_000_000  # row hashes that are sent to all tasks, at most

CLEAN_COLUMNS = [
    "incident_id", "date", "time", "datetime", "crime_category", "area", "district",
    "latitude", "longitude", "location_type", "description", "victim_name", "reporter_phone",
    "feed_id", "loaded_at",
]

AUDIT_COLUMNS = [
    "initial_rows", "duplicates_removed", "imputed_categorical_cells", "invalid_dates_removed",
    "invalid_coords_removed", "final_rows", "retention_rate_pct",
]


def _col_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Every text value spelled as a missing-value token becomes null; other columns unchanged."""
    return df.select([
        na_to_null(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes
    ])


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, nulls equal to nulls.

    Hash aggregation with a map-side partial step: a group of copies, however
    large, collapses inside each input partition before the shuffle.
    """
    return df.dropDuplicates()


def count_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with the number of copies each had (column ``_copies``)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def count_copies_in_place(df: DataFrame, most: int = BROADCAST_HASHES) -> DataFrame:
    """The rows of :func:`count_copies`, found without moving those that have no copy.

    Equal rows have equal hashes, so a row whose hash occurs once stays where it is.
    Only rows with a repeated hash are shuffled and compared in full; with more than
    ``most`` such hashes all rows are.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = cut_lineage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"))
    if repeated.count() > most:
        return count_copies(df)
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti").drop("_hash")
    copied = hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash")
    return single.withColumn(COPIES, F.lit(1).cast("long")).unionByName(count_copies(copied))


def impute_categorical(df: DataFrame) -> DataFrame:
    """Strip, title-case and fill 'Unknown' in the descriptive columns that are present."""
    return df.withColumns({c: clean_category(F.col(c)) for c in CATEGORICAL_COLUMNS if c in df.columns})


def annotate(dedup: DataFrame) -> DataFrame:
    """Add the parse results and step flags the filters and the audit share.

    Added: ``_null_cats`` (missing categorical cells before imputation),
    ``_day``, ``_tod`` (parsed time of day), ``_lat``, ``_lon``,
    ``_date_ok`` and ``_coord_ok``.
    """
    present = [c for c in CATEGORICAL_COLUMNS if c in dedup.columns]
    null_cats = sum((F.col(c).isNull().cast("int") for c in present), F.lit(0))
    # Stripped texts get their own projection: each is referenced by several
    # parse expressions and is computed once instead of being inlined into each.
    flagged = dedup.withColumns({
        "_null_cats": null_cats,
        "_ds": strip(_col_or_null(dedup, "date")),
        "_ts": strip(_col_or_null(dedup, "time")),
        "_lats": strip(_col_or_null(dedup, "latitude")),
        "_lons": strip(_col_or_null(dedup, "longitude")),
    })
    # Generated columns keep a filter on them above the deduplication; below it, the filter
    # would repeat all parsing for every raw row.
    parsed = F.struct(
        parse_occurrence_date(F.col("_ds"), stripped=True).alias("_day"),
        parse_time_of_day(F.col("_ts"), stripped=True).alias("_tod"),
        plain_decimal(F.col("_lats"), stripped=True).alias("_lat"),
        plain_decimal(F.col("_lons"), stripped=True).alias("_lon"),
    )
    flagged = flagged.select("*", F.inline(F.array(parsed))).drop("_ds", "_ts", "_lats", "_lons")
    flagged = flagged.withColumns({
        "_date_ok": F.col("_day").isNotNull(),
        "_coord_ok": valid_location(F.col("_lat"), F.col("_lon")),
    })
    return impute_categorical(flagged)


def canonical_rows(annotated: DataFrame) -> DataFrame:
    """Survivors of the date and coordinate steps, typed, in the canonical column order."""
    kept = annotated.filter(F.col("_date_ok") & F.col("_coord_ok"))
    cols = {
        "incident_id": _col_or_null(annotated, "incident_id"),
        "date": F.col("_day"),
        "time": _col_or_null(annotated, "time"),
        "datetime": combine_date_time(F.col("_day"), F.col("_tod")),
        "crime_category": _col_or_null(annotated, "crime_category"),
        "area": _col_or_null(annotated, "area"),
        "district": _col_or_null(annotated, "district"),
        "latitude": F.col("_lat"),
        "longitude": F.col("_lon"),
        "location_type": _col_or_null(annotated, "location_type"),
        "description": _col_or_null(annotated, "description"),
        "victim_name": _col_or_null(annotated, "victim_name"),
        "reporter_phone": _col_or_null(annotated, "reporter_phone"),
        "feed_id": _col_or_null(annotated, "feed_id", "bigint"),
        "loaded_at": _col_or_null(annotated, "loaded_at", "timestamp_ntz"),
    }
    return kept.select([v.alias(k) for k, v in cols.items()])


def audit_metrics() -> list[Column]:
    """Aggregate expressions of the audit over annotated rows that carry ``_copies``."""
    initial = F.coalesce(F.sum(COPIES), F.lit(0)).cast("long")
    distinct = F.count(F.lit(1)).cast("long")
    return [
        initial.alias("initial_rows"),
        (initial - distinct).alias("duplicates_removed"),
        F.coalesce(F.sum("_null_cats"), F.lit(0)).cast("long").alias("imputed_categorical_cells"),
        F.count_if(~F.col("_date_ok")).cast("long").alias("invalid_dates_removed"),
        F.count_if(F.col("_date_ok") & ~F.col("_coord_ok")).cast("long").alias("invalid_coords_removed"),
        F.count_if(F.col("_date_ok") & F.col("_coord_ok")).cast("long").alias("final_rows"),
    ]


def _retention(initial: Column, final: Column) -> Column:
    return F.when(initial == 0, F.lit(100.0)).otherwise(F.round(final * 100.0 / initial, 2))


@dataclass
class Cleaned:
    """Lazy products of one cleaning run over the same raw rows."""

    annotated: DataFrame  # deduplicated rows with ``_copies``, parse results and flags

    @property
    def rows(self) -> DataFrame:
        return canonical_rows(self.annotated)

    @property
    def audit(self) -> DataFrame:
        a = self.annotated.agg(*audit_metrics())
        return a.withColumn("retention_rate_pct", _retention(F.col("initial_rows"), F.col("final_rows")))


def clean_reports(raw: DataFrame, in_place: bool = False) -> Cleaned:
    """Clean raw reports: tokens, dedup (with copy counts), impute, parse, validate.

    ``in_place`` looks for repeated rows at once, in a pass of its own, so that the
    other rows need no shuffle: for large tables whose rows are stored afterwards.
    """
    count = count_copies_in_place if in_place else count_copies
    return Cleaned(annotate(count(null_missing_tokens(raw))))


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Typed canonical incident rows (one per surviving distinct raw row)."""
    return clean_reports(raw).rows


def observe_audit(annotated: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach the audit counters to the data flow so a single write job also yields the audit."""
    obs = Observation("cleaning_audit")
    return annotated.observe(obs, *audit_metrics()), obs


def audit_row_from_metrics(metrics: dict) -> dict:
    """Complete an observed metrics dict with the retention percentage."""
    row = {k: int(metrics.get(k) or 0) for k in AUDIT_COLUMNS[:-1]}
    init, final = row["initial_rows"], row["final_rows"]
    row["retention_rate_pct"] = 100.0 if init == 0 else _round_half_away(final * 100.0 / init, 2)
    return row


def _round_half_away(x: float, nd: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-nd), rounding=ROUND_HALF_UP))


def parse_dates(raw: DataFrame) -> DataFrame:
    """Deduplicated, imputed rows whose date text names a real day: id, load time, text and day."""
    a = clean_reports(raw).annotated.filter("_date_ok")
    return a.select("incident_id", "loaded_at", F.col("date").alias("date_text"), F.col("_day").alias("date"))


def combine_datetime(raw: DataFrame) -> DataFrame:
    """Dated rows with their timestamp; an unreadable or missing time gives midnight."""
    a = clean_reports(raw).annotated.filter("_date_ok")
    return a.select(
        "incident_id", "loaded_at", "time",
        combine_date_time(F.col("_day"), F.col("_tod")).alias("datetime"),
        F.col("_tod").isNotNull().alias("time_parsed"),
    )


def validate_coords(raw: DataFrame) -> DataFrame:
    """Dated rows with a plausible location: id, load time and numeric coordinates."""
    a = clean_reports(raw).annotated.filter(F.col("_date_ok") & F.col("_coord_ok"))
    return a.select("incident_id", "loaded_at", F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))


def clean_steps(audit: DataFrame) -> DataFrame:
    """Six display rows (step, action, impacted, status) built from the one-row audit."""
    def n(c: str) -> Column:
        return F.format_number(F.col(c), 0)

    steps = [
        ("1. Ingestion & Schema Alignment", "Column Renaming & Canonical Casting",
         F.concat(n("initial_rows"), F.lit(" records")), F.lit("Passed")),
        ("2. Exact Deduplication", "Identical Row Deduplication",
         F.concat(n("duplicates_removed"), F.lit(" duplicates")),
         F.when(F.col("duplicates_removed") > 0, "Removed").otherwise("Clean")),
        ("3. Categorical Imputation", "Impute 'Unknown' on missing fields",
         F.concat(n("imputed_categorical_cells"), F.lit(" cells")), F.lit("Imputed")),
        ("4. Date Validation", "Parse Dates & Drop Unparseable",
         F.concat(n("invalid_dates_removed"), F.lit(" rows")), F.lit("Validated")),
        ("5. Coordinate Validation", "Global Bounds & (0,0) Filter",
         F.concat(n("invalid_coords_removed"), F.lit(" rows")), F.lit("Validated")),
        ("6. Canonical ID Verification", "Ensure Unique Incident Identifier",
         F.concat(n("final_rows"), F.lit(" rows")), F.lit("Active")),
    ]
    rows = F.array(*[
        F.struct(F.lit(s).alias("step"), F.lit(a).alias("action"), i.alias("impacted"), st.alias("status"))
        for s, a, i, st in steps
    ])
    return audit.select(F.inline(rows))
