"""Text column expressions: missing tokens, white-space stripping, title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.schema import NA_TOKENS, UNKNOWN

# White space as Python's str.strip sees it: ASCII space/controls, the
# information separators, NEL and every Unicode space separator.
WHITESPACE_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"
_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def na_to_null(col: Column) -> Column:
    """Null when the whole value is one of the missing-value spellings (no trimming)."""
    return F.when(col.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(col)


_WS_CHAR = rf"^{WHITESPACE_CLASS}$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    The regular expression only runs when the first or last character is
    white space; most values pass through untouched.
    """
    padded = F.substring(col, 1, 1).rlike(_WS_CHAR) | F.substring(col, -1, 1).rlike(_WS_CHAR)
    return F.when(padded, F.regexp_replace(col, _STRIP_PATTERN, "")).otherwise(col)


_MARK = "\u0001 "


def title_case(col: Column) -> Column:
    """Upper-case every letter that starts the value or follows a non-letter, lower-case the rest.

    Unlike plain ``initcap`` (which capitalises after spaces only) this also
    capitalises after hyphens, slashes, digits, tabs and apostrophes:
    ``O'NEIL`` -> ``O'Neil``, ``3RD`` -> ``3Rd``.  ``initcap`` already
    capitalises after spaces; a marker plus space is put after every other
    non-letter that precedes a letter, ``initcap`` capitalises after it, and
    the markers are removed again.  Everything stays in generated code.
    """
    marked = F.regexp_replace(col, r"([^\p{L} ])(?=\p{L})", "$1" + _MARK)
    return F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))


def clean_category(col: Column) -> Column:
    """Strip, title-case and fill null or empty values with 'Unknown'."""
    cased = title_case(strip(col))
    return F.when(cased.isNull() | (cased == ""), F.lit(UNKNOWN)).otherwise(cased)


def thousands(col: Column) -> Column:
    """Integer rendered with comma thousands separators (12,345)."""
    return F.format_number(col.cast("long"), 0)
