"""Text normalisation and cleaning rules that match the desk's source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnLike

# Suffixes that identify a category name's classification level.
LEVEL_SUFFIX_PATTERN = r" - (Sector|Industry|Sub-Industry)\z"


def fold(text: ColumnLike) -> Column:
    """Upper-case and trim trailing spaces, matching how the source databases compare text."""
    return F.upper(F.rtrim(text))


def normalise_columns(*names: str) -> list[Column]:
    """Normalise each column with `fold`, keeping its name."""
    return [fold(name).alias(name) for name in names]


def null_to_empty(text: ColumnLike) -> Column:
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnLike) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def normalise_non_empty(text: ColumnLike) -> Column:
    """Normalise text with `fold`, converting blanks to null so they never match each other."""
    return empty_to_null(fold(text))


def ignore_case(text: ColumnLike) -> Column:
    """Build a case-insensitive comparison key that treats null as the empty string."""
    return F.upper(null_to_empty(text))


def normalise_name(name: ColumnLike) -> Column:
    """Upper-case a company name and remove periods and commas. Whitespace is not trimmed."""
    return ignore_case(F.translate(name, ".,", ""))


def strip_level_suffix(name: ColumnLike) -> Column:
    """Remove a single classification level suffix from a category name."""
    return F.regexp_replace(name, LEVEL_SUFFIX_PATTERN, "")


def attachment_name(content_disposition: ColumnLike) -> Column:
    """Extract the unquoted file name from a Content-Disposition header, or null if absent."""
    name = F.regexp_extract(content_disposition, r"filename=([^\r\n]*)", 1)
    return empty_to_null(F.translate(name, '"', ""))


def sanitise_file_name(name: ColumnLike) -> Column:
    """Replace slashes and asterisks, which can appear in tickers, with underscores."""
    return F.translate(name, "/*", "__")
