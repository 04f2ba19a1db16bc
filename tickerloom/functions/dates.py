"""Strict date parsing for columns and job parameters."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnLike, as_column

DateLike = date | str

# Positions are expected by the morning after their as-of date.
LOAD_GRACE_DAYS = 1


def _matches_format(text: ColumnLike, pattern: str) -> Column:
    regex = re.sub(
        "[yMdHms]", "[0-9]", pattern.replace("yyyy", "(?!0000)yyyy").replace("'", "")
    )
    return as_column(text).rlike(rf"\A{regex}\z")


def parse_date_strict(text: ColumnLike, pattern: str) -> Column:
    """Parse a date, returning null unless it is valid and matches the pattern exactly."""
    return F.when(_matches_format(text, pattern), F.try_to_date(text, pattern))


def parse_timestamp_strict(text: ColumnLike) -> Column:
    """Parse a `timestamp_ntz`, returning null unless the text is exactly yyyy-MM-ddTHH:mm:ss."""
    parsed = as_column(text).try_cast("timestamp_ntz")
    return F.when(_matches_format(text, "yyyy-MM-dd'T'HH:mm:ss"), parsed)


def convert_date_format(text: ColumnLike, from_pattern: str, to_pattern: str) -> Column:
    """Convert a date string between formats, returning null if it cannot be parsed."""
    return F.date_format(parse_date_strict(text, from_pattern), to_pattern)


def is_late_arrival(
    loaded_at: ColumnLike = "loaded_at", as_of_date: ColumnLike = "asof_dt"
) -> Column:
    """Return whether a position was loaded later than the day after its as-of date."""
    return F.datediff(F.to_date(loaded_at), as_of_date) > LOAD_GRACE_DAYS


def parse_date(value: DateLike) -> date:
    """Parse a job parameter, raising `ValueError` unless it is a valid yyyy-mm-dd date."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ValueError(f"expected a date as yyyy-mm-dd, got {value!r}")
    return date.fromisoformat(str(value))


def parse_optional_date(value: DateLike | None) -> date | None:
    return None if value is None else parse_date(value)


def parse_date_or_today(value: DateLike | None) -> date:
    return parse_optional_date(value) or date.today()
