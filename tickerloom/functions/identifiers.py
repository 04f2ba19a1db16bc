"""CUSIP, SEDOL and ISIN identifiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnLike, as_column

# The market feed's column for each identifier type.
MARKET_IDENTIFIER_COLUMNS = {
    "cusip": "id_cusip",
    "sedol": "id_sedol1",
    "isin": "id_isin",
}

IDENTIFIER_PATTERNS = {
    "cusip": r"\A[A-Z0-9]{8}[0-9]\z",
    "sedol": r"\A[A-Z0-9]{6}[0-9]\z",
    "isin": r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z",
}
SEDOL_WEIGHTS = [1, 3, 1, 7, 3, 9, 1]


def typed_identifiers(columns: Mapping[str, ColumnLike]) -> Column:
    """Build an array of (id_type, id_value) structs that `inline` can explode into rows."""
    return F.array(
        *[
            F.struct(
                F.lit(id_type).alias("id_type"), as_column(value).alias("id_value")
            )
            for id_type, value in columns.items()
        ]
    )


def first_non_null_identifier(columns: Mapping[str, ColumnLike]) -> Column:
    """Return (id_type, id_value) for the first non-null column. Empty strings are not skipped."""
    return F.get(
        F.filter(typed_identifiers(columns), lambda i: i["id_value"].isNotNull()), 0
    )


def _character_values(text: Column) -> Column:
    return F.transform(
        F.split(text, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _luhn_sum(text: Column) -> Column:
    """Double every second character's value and sum all the digits."""
    doubled = F.transform(
        _character_values(text), lambda value, index: value * (index % 2 + 1)
    )
    return _array_sum(
        F.transform(doubled, lambda value: value % 10 + (value / 10).cast("int"))
    )


def _compute_checksums(value: Column) -> dict[str, Column]:
    digits = F.array_join(_character_values(value).cast("array<string>"), "")
    weighted = F.zip_with(
        _character_values(value), F.lit(SEDOL_WEIGHTS), lambda v, w: v * w
    )
    return {
        "cusip": _luhn_sum(value),
        "sedol": _array_sum(weighted),
        "isin": _luhn_sum(F.reverse(digits)),
    }


def validate_identifier(id_type: ColumnLike, id_value: ColumnLike) -> Column:
    """Classify an upper-case identifier as `valid`, `bad_check_digit` or `bad_form`."""
    id_type, id_value = as_column(id_type), as_column(id_value)
    checksum = F.coalesce(
        *[
            F.when((id_type == name) & id_value.rlike(IDENTIFIER_PATTERNS[name]), total)
            for name, total in _compute_checksums(id_value).items()
        ]
    )
    statuses = F.lit(["valid", "bad_check_digit"])
    return F.coalesce(
        F.get(statuses, (checksum % 10 != 0).cast("int")), F.lit("bad_form")
    )
