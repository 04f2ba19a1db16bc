from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df
from tickerloom.functions.amounts import format_price, format_whole_number
from tickerloom.functions.dates import (
    convert_date_format,
    parse_date,
    parse_date_strict,
    parse_timestamp_strict,
)
from tickerloom.functions.documents import parse_json_object
from tickerloom.functions.identifiers import (
    first_non_null_identifier,
    validate_identifier,
)
from tickerloom.functions.symbols import (
    canonical_ticker,
    exposure_side,
    symbol_map_root,
    option_root,
)
from tickerloom.functions.text import (
    attachment_name,
    fold,
    normalise_name,
    sanitise_file_name,
    strip_level_suffix,
)


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over columns a, b yields each case's last value."""

    def assert_expression(expression, cases, schema=None):
        schema = schema or ", ".join(
            f"{name} string" for name in "ab"[: len(cases[0]) - 1]
        )
        input_df = create_df(spark, schema, [case[:-1] for case in cases])
        actual = input_df.select("*", expression).collect()
        assert [tuple(row) for row in actual] == cases

    return assert_expression


def test_fold_uppercases_and_trims_only_trailing_spaces(check):
    check(fold("a"), [(" café  ", " CAFÉ"), ("a\t", "A\t"), ("  ", ""), (None, None)])


def test_canonical_ticker(check):
    cases = [
        ("Aa", "us ", "Aa"),
        ("Aa", "ln", "Aa ln"),
        ("Aa", None, None),
        (None, "LN", None),
    ]
    check(canonical_ticker("a", "b"), cases)


def test_puts_are_short_and_calls_are_long_regardless_of_side(check):
    cases = [
        ("cs", "l ", "long"),
        ("cs", "S", "short"),
        ("pt", "L", "short"),
        ("OP", "S", "short"),
        ("cl", "L", "long"),
        ("co", "S", "long"),
        ("pt", "X", None),
        ("cs", None, None),
    ]
    check(exposure_side("a", "b"), cases)


def test_symbol_roots(check):
    check(
        option_root("a"),
        [("ptusAAA   2401", "AAA"), ("opusABCDEFG", "ABCDEF"), ("pt", "")],
    )
    check(symbol_map_root("a"), [("AAA.%", "AAA"), ("A.%B .%", "AB"), ("A.B%", "A.B%")])


def test_name_normalisation(check):
    check(normalise_name("a"), [("Acme, Inc. ", "ACME INC "), (None, "")])
    check(sanitise_file_name("a"), [("A/B*_Std.pdf", "A_B__Std.pdf")])
    suffix_cases = [
        ("Oil - Sector - Sub-Industry", "Oil - Sector"),
        ("Oil - sector", "Oil - sector"),
        ("Oil - Sector\n", "Oil - Sector\n"),
    ]
    check(strip_level_suffix("a"), suffix_cases)


def test_extract_attachment_name(check):
    cases = [
        ('attachment; filename="a.pdf"', "a.pdf"),
        ("filename=a; filename=b\r\nnext", "a; filename=b"),
        ('filename=""', None),
        ("inline", None),
        (None, None),
    ]
    check(attachment_name("a"), cases)


def test_format_price_rounds_twice(check):
    cases = [
        ("USD", Decimal("1234.56495"), "USD 1,234.57"),
        ("GBP", Decimal("-0.004"), "GBP 0.00"),
        ("GBP", Decimal("-0.125"), "GBP -0.13"),
        (None, Decimal(1), None),
    ]
    check(format_price("a", "b"), cases, "a string, b decimal(20,8)")


def test_format_whole_number_rounds_half_away_from_zero(check):
    large_amount = 10**31
    unit_cases = [
        ("2.5", "3"),
        ("-1234.5", "-1,235"),
        ("-0.4", "0"),
        (large_amount + 1, f"{large_amount + 1:,}"),
    ]
    million_cases = [
        ("1499999.5", "1"),
        ("1499999.995", "2"),
        ("-25e8", "-2,500"),
        (large_amount, f"{10**25:,}"),
    ]
    for cases, in_millions in ((unit_cases, False), (million_cases, True)):
        decimal_cases = [(Decimal(amount), expected) for amount, expected in cases]
        check(format_whole_number("a", in_millions), decimal_cases, "a decimal(38,6)")


def test_dates_are_parsed_strictly(check):
    invalid = [
        "2/29/2024",
        "02/30/2024",
        "02/29/24",
        " 02/29/2024",
        "02/29/2024\n",
        "01/01/0000",
        None,
    ]
    cases = [("02/29/2024", date(2024, 2, 29)), *[(text, None) for text in invalid]]
    check(parse_date_strict("a", "MM/dd/yyyy"), cases)
    check(
        convert_date_format("a", "yyyyMMdd", "MM-dd-yy"),
        [("20240229", "02-29-24"), ("2024", None)],
    )


def test_timestamps_are_parsed_strictly(check):
    invalid = [
        "2024-03-10 02:30:00",
        "2024-03-10T24:00:00",
        "2024-03-10T02:30:00Z",
        "2024-03-10",
    ]
    cases = [
        ("2024-03-10T02:30:00", datetime(2024, 3, 10, 2, 30)),
        *[(text, None) for text in invalid],
    ]
    check(parse_timestamp_strict("a"), cases)


@given(st.dates())
def test_parse_date_round_trips_iso_strings(day):
    assert parse_date(day.isoformat()) == parse_date(day) == day


@pytest.mark.parametrize(
    "text", ["20240329", "2024-3-29", "2024-02-30", "03-29-24", ""]
)
def test_parse_date_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_validates_check_digits_of_published_identifiers(check):
    cases = [
        ("cusip", "037833100", "valid"),
        ("cusip", "38259P508", "valid"),
        ("cusip", "38259P509", "bad_check_digit"),
        ("cusip", "38259P50", "bad_form"),
        ("sedol", "0263494", "valid"),
        ("sedol", "B0YBKJ7", "valid"),
        ("sedol", "B0YBKJ8", "bad_check_digit"),
        ("isin", "US0378331005", "valid"),
        ("isin", "AU0000XVGZA3", "valid"),
        ("isin", "US0378331006", "bad_check_digit"),
        ("isin", "1S0378331005", "bad_form"),
        ("isin", "US037833100É", "bad_form"),
    ]
    check(validate_identifier("a", "b"), cases)


def test_first_non_null_identifier_treats_empty_string_as_present(check):
    cases = [(None, "C", ("cusip", "C")), ("", "C", ("isin", "")), (None, None, None)]
    check(first_non_null_identifier({"isin": "a", "cusip": "b"}), cases)


def test_parse_json_object_requires_exactly_one_value(check):
    # These malformed documents are synthetic.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1},{"complete":true}',
        '{"a":',
        "{'a':1}",
        "",
        None,
    ]
    cases = [(' {"a": 1}\r', '{"a":1}'), *[(text, None) for text in malformed]]
    check(F.to_json(parse_json_object("a", "a int")), cases)
