"""Test that flagging shorts resolves only the required symbols and columns, using synthetic data."""

from datetime import timedelta
from unittest.mock import Mock

import pytest

from tests.support import (
    AS_OF_DATE,
    to_multiset,
    make_listing_tables,
    position,
    records,
    run_sql,
)
from tickerloom.definitions import get_sql_definition
from tickerloom.operators import joins
from tickerloom.plans.desk import Desk
from tickerloom.plans.market.screening import short_candidate_ranks


@pytest.fixture
def book(tables):
    """Create a book that is short A (short sale), C (long put) and G (symbol override).

    A short call counts as long exposure.
    """
    listing_tables = make_listing_tables(*"AABCDEF")
    listing_tables["market_daily"] += records(
        "global_id ticker exch_code company_name",
        ("GA", "A", "US", "a"),
        (None, "B", "US", None),
    )
    return tables(
        **listing_tables,
        valuation=records("short_name", *"ABCDEFG"),
        desk_config=records(
            "kind symbol_pattern short_name", ("override", "csusX", "G")
        ),
        holdings=[
            *[
                position(symbol, side="s ")
                for symbol in ("csusA", "csusA", "clusD", "csusX", None)
            ],
            *[position(symbol) for symbol in ("csusA", "csusB", "ptusC")],
            position("ptusE", side=None),
            position("csusF", side="S", asof_dt=AS_OF_DATE - timedelta(1)),
        ],
    )


def test_only_short_symbols_and_ticker_columns_are_joined(
    shuffling_spark, book, monkeypatch
):
    monkeypatch.setattr(joins, "materialise", Mock(wraps=joins.materialise))
    ranks = short_candidate_ranks(shuffling_spark, book).collect()
    assert {row.short_name for row in ranks if row.held_short} == {*"ACG"}
    assert (
        to_multiset(ranks)
        == run_sql(get_sql_definition("short_candidate_ranks"), book)[1]
    )

    symbols_df, *_, pairs_df = (
        call.args[0] for call in joins.materialise.call_args_list
    )
    assert to_multiset(symbols_df, "symbol_key") == to_multiset(
        zip(["CSUSA", "PTUSC", "CSUSX"])
    )
    assert (
        "resolved_ticker" in pairs_df.columns and "company_name" not in pairs_df.columns
    )


def test_exposure_filter_preserves_duplicate_positions_and_market_variants(spark, book):
    shorts_df = Desk(spark, book).positions(AS_OF_DATE, exposure="short")
    assert to_multiset(shorts_df, "resolved_ticker") == {
        ("A",): 4,
        ("C",): 1,
        ("G",): 1,
    }
    assert to_multiset(shorts_df) == to_multiset(
        Desk(spark, book).positions(AS_OF_DATE).filter("exposure = 'short'")
    )


def test_ranks_every_company_when_book_has_no_shorts(shuffling_spark, tables):
    data_dir = tables(
        **make_listing_tables("A"),
        valuation=records("short_name", *"AB"),
        holdings=[position("csusA")],
    )
    ranks_df = short_candidate_ranks(shuffling_spark, data_dir)
    assert to_multiset(ranks_df, "short_name", "held_short") == {
        ("A", False): 1,
        ("B", False): 1,
    }


def test_shuffle_join_preserves_requested_columns(shuffling_spark, book):
    shorts_df = Desk(shuffling_spark, book).positions(
        AS_OF_DATE, ["company_name"], exposure="short"
    )
    assert to_multiset(shorts_df, "resolved_ticker", "company_name") == {
        ("A", "a"): 2,
        ("A", None): 2,
        ("C", None): 1,
        ("G", None): 1,
    }
