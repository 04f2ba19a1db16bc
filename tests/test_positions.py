"""Tests for symbol resolution, portfolio weights and their outputs, using hand-computed cases."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    AS_OF_DATE,
    LOAD_TIME,
    to_multiset,
    read_data_files,
    make_listing_tables,
    get_executed_plan,
    position,
    records,
)
from tickerloom.plans.market.feed import front_sheet_load
from tickerloom.plans.positions.analytics import holding_spells, weight_changes
from tickerloom.plans.positions.history import archive_holdings, refresh_weight_history
from tickerloom.plans.positions.resolution import (
    holdings_load_checks,
    register_security_list,
    security_list,
    symbol_resolution,
)
from tickerloom.plans.positions.weights import (
    front_sheet_weights,
    portfolio_export,
    portfolio_weights,
)
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.output import Output

NEXT_LOAD_TIME = LOAD_TIME + timedelta(1)


def date_at_offset(offset):
    return AS_OF_DATE + timedelta(offset)


def test_symbols_match_by_full_symbol_or_underlying(spark, tables):
    data_dir = tables(
        holdings=map(
            position, ["opusAAA", "opusBBB", "ptusBBB   2401", "csusBBB", "causX", None]
        ),
        symbol_map=records(
            "map_type map_symbol global_id",
            ("opus", "AAA", "G1"),
            ("csus", "aaa ", "G1"),
            ("CSUS", "AAA", "g1"),
            (None, "BBB.%", None),
            ("caus", "X", "G3"),
        ),
    )
    assert to_multiset(symbol_resolution(spark, data_dir)) == to_multiset(
        [
            ("OPUSAAA", "OP", "OPUS", "AAA", "G1", True),
            ("OPUSAAA", "OP", "CSUS", "AAA", "G1", True),
            ("OPUSBBB", "OP", None, "BBB.%", None, True),
            ("PTUSBBB   2401", "PT", None, "BBB.%", None, True),
            ("CSUSBBB", "CS", None, None, None, False),
            ("CAUSX", "CA", None, None, None, False),
        ]
    )


def test_weights_sum_duplicates_and_overrides_after_rounding_to_six_decimals(
    spark, tables
):
    rules = [
        ("override", "ab", "X"),
        ("override", "bc", None),
        ("exclusion", "d_f", None),
    ]
    data_dir = tables(
        holdings=[position("csusABC", "0.0000005")] * 2 + [position("csusDEF")],
        desk_config=records("kind symbol_pattern short_name", *rules),
        **make_listing_tables("ABC", "DEF"),
    )
    weights = to_multiset(
        portfolio_weights(spark, data_dir), "ticker", "weight", "positions"
    )
    assert weights == to_multiset(
        [("X", Decimal("0.000002"), 2), ("ABC", Decimal("0.000002"), 2)]
    )


@pytest.fixture
def book(tables):
    return tables(
        holdings=[
            position("csusA", "2"),
            position("ptusB     2401", "3"),
            position("csusA", "5", portcode="other"),
            position("csusB", "7", asof_dt=date_at_offset(-1)),
        ],
        desk_config=records(
            "entry_name kind portcode side",
            ("longs", "list", "P", "Long"),
            ("shorts", "list", "p ", "short"),
            ("weight_01", "weight", "p", None),
            ("px_last", "weight", "p", None),
        ),
        **make_listing_tables("A", "B", crncy="USD", px_last=Decimal(10)),
    )


def test_security_list_filters_by_portfolio_date_and_side_in_python_and_sql(
    spark, book
):
    register_security_list(spark, book, "book")
    for side, tickers in (("long", "A"), ("Short ", "B"), ("either", "AB")):
        python_df = security_list(
            spark, book, portfolio="P ", run_date=str(AS_OF_DATE), side=side
        )
        sql_df = spark.sql(f"select * from book('P ', date '{AS_OF_DATE}', '{side}')")
        assert to_multiset(python_df, "resolved_ticker") == to_multiset(zip(tickers))
        assert (sql_df.columns, to_multiset(sql_df)) == (
            python_df.columns,
            to_multiset(python_df),
        )


def test_date_filter_is_pushed_down_as_partition_filter(spark, book, tmp_path):
    data_dir = str(tmp_path / "partitioned")
    for name in ("holdings", "symbol_map", "market_daily", "desk_config"):
        partition_cols = ["asof_dt"] if name == "holdings" else []
        table_df = spark.read.parquet(f"{book}/{name}.parquet")
        table_df.write.partitionBy(partition_cols).parquet(f"{data_dir}/{name}.parquet")
    register_security_list(spark, data_dir, "book")
    sql_df = spark.sql(f"select * from book('p', date '{AS_OF_DATE}')")
    for df in (security_list(spark, data_dir, run_date=AS_OF_DATE), sql_df):
        assert any(
            str(AS_OF_DATE) in scan.split("]")[0]
            for scan in get_executed_plan(df).split("PartitionFilters")[1:]
        )


def test_front_sheet_load(spark, tables):
    market_rows = records(
        "ticker exch_code crncy px_last",
        ("A", "US", "usd ", Decimal(10)),
        ("B", "LN", "GBP", Decimal(10)),
        ("C", None, "USD", None),
        (None, "US", None, Decimal(10)),
        eqy_shr_outstanding=Decimal("2.5"),
        eqy_beta=Decimal("1.25"),
    )
    sheet_df = front_sheet_load(
        spark, tables(market_daily=market_rows), loaded_at=str(LOAD_TIME)
    )
    assert len(sheet_df.columns) == 71
    assert to_multiset(sheet_df, "short_name", "fx_rate", "px_last_usd") == to_multiset(
        [("A", 1, 10), ("B LN", 0, 0), (None, 1, None), (None, 0, 0)]
    )
    common_values = to_multiset(
        sheet_df, "as_of", "eqy_sh_out_actual", "eqy_beta", "exchange", "weight_14"
    )
    assert common_values == {(LOAD_TIME, 3, Decimal("1.25"), None, None): 4}


def test_front_sheet_weights_overwrite_only_target_columns(spark, book, out):
    columns = ("short_name", "weight_01", "weight_02")
    assert to_multiset(front_sheet_weights(spark, book, out), *columns) == to_multiset(
        [("A", 2, None), ("B", 3, None)]
    )
    front_sheet_weights(spark, book, out, columns={"weight_02": "p"})
    sheet_df = front_sheet_weights(spark, book, out, columns={"weight_01": "other"})
    assert to_multiset(sheet_df, *columns) == to_multiset([("A", 5, 2), ("B", None, 3)])

    release = Output(spark, f"{out}/front_sheet/run_date={AS_OF_DATE}").current()
    assert release.facts == {"matched_rows": {"other": 1}}
    assert len(release.read("sheet").columns) == 71
    assert to_multiset(release.read("sheet"), "px_last") == {(10,): 2}


def test_removing_config_entry_clears_its_weight_in_default_sheet(spark, tables, out):
    def make_data_dir(*weight_cols):
        config_rows = records(
            "entry_name", *zip(weight_cols), kind="weight", portcode="p"
        )
        return tables(
            holdings=[position("csusA")],
            desk_config=config_rows,
            **make_listing_tables("A"),
        )

    front_sheet_load(spark, make_data_dir(), out)
    for weight_cols, expected in (
        (["weight_01", "weight_02"], (1, 1)),
        (["weight_01"], (1, None)),
    ):
        sheet_df = front_sheet_weights(spark, make_data_dir(*weight_cols), out)
        assert to_multiset(sheet_df, "weight_01", "weight_02") == {expected: 1}
    assert to_multiset(
        front_sheet_weights(spark, make_data_dir(), out), "weight_01"
    ) == {(None,): 1}
    assert [path.name for path in Path(out, "front_sheet").iterdir()] == [
        f"run_date={AS_OF_DATE}"
    ]


def test_export_scales_to_thousands_of_lists(spark, tables, out):
    list_configs = [{"portcode": "p"}] * 2001
    data_dir = tables(
        holdings=[position("csusA")],
        desk_config=list_configs,
        **make_listing_tables("A"),
    )
    assert portfolio_export(spark, data_dir, out).count() == 2001
    assert len(list(Path(out, "portfolio_export").rglob("*.csv"))) == 2001


def test_export_writes_one_file_per_list_and_rerun_overwrites_date_partition(
    spark, book, tables, out
):
    def read_exported_files():
        partition_dirs = DatedArchive(
            Output(spark, f"{out}/portfolio_export"), "asof_dt"
        ).folders()
        return {
            (date, name): read_data_files(f"{partition_dir}/list_name={name}")
            for date, partition_dir in partition_dirs.items()
            for name in ("longs", "shorts")
        }

    header = "accounting_symbol\n"
    previous_day_files = {
        (date_at_offset(-1), "longs"): [f"{header}B\n"],
        (date_at_offset(-1), "shorts"): [header],
    }
    portfolio_export(spark, book, out)
    assert read_exported_files() == previous_day_files | {
        (AS_OF_DATE, "longs"): [f"{header}A\n"],
        (AS_OF_DATE, "shorts"): [f"{header}B\n"],
    }
    portfolio_export(
        spark, tables(desk_config=[{"entry_name": "longs"}]), out, run_date=AS_OF_DATE
    )
    assert read_exported_files() == previous_day_files | {
        (AS_OF_DATE, "longs"): [header],
        (AS_OF_DATE, "shorts"): [],
    }


def test_late_arriving_rows_restate_only_affected_portfolio_dates(spark, tables, out):
    last_week = {"asof_dt": date_at_offset(-7), "loaded_at": LOAD_TIME - timedelta(7)}
    on_time_rows = [
        position("csusA"),
        position("csusA", **last_week),
        position("csusA", portcode="q", **last_week),
    ]
    late_row = position(
        "csusA",
        "4",
        portcode="P ",
        asof_dt=date_at_offset(-7),
        loaded_at=NEXT_LOAD_TIME,
    )
    refresh_weight_history(
        spark, tables(holdings=on_time_rows, **make_listing_tables("A")), out
    )
    archive = DatedArchive(Output(spark, f"{out}/weight_history"), "asof_dt")
    unaffected_partition = archive.folders()[AS_OF_DATE]

    full_data_dir = tables(
        holdings=[*on_time_rows, late_row], **make_listing_tables("A")
    )
    for since in (None, NEXT_LOAD_TIME.date(), None):
        assert to_multiset(
            refresh_weight_history(spark, full_data_dir, out, loaded_since=since)
        ) == to_multiset(
            [
                ("P", AS_OF_DATE, "A", 1, 1, False),
                ("P", date_at_offset(-7), "A", 5, 2, True),
                ("Q", date_at_offset(-7), "A", 1, 1, False),
            ]
        )
    assert archive.folders()[AS_OF_DATE] == unaffected_partition


def test_incremental_refresh_includes_new_on_time_dates(spark, tables, out):
    refresh_weight_history(spark, tables(), out)
    data_dir = tables(holdings=[position("csusA")], **make_listing_tables("A"))
    assert to_multiset(
        refresh_weight_history(spark, data_dir, out), "asof_dt", "weight"
    ) == to_multiset([(AS_OF_DATE, 1)])


def test_archive_holdings_is_idempotent(spark, book, out):
    totals = to_multiset(archive_holdings(spark, book, out))
    assert totals == to_multiset(
        [(AS_OF_DATE, 3, 2, None), (date_at_offset(-1), 1, 1, None)]
    )
    assert (
        to_multiset(archive_holdings(spark, book, out, run_date=AS_OF_DATE)) == totals
    )


def test_position_is_closed_by_sale_but_not_by_missed_load(spark, tables):
    ticker_by_offset = {0: "A", 3: "A", 4: "B", 5: "A"}
    holdings = [
        position(f"csus{ticker}", asof_dt=date_at_offset(n))
        for n, ticker in ticker_by_offset.items()
    ]
    data_dir = tables(
        holdings=[*holdings, position(None, portcode="q", asof_dt=date_at_offset(1))],
        **make_listing_tables("A"),
    )
    holding_periods_df = holding_spells(spark, data_dir).filter(
        "security_symbol = 'CSUSA'"
    )
    assert to_multiset(holding_periods_df.drop("portcode")) == to_multiset(
        [
            ("CSUSA", date_at_offset(0), date_at_offset(3), 2, False),
            ("CSUSA", date_at_offset(5), date_at_offset(5), 1, True),
        ]
    )
    changes = to_multiset(
        weight_changes(spark, data_dir), "asof_dt", "change_type", "weight_change"
    )
    assert changes == to_multiset(
        [(date_at_offset(4), "closed", -1), (date_at_offset(5), "opened", 1)]
    )


def test_invalid_rows_are_published_with_failure_reasons(spark, tables, out):
    holdings = [position("csusA", market_value=Decimal(1)), position(None, side=None)]
    holdings_load_checks(spark, tables(holdings=holdings), out)
    bad_rows_df = Output(spark, f"{out}/holdings_load_checks").read("bad_rows")
    assert to_multiset(bad_rows_df, "reasons") == to_multiset(
        [("no_security_symbol,no_market_value,unknown_side",)]
    )
