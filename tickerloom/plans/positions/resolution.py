"""Jobs that resolve accounting positions to tickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.functions.symbols import security_class
from tickerloom.operators import load_checks, securities
from tickerloom.operators.securities import ALL_DETAIL_COLUMNS, SECURITY_LIST_COLUMNS
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job

FIRM_PORTFOLIO = "@allbooks"


@job(*RESOLUTION_INPUTS)
def security_list(
    spark: SparkSession,
    data_dir: str,
    *,
    portfolio: str | None = None,
    run_date: DateLike | None = None,
    side: str | None = None,
) -> DataFrame:
    """Resolve positions to the tickers used by the research store.

    Options resolve to their underlying, and manually maintained rules exclude or override symbols.
    Covers all portfolios and dates by default; `side` may be `long` or `short`.
    """
    desk = Desk(spark, data_dir)
    day = parse_optional_date(run_date)
    holdings = securities.filter_portfolio_date(desk["holdings"], portfolio, day)
    positions = securities.filter_side(
        desk.securities.resolve(holdings, ALL_DETAIL_COLUMNS), side
    )
    return positions.select(*SECURITY_LIST_COLUMNS)


def register_security_list(
    spark: SparkSession, data_dir: str, name: str = "security_list"
) -> None:
    """Register ticker resolution as the SQL table function `name(portfolio, date [, side])`.

    Only the symbol rules are read eagerly. Each call reads and resolves just the requested
    portfolio and date. Files added later become visible after `refresh table <name>_positions`.
    """
    desk = Desk(spark, data_dir)
    positions = desk.securities.resolve_by_book(desk["holdings"], ALL_DETAIL_COLUMNS)
    positions.createOrReplaceTempView(f"{name}_positions")
    spark.sql(f"""
        create or replace temporary function {name}(
            wanted_portfolio string, wanted_date date, wanted_side string default ''
        ) returns table return
        select {", ".join(SECURITY_LIST_COLUMNS)}
        from {name}_positions
        where portfolio = upper(rtrim(wanted_portfolio))
          and asof_dt = wanted_date
          and upper(rtrim(wanted_side)) is distinct from if(exposure = 'long', 'SHORT', 'LONG')
        """)


@job(*RESOLUTION_INPUTS)
def security_list_function(
    spark: SparkSession,
    data_dir: str,
    *,
    portfolio: str = FIRM_PORTFOLIO,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Query the SQL table function for a portfolio's long side, short side and all positions."""
    day = Desk(spark, data_dir).run_date(run_date)
    register_security_list(spark, data_dir, "one_book")
    return spark.sql(
        """
        select side_argument, resolved_ticker, security_symbol, cusip, side, exposure,
               market_value, percent_assets, report_date, global_id
        from (
            select 'long' as side_argument, * from one_book(:portfolio, :day, 'long')
            union all select 'Short', * from one_book(:portfolio, :day, 'Short')
            union all select '', * from one_book(:portfolio, :day)
        )
        """,
        args={"portfolio": portfolio, "day": day},
    )


@job("holdings", "symbol_map")
def symbol_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join held symbols to their symbol map entries, keeping unmatched symbols."""
    desk = Desk(spark, data_dir)
    symbols = securities.get_held_symbols(desk["holdings"])
    return securities.join_symbol_map(
        symbols, securities.build_symbol_map_entries(desk["symbol_map"])
    ).select(
        F.col("symbol_key").alias("security_symbol"),
        security_class("symbol_key").alias("security_class"),
        *securities.MAP_COLUMNS,
        "mapped",
    )


@job("holdings", "desk_config")
def symbol_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each exclusion and override matches, to find overly broad and unused rules."""
    desk = Desk(spark, data_dir)
    return securities.match_rules_to_symbols(
        desk["holdings"], desk.settings.symbol_rules()
    )


@job("holdings")
def holdings_load_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check every portfolio's daily loads for missing days and late, duplicate or invalid rows.

    The invalid rows and their failure reasons are published alongside the counts.
    """
    desk = Desk(spark, data_dir, out_dir)
    with desk.output("holdings_load_checks").publish() as release:
        release.write("bad_rows", load_checks.find_invalid_rows(desk["holdings"]))
        return release.write("checks", load_checks.daily_load_checks(desk["holdings"]))


@job(*RESOLUTION_INPUTS)
def resolution_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a weight load's position counts, as dropped or duplicated rows raise no error."""
    desk = Desk(spark, data_dir)
    return load_checks.resolution_counts(
        desk["holdings"], desk.securities, desk["market_daily"]
    )
