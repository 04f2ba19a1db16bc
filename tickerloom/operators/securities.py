"""Resolution of accounting positions to market listings and canonical tickers.

A position's ticker depends only on its symbol, so the rules, the symbol map and the market data
are applied to the distinct symbols, and the result is joined back to the positions once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnLike
from tickerloom.functions.symbols import (
    NON_SECURITY_CLASSES,
    OTC_OPTION_CLASS,
    canonical_ticker,
    exposure_side,
    is_option,
    symbol_map_root,
    option_root,
    security_class,
)
from tickerloom.functions.text import fold, normalise_columns
from tickerloom.operators.joins import (
    anti_join,
    left_join_many,
    lookup,
    materialise_and_detect_skew,
)
from tickerloom.operators.patterns import (
    exclude_by_pattern,
    override_by_pattern,
    with_rule_matches,
)
from tickerloom.operators.picks import distinct_normalised
from tickerloom.scratch import materialise

MAP_COLUMNS = ("map_type", "map_symbol", "map_global_id")
LISTING_COLUMNS = (
    "global_id",
    "client_security_id",
    "company_name",
    "id_cusip",
    "id_sedol1",
    "gics_sector",
    "gics_industry",
    "security_typ",
)
ALL_DETAIL_COLUMNS = (*MAP_COLUMNS, *LISTING_COLUMNS)
SECURITY_LIST_COLUMNS = (
    "resolved_ticker",
    "security_symbol",
    "cusip",
    "security_name",
    "portcode",
    "market_value",
    "percent_assets",
    "security_class",
    "side",
    "exposure",
    "report_date",
    *ALL_DETAIL_COLUMNS,
)

# Exchange-traded products are held, but not researched.
EXCLUDED_SECURITY_TYPE = "ETP"

# A book is one portfolio's positions on one date; `portfolio` is the normalised portfolio code.
BOOK_KEYS = ("portfolio", "asof_dt")

LeftJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


def filter_portfolio_date(
    holdings: DataFrame, portfolio: str | None = None, day: date | None = None
) -> DataFrame:
    """Filter holdings by portfolio, date or both; None disables that filter."""
    if portfolio is not None:
        holdings = holdings.filter(fold("portcode") == fold(F.lit(portfolio)))
    return holdings if day is None else holdings.filter(F.col("asof_dt") == day)


def is_security() -> Column:
    """Return false for cash, bills and other non-securities, and null for a null symbol."""
    return ~fold(security_class("security_symbol")).isin(*NON_SECURITY_CLASSES)


def has_known_side() -> Column:
    return fold("side").isin("L", "S")


def filter_security_type(
    df: DataFrame, excluded_type: str, keep_null: bool
) -> DataFrame:
    """Drop rows of one normalised security type; `keep_null` retains rows with a null type."""
    is_allowed = fold("security_typ") != excluded_type
    return df.filter(
        is_allowed | F.col("security_typ").isNull() if keep_null else is_allowed
    )


def matches_side(side: ColumnLike) -> Column:
    """Check whether a row's exposure matches `side`; anything but `long` or `short` matches both."""
    opposite_side = F.when(F.col("exposure") == "long", "SHORT").otherwise("LONG")
    return ~fold(side).eqNullSafe(opposite_side)


def filter_side(positions: DataFrame, side: str | None) -> DataFrame:
    """Filter positions to `long` or `short` exposure; any other side keeps both."""
    return positions.filter(matches_side(F.lit(side))) if side else positions


def filter_exposure(holdings: DataFrame, exposure: str | None) -> DataFrame:
    """Filter holdings to those that resolve to `long` or `short` positions; None keeps all."""
    row_exposure = exposure_side(security_class("security_symbol"), "side")
    return holdings if exposure is None else holdings.filter(row_exposure == exposure)


def get_held_symbols(holdings: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct normalised symbols as `symbol_key`, optionally per `group_columns`."""
    with_symbol = holdings.filter("security_symbol is not null")
    return with_symbol.select(
        *group_columns, fold("security_symbol").alias("symbol_key")
    ).distinct()


def _match_keys(full_symbol: Column, underlying: Column) -> Column:
    keys = F.array(
        F.concat(F.lit("full:"), full_symbol), F.concat(F.lit("root:"), underlying)
    )
    return F.array_compact(keys)


def build_symbol_map_entries(symbol_map: DataFrame) -> DataFrame:
    """Normalise and deduplicate the symbol map, then explode it to one row per join key."""
    keys = _match_keys(
        F.concat("map_type", "map_symbol"), symbol_map_root("map_symbol")
    )
    return (
        symbol_map.withColumnRenamed("global_id", "map_global_id")
        .select(*normalise_columns(*MAP_COLUMNS))
        .distinct()
        .select("*", F.explode(keys).alias("match_key"), F.lit(True).alias("mapped"))
    )


def join_symbol_map(
    symbols: DataFrame, entries: DataFrame, left_join: LeftJoin = left_join_many
) -> DataFrame:
    """Join each distinct `symbol_key` to its symbol map entries; `mapped` is false if none match.

    `entries` is the output of `build_symbol_map_entries`. Stocks match by full symbol and options
    by their underlying; an over-the-counter option may match either way. Prefixing each join key
    with its type turns that OR condition into a single equi-join.
    """
    symbol = F.col("symbol_key")
    symbol_class = security_class(symbol)
    is_stock = ~is_option(symbol) & ~symbol_class.isin(*NON_SECURITY_CLASSES)
    keys = _match_keys(
        F.when(is_stock | (symbol_class == OTC_OPTION_CLASS), symbol),
        F.when(is_option(symbol), option_root(symbol)),
    )
    keyed_symbols = symbols.select(
        "*", F.size(keys).alias("keys_tried"), F.explode_outer(keys).alias("match_key")
    )
    # A symbol is unmapped only if none of its join keys matched.
    return (
        left_join(keyed_symbols, entries, "match_key")
        .fillna({"mapped": False})
        .groupBy(*symbols.columns, "keys_tried", *MAP_COLUMNS, "mapped")
        .count()
        .filter("mapped or count >= keys_tried")
        .drop("count", "keys_tried")
    )


def get_market_variants(market: DataFrame) -> DataFrame:
    """Return each listing's distinct market rows with `resolved_ticker`, keyed by `map_global_id`."""
    return distinct_normalised(
        market.select("ticker", "exch_code", *LISTING_COLUMNS)
    ).select(
        fold("global_id").alias("map_global_id"),
        canonical_ticker().alias("resolved_ticker"),
        *LISTING_COLUMNS,
    )


def select_security_positions(holdings: DataFrame) -> DataFrame:
    """Return the long and short security positions with their class, exposure and symbol key."""
    symbol_class = security_class("security_symbol")
    return holdings.filter(is_security() & has_known_side()).withColumns(
        {
            "symbol_key": fold("security_symbol"),
            "security_class": symbol_class,
            "exposure": exposure_side(symbol_class, "side"),
            "report_date": F.col("asof_dt").cast("string"),
            "market_value": F.col("market_value").cast("decimal(18,6)"),
            "percent_assets": F.col("percent_assets").cast("decimal(18,6)"),
        }
    )


def join_listings(holdings: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner join security positions to the output of `SecurityMaster.listings`."""
    return lookup(select_security_positions(holdings), listings, "symbol_key", "inner")


@dataclass(frozen=True)
class SecurityMaster:
    """Reference data for resolving accounting symbols to tickers.

    `hot_keys` is false only if `entries` and `variants` are known to have no skewed join keys.
    """

    entries: DataFrame
    variants: DataFrame
    rules: DataFrame
    hot_keys: bool = True

    @classmethod
    def of(
        cls, symbol_map: DataFrame, market: DataFrame, rules: DataFrame
    ) -> "SecurityMaster":
        return cls(
            build_symbol_map_entries(symbol_map), get_market_variants(market), rules
        )

    @cached_property
    def stored(self) -> "SecurityMaster":
        """A copy with its cleaned tables materialised, for jobs that resolve many batches."""
        entries, entries_skewed = materialise_and_detect_skew(self.entries, "match_key")
        variants, variants_skewed = materialise_and_detect_skew(
            self.variants, "map_global_id"
        )
        return SecurityMaster(
            entries, variants, self.rules, entries_skewed or variants_skewed
        )

    def _listings(self, symbols: DataFrame, left_join: LeftJoin) -> DataFrame:
        allowed = exclude_by_pattern(
            with_rule_matches(symbols, "symbol_key", self.rules)
        )
        mapped = join_symbol_map(allowed, self.entries, left_join)
        listings = left_join(mapped, self.variants, "map_global_id")
        listings = filter_security_type(
            listings, EXCLUDED_SECURITY_TYPE, keep_null=True
        )
        return override_by_pattern(listings, "resolved_ticker")

    def listings(self, holdings: DataFrame, details: Sequence[str] = ()) -> DataFrame:
        """Return one row per held symbol and combination of map entry, market row and override.

        Excluded symbols and exchange-traded products are dropped. Unresolved symbols get one row
        with a null ticker. The result is materialised so that Spark knows its size before deciding
        whether the join must shuffle the much larger positions table.
        """
        unused = [
            name for name in LISTING_COLUMNS if name not in (*details, "security_typ")
        ]
        left_join = partial(left_join_many, hot_partners=self.hot_keys, unused=unused)
        listings = self._listings(get_held_symbols(holdings), left_join)
        return materialise(listings.select("symbol_key", "resolved_ticker", *details))

    def resolve(self, holdings: DataFrame, details: Sequence[str] = ()) -> DataFrame:
        """Return positions with `resolved_ticker` and the requested `ALL_DETAIL_COLUMNS`.

        Duplicate positions are preserved, and a position with several listings gets a row for each.
        """
        return join_listings(holdings, self.listings(holdings, details))

    def resolve_by_book(
        self, holdings: DataFrame, details: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows of `resolve` as a lazy plan, to be filtered by `BOOK_KEYS` later.

        Symbols are resolved within each book, so that Spark can push such a filter down to both
        scans of the holdings.
        """
        books = holdings.withColumn("portfolio", fold("portcode"))
        join_keys = [*BOOK_KEYS, "symbol_key"]
        listings = self._listings(get_held_symbols(books, *BOOK_KEYS), lookup)
        return select_security_positions(books).join(
            listings.select(*join_keys, "resolved_ticker", *details), join_keys
        )


def match_rules_to_symbols(holdings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a row per rule and matching held symbol; an unmatched rule has a null symbol."""
    symbols = (
        holdings.filter("security_symbol is not null")
        .groupBy(*normalise_columns("security_symbol"))
        .agg(F.count("*").alias("positions"))
    )
    matches = with_rule_matches(symbols, "security_symbol", rules)
    matches = materialise(matches.select(F.inline("hits"), *symbols.columns))
    unmatched_rules = anti_join(rules.drop("symbol_pattern"), matches, "entry_name")
    return matches.unionByName(unmatched_rules, allowMissingColumns=True).fillna(
        {"positions": 0}
    )
