"""Accounting symbols and market tickers.

An accounting symbol consists of a two-character class, a two-character country and a code. For
options, the first six characters of the code identify the underlying.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnLike, as_column
from tickerloom.functions.text import fold

# The accounting system's class codes, normalised to upper case.
NON_SECURITY_CLASSES = ("DS", "CA", "FC", "TB", "MC", "CM", "PE")
CALL_CLASSES = ("CL", "CO")
PUT_CLASSES = ("PT", "PO", "OP")
OTC_OPTION_CLASS = "OP"
COMMON_STOCK_CLASS = "CS"

HOME_EXCHANGE = "US"
# Feed codes of this length or shorter are treated as truncated.
TRUNCATED_CODE_LENGTH = 7


def security_class(symbol: ColumnLike) -> Column:
    return F.substring(symbol, 1, 2)


def option_root(symbol: ColumnLike) -> Column:
    """Extract the code of an option's underlying."""
    return F.rtrim(F.substring(symbol, 5, 6))


def is_option(symbol: ColumnLike) -> Column:
    """Return whether a normalised symbol is a call or a put."""
    return security_class(symbol).isin(*CALL_CLASSES, *PUT_CLASSES)


def underlying_stock_symbol(symbol: ColumnLike) -> Column:
    """Map a normalised option symbol to its underlying common stock; leave others unchanged."""
    underlying = F.concat(
        F.lit(COMMON_STOCK_CLASS), F.substring(symbol, 3, 2), option_root(symbol)
    )
    return F.when(is_option(symbol), underlying).otherwise(as_column(symbol))


def symbol_map_root(map_symbol: ColumnLike) -> Column:
    """Strip the literal marker `.%` from a symbol map code so that it matches option roots."""
    return F.rtrim(F.replace(map_symbol, F.lit(".%")))


def canonical_ticker(
    ticker: ColumnLike = "ticker", exchange: ColumnLike = "exch_code"
) -> Column:
    """Return the ticker, with the exchange appended for foreign listings; null if either is null."""
    foreign_ticker = F.concat(ticker, F.lit(" "), exchange)
    return F.when(fold(exchange) == HOME_EXCHANGE, as_column(ticker)).otherwise(
        foreign_ticker
    )


def is_complete_feed_code(code: ColumnLike = "feed_code") -> Column:
    return F.length(F.rtrim(code)) > TRUNCATED_CODE_LENGTH


def exposure_side(symbol_class: ColumnLike, side: ColumnLike) -> Column:
    """Classify exposure as `long` or `short`, returning null unless the side is L or S.

    By desk convention, puts are short and calls are long regardless of the side held.
    """
    symbol_class = fold(symbol_class)
    side = fold(side)
    exposure = (
        F.when(symbol_class.isin(*PUT_CLASSES), "short")
        .when(symbol_class.isin(*CALL_CLASSES) | (side == "L"), "long")
        .otherwise("short")
    )
    return F.when(side.isin("L", "S"), exposure)
