"""Format amounts for display.

`format_number` rounds half to even, so values are rounded half away from zero first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnLike


def format_price(currency: ColumnLike, price: ColumnLike) -> Column:
    """Format a price like `USD 1,234.57`. Prices are booked to four decimals and shown to two."""
    return F.concat(
        currency, F.lit(" "), F.format_number(F.round(F.round(price, 4), 2), 2)
    )


def format_whole_number(amount: ColumnLike, millions: bool = False) -> Column:
    """Format an amount as a whole number with thousands separators, optionally in millions."""
    if millions:
        # Divide last to keep the result exact: decimal division keeps only six decimal places.
        amount = F.round(F.round(amount, 2), -6) / 1_000_000
    return F.format_number(F.round(amount, 0), 0)
