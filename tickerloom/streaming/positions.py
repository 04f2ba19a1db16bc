"""Tables updated incrementally from incoming position loads.

Each micro-batch is aggregated separately and merged into the stored table. Totals are kept in that
table rather than in streaming state, which would have to hold the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import normalise_columns
from tickerloom.operators.portfolios import (
    PORTFOLIO_DATE_KEYS,
    WEIGHT_TYPE,
    compute_portfolio_weights,
)
from tickerloom.operators.securities import SecurityMaster
from tickerloom.sinks.tables import KeyedTable
from tickerloom.sources.schemas import HOLDINGS_SCHEMA
from tickerloom.streaming.feed import Feed

WEIGHTS_SCHEMA = {
    "portcode": "string",
    "asof_dt": "date",
    "ticker": "string",
    "weight": WEIGHT_TYPE,
    "positions": "bigint",
    "last_loaded_at": "timestamp_ntz",
}

FIRST_HELD_SCHEMA = {
    "security_symbol": "string",
    "first_held": "date",
    "last_held": "date",
    "first_loaded_at": "timestamp_ntz",
    "positions": "bigint",
}


def get_live_weights_table(feed: Feed) -> KeyedTable:
    """Return the table of weights per portfolio, date and ticker."""
    merge_aggs = [
        F.sum("weight").alias("weight"),
        F.sum("positions").alias("positions"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    ]
    return KeyedTable(
        feed.output("live_weights"),
        WEIGHTS_SCHEMA,
        [*PORTFOLIO_DATE_KEYS, "ticker"],
        merge_aggs,
    )


def maintain_portfolio_weights(feed: Feed, master: SecurityMaster) -> DataFrame:
    """Update portfolio weights as position loads arrive, including late-arriving loads."""
    table, master = get_live_weights_table(feed), master.stored

    def process_batch(holdings: DataFrame, batch_id: int) -> None:
        last_loaded = F.max("loaded_at").alias("last_loaded_at")
        table.upsert(
            compute_portfolio_weights(master.resolve(holdings), last_loaded), batch_id
        )

    feed.run("live_weights", feed.arrivals(HOLDINGS_SCHEMA), process_batch)
    return table.read()


def get_first_held_table(feed: Feed) -> KeyedTable:
    """Return the table of first and last holding dates per symbol."""
    merge_aggs = [
        F.min("first_held").alias("first_held"),
        F.max("last_held").alias("last_held"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.sum("positions").alias("positions"),
    ]
    return KeyedTable(
        feed.output("first_held"), FIRST_HELD_SCHEMA, ["security_symbol"], merge_aggs
    )


def maintain_first_held(feed: Feed) -> DataFrame:
    """Update each symbol's first-held date without rereading the position history."""
    table = get_first_held_table(feed)

    def process_batch(holdings: DataFrame, batch_id: int) -> None:
        updates = holdings.filter("security_symbol is not null").select(
            *normalise_columns("security_symbol"),
            F.col("asof_dt").alias("first_held"),
            F.col("asof_dt").alias("last_held"),
            F.col("loaded_at").alias("first_loaded_at"),
            F.lit(1).alias("positions"),
        )
        table.upsert(table.combine(updates), batch_id)

    feed.run("first_held", feed.arrivals(HOLDINGS_SCHEMA), process_batch)
    return table.read()
