"""Jobs that suggest fixes for reconciliation breaks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models.symbol_matching import propose_map_entries
from tickerloom.operators import breaks
from tickerloom.plans.desk import Desk, job

log = logging.getLogger(__name__)


@job("market_daily", "entities", "desk_config")
def unknown_ticker_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest feed tickers for store companies with an unknown ticker by fuzzy name matching."""
    desk = Desk(spark, data_dir, out_dir)
    market = desk["market_daily"]
    unknown_tickers = breaks.find_unknown_tickers(
        market, desk["entities"], desk.settings.skip_tickers()
    )
    return desk.report(
        "unknown_ticker_candidates", breaks.suggest_tickers(unknown_tickers, market)
    )


@job("holdings", "symbol_map", "market_daily")
def unmapped_symbol_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_confidence: float = 0.5
) -> DataFrame:
    """Propose symbol map entries for unmapped securities, using a model trained on the mapped ones.

    Every unmapped symbol gets a row, with a null listing if no candidate meets `min_confidence`.
    An option gets the entry of its underlying. `evidence` lists the matching features. The learned
    weights and the evaluation metrics on held-out symbols are also published.
    """
    desk = Desk(spark, data_dir, out_dir)
    match_result = propose_map_entries(
        desk["holdings"], desk["symbol_map"], desk["market_daily"], min_confidence
    )
    with desk.output("unmapped_symbol_matching").publish() as release:
        release.facts.update(
            weights=match_result.weights, held_out=match_result.held_out
        )
        log.info("symbol matching on held-out symbols: %s", match_result.held_out)
        return release.write("proposals", match_result.proposals)
