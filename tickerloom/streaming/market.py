"""Alerts for changes to a listing's ticker or market status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.joins import lookup
from tickerloom.operators.market import build_daily_states
from tickerloom.scratch import materialise_counted
from tickerloom.sinks.tables import KeyedTable
from tickerloom.sources.schemas import MARKET_HISTORY_SCHEMA, columns_of_type
from tickerloom.streaming.feed import Feed

WATCHED_FIELDS = ["ticker", "market_status"]

_CHANGE_CONDITION = "old_value != new_value"
_SERIES_KEYS = ["global_id", "field"]
_OBSERVATION_KEYS = [*_SERIES_KEYS, "asof_dt"]
OBSERVATIONS_SCHEMA = {
    **columns_of_type("string", "global_id field"),
    "asof_dt": "date",
    "new_value": "string",
}
ALERTS_SCHEMA = {
    **columns_of_type("string", "global_id field"),
    **columns_of_type("date", "asof_dt previous_dt"),
    **columns_of_type("string", "old_value new_value"),
}


def _add_previous_values(observations: DataFrame) -> DataFrame:
    """Add the previous date and value in each series.

    A window partition has one row per snapshot date, so its size is bounded by the number of days.
    """
    window = Window.partitionBy(_SERIES_KEYS).orderBy("asof_dt")
    return observations.withColumns(
        {
            "previous_dt": F.lag("asof_dt").over(window),
            "old_value": F.lag("new_value").over(window),
        }
    )


class MarketAlerts:
    """Maintain the alert table and the history and latest-value tables it is derived from.

    An in-order snapshot is compared with the latest values only. History is reread only for
    listings with late-arriving rows, to correct or retract their alerts.
    """

    def __init__(self, feed: Feed):
        history_aggs = [F.min("new_value").alias("new_value")]
        latest_first = F.struct(-F.unix_date("asof_dt"), "new_value")
        latest_aggs = [
            F.min_by(name, latest_first).alias(name)
            for name in ("asof_dt", "new_value")
        ]
        self._history = KeyedTable(
            feed.output("market_values"),
            OBSERVATIONS_SCHEMA,
            _OBSERVATION_KEYS,
            history_aggs,
        )
        self._newest = KeyedTable(
            feed.output("market_newest"), OBSERVATIONS_SCHEMA, _SERIES_KEYS, latest_aggs
        )
        self._alerts = KeyedTable(
            feed.output("market_alerts"), ALERTS_SCHEMA, _OBSERVATION_KEYS
        )

    def read(self) -> DataFrame:
        return self._alerts.read().filter(_CHANGE_CONDITION)

    def _revised(self, late_series: DataFrame) -> DataFrame:
        """Recompute the alerts for series with late-arriving rows.

        An alert is retracted by overwriting it with a row whose old and new values are equal.
        """
        history = lookup(self._history.read(), late_series, _SERIES_KEYS, "left_semi")
        existing_alerts = self.read().select(
            *_OBSERVATION_KEYS, F.lit(True).alias("raised")
        )
        recomputed = _add_previous_values(history).join(
            existing_alerts, _OBSERVATION_KEYS, "left"
        )
        return recomputed.filter(f"raised or {_CHANGE_CONDITION}").drop("raised")

    def take(self, snapshots: DataFrame, batch_id: int) -> None:
        unpivoted = build_daily_states(snapshots).unpivot(
            ["global_id", "asof_dt"], WATCHED_FIELDS, "field", "new_value"
        )
        observations = self._history.upsert(
            unpivoted.filter("new_value is not null"), batch_id
        )

        earliest_dates = observations.groupBy(_SERIES_KEYS).agg(
            F.min("asof_dt").alias("earliest")
        )
        is_late = F.col("earliest") <= F.col("asof_dt")
        previous_latest, late_count = materialise_counted(
            self._newest.read().join(earliest_dates, _SERIES_KEYS), is_late
        )
        late_series = previous_latest.filter(is_late).select(_SERIES_KEYS)
        recent = observations.unionByName(previous_latest.drop("earliest"))
        in_order = lookup(recent, late_series, _SERIES_KEYS, "left_anti")
        changes = _add_previous_values(in_order).filter(_CHANGE_CONDITION)
        if late_count:
            changes = changes.unionByName(self._revised(late_series))
        # Upsert the latest values last: a replayed batch needs their pre-batch state.
        self._alerts.upsert(changes, batch_id)
        self._newest.upsert(self._newest.combine(observations), batch_id)


def maintain_market_alerts(feed: Feed) -> DataFrame:
    """Emit an alert when a listing's ticker or status differs from its last known value."""
    alerts = MarketAlerts(feed)
    feed.run("market_alerts", feed.arrivals(MARKET_HISTORY_SCHEMA), alerts.take)
    return alerts.read()
