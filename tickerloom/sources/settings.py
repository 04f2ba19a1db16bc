"""Manually maintained desk settings: exported lists, weight columns, symbol rules and policies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.text import fold


def _parse_skip_tickers(lines: DataFrame, column: str) -> DataFrame:
    return lines.select(F.upper(F.regexp_replace(column, r"\r\z", "")).alias("ticker"))


def scan_exclusion_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the tickers to skip from a text file with one per line and LF or CRLF endings."""
    return _parse_skip_tickers(spark.read.text(path, lineSep="\n"), "value")


class Settings:
    """Typed views of the `desk_config` table."""

    def __init__(self, entries: DataFrame):
        self._entries = entries

    def _of_kind(self, *kinds: str) -> DataFrame:
        return self._entries.filter(F.col("kind").isin(*kinds))

    def lists(self) -> DataFrame:
        """Return each exported list's name, normalised portcode, side and store display name."""
        return self._of_kind("list").select(
            F.col("entry_name").alias("list_name"),
            fold("portcode").alias("portfolio"),
            F.col("side").alias("list_side"),
            "display_name",
        )

    def list_names(self) -> list[str]:
        """Return the sorted list names, for reports that have one column per list."""
        return sorted(name for (name,) in self.lists().select("list_name").collect())

    def house_portfolios(self) -> DataFrame:
        """Return the normalised codes of the portfolios mapped to a weight column."""
        return self._of_kind("weight").select(fold("portcode").alias("portcode"))

    def weight_columns(self, columns: Sequence[str]) -> dict[str, str | None]:
        """Map each of the given columns to its source portcode, where one is configured."""
        entries = self._of_kind("weight").filter(F.col("entry_name").isin(*columns))
        return dict(entries.select("entry_name", "portcode").collect())

    def symbol_rules(self) -> DataFrame:
        rules = self._of_kind("exclusion", "override")
        return rules.select("entry_name", "kind", "short_name", "symbol_pattern")

    def skip_tickers(self) -> DataFrame:
        return _parse_skip_tickers(self._of_kind("skip_ticker"), "short_name")

    def policies(self) -> DataFrame:
        """Return each voting policy's ID, description and the code used in file names."""
        return self._entries.filter(F.col("entry_name").startswith("policy_")).select(
            F.regexp_replace("entry_name", r"\Apolicy_", "").alias("policy_id"),
            F.col("display_name").alias("policy_description"),
            F.col("short_name").alias("policy_code"),
        )
