"""Shared job context: the input tables, the settings and the output location."""

import copy
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickerloom.files import Folder
from tickerloom.functions.dates import DateLike, parse_date_or_today
from tickerloom.operators.picks import get_latest_date
from tickerloom.operators.portfolios import compute_portfolio_weights
from tickerloom.operators.securities import (
    SecurityMaster,
    filter_exposure,
    filter_portfolio_date,
)
from tickerloom.scratch import new_scratch_path
from tickerloom.session import run_concurrently, map_concurrently
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.audit_trail import AuditTrail
from tickerloom.sinks.delivery import get_attempts_table
from tickerloom.sinks.output import Output, Release
from tickerloom.sinks.tables import KeyedTable
from tickerloom.sources.landed import scan_landed_folder
from tickerloom.sources.schemas import TABLE_SCHEMAS
from tickerloom.sources.settings import Settings
from tickerloom.sources.tables import change_marker, read_table

# The tables that security resolution reads.
RESOLUTION_INPUTS = ("holdings", "symbol_map", "market_daily", "desk_config")

# Input tables that jobs update by publishing new versions.
MAINTAINED_TABLES = ("entities", "relationships", "rating_master")

# The output in which the store's entities and relationships are published together.
STORE_TABLES = "store_tables"


class Job(NamedTuple):
    run: Callable[..., DataFrame]
    reads: tuple[str, ...]


JOBS: dict[str, Job] = {}


def job(*input_tables: str) -> Callable:
    """Register a function as a command-line job, along with the input tables that it reads."""

    def register(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        JOBS[func.__name__] = Job(func, input_tables)
        return func

    return register


class Desk:
    """The context for one run, with tables accessed by name, as in `desk["holdings"]`.

    A table in `MAINTAINED_TABLES` is read from the latest version published under `out_dir`, unless
    its input has since been rewritten or `reseed` is set. As a result, all jobs see the same fixes,
    restarts are idempotent, and a new extract is never ignored. Each table is pinned to the version
    resolved on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        reseed: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._out_dir = out_dir
        self._reseed = reseed
        self._tables: dict[str, DataFrame] = {}
        self._marker = cache(partial(change_marker, spark, data_dir))

    def input(self, table: str) -> DataFrame:
        """Read the original input table, ignoring any versions that jobs have published."""
        return read_table(self.spark, self.data_dir, table)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            release = self.published(table)
            df = (
                release.read(table).select(*TABLE_SCHEMAS[table])
                if release
                else self.input(table)
            )
            self._tables[table] = df
        return self._tables[table]

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> "Desk":
        """Return a copy of this context with some tables replaced by unpublished versions."""
        desk = copy.copy(self)
        desk.out_dir, desk._tables = self.out_dir, {**self._tables, **overrides}
        return desk

    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or new_scratch_path(self.spark, "output")

    @cached_property
    def settings(self) -> Settings:
        return Settings(self["desk_config"])

    @cached_property
    def securities(self) -> SecurityMaster:
        rules = self.settings.symbol_rules()
        return SecurityMaster.of(self["symbol_map"], self["market_daily"], rules)

    @property
    def ledger(self) -> KeyedTable:
        return get_attempts_table(self.output("delivery_attempts"))

    @property
    def audit_trail(self) -> AuditTrail:
        archive = DatedArchive(self.output("rating_audit"), "asof_dt")
        return AuditTrail(self["rating_audit"], archive)

    @cached_property
    def _newest_holdings_date(self) -> date | None:
        has_holdings = Folder(self.spark, self.data_dir).has("holdings.parquet")
        return get_latest_date(self["holdings"]) if has_holdings else None

    def run_date(self, override: DateLike | None = None) -> date:
        """Return `override` if given, falling back to the latest holdings date and then to today."""
        return parse_date_or_today(
            self._newest_holdings_date if override is None else override
        )

    def holdings(self, day: date | None = None) -> DataFrame:
        return filter_portfolio_date(self["holdings"], day=day)

    def positions(
        self,
        day: date | None = None,
        details: Sequence[str] = (),
        exposure: str | None = None,
    ) -> DataFrame:
        """Return the resolved positions, optionally filtered by date and exposure."""
        return self.securities.resolve(
            filter_exposure(self.holdings(day), exposure), details
        )

    def weights(self) -> DataFrame:
        return compute_portfolio_weights(self.positions())

    def landed(self, kind: str, folder: str | None) -> DataFrame:
        """Scan `folder` as files of the given kind, or return the `landed_files` table if unset."""
        return (
            scan_landed_folder(self.spark, folder, kind)
            if folder
            else self["landed_files"]
        )

    def output(self, name: str, run_date: date | None = None) -> Output:
        folder = f"{self.out_dir}/{name}"
        return Output(
            self.spark, f"{folder}/run_date={run_date}" if run_date else folder
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` as the `result` of the named output, if the caller provided an `out_dir`."""
        if self._out_dir is None:
            return df
        with self.output(name).publish() as release:
            return release.write("result", df)

    def markers(self, tables: Sequence[str]) -> dict[str, str]:
        """Return a change marker per input table, which changes when any of its files does."""
        return dict(zip(tables, map_concurrently(self.spark, self._marker, tables)))

    def follows_input(self, release: Release, table: str) -> bool:
        """Check whether a published version of a table derives from the current input files."""
        input_marker = release.facts.get(f"{table}_input")
        return input_marker is None or input_marker == self._marker(table)

    @cached_property
    def _store_tables(self) -> Release | None:
        return self.output(STORE_TABLES).latest()

    def _last_version(self, table: str) -> tuple[int, Release | None]:
        releases = [self.output(table).latest(), self._store_tables]
        candidates = [
            release for release in releases if release and table in release.parts
        ]
        versions = {
            release.facts.get(f"{table}_version", 0): release for release in candidates
        }
        return max(versions.items(), default=(0, None))

    def published(self, table: str) -> Release | None:
        """Return the release to read a table from, or None if it is read from its input."""
        if table not in MAINTAINED_TABLES or self._reseed:
            return None
        _, release = self._last_version(table)
        return release if release and self.follows_input(release, table) else None

    def lineage(self, table: str) -> dict[str, str]:
        """Return the metadata shared by all versions of a table since it was last seeded from input."""
        keys = (f"{table}_input", f"{table}_seed")
        if release := self.published(table):
            return {key: release.facts.get(key) for key in keys}
        return dict(zip(keys, (self._marker(table), uuid.uuid4().hex)))

    def write_maintained(
        self, release: Release, table: str, df: DataFrame, lineage: dict | None = None
    ) -> DataFrame:
        """Write a table's next version to a release of its own output or of `STORE_TABLES`.

        For rows staged by an earlier attempt, pass the `lineage` that the table had at that time.
        """
        written_df, lineage = run_concurrently(
            self.spark,
            lambda: release.write(table, df),
            lambda: lineage or self.lineage(table),
        )
        release.facts.update(
            lineage, **{f"{table}_version": self._last_version(table)[0] + 1}
        )
        return written_df
