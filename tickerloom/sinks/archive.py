"""A date-partitioned archive in which a rerun replaces only its own partitions.

<archive>/run_date=2024-03-28/release=000001-5be0c1d2/...
<archive>/run_date=2024-03-29/release=000002-1f0c9e7a/...
<archive>/_releases/000002.json    maps each date to its current release
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.sinks.output import Output, create_writer

_PART_NAME = "rows"


class DatedArchive:
    """A versioned dataset partitioned by the date in `day_column`."""

    def __init__(self, output: Output, day_column: str = "run_date"):
        self.output = output
        self.day_column = day_column

    def _folder(self, day: str, release_name: str) -> str:
        return f"{self.day_column}={day}/release={release_name}"

    def _by_day(self, metadata_key: str) -> dict[str, str]:
        latest = self.output.latest()
        return latest.facts.get(metadata_key, {}) if latest else {}

    def folders(self) -> dict[date, str]:
        """Return the current partition path for each date."""
        root = self.output.folder.path
        return {
            date.fromisoformat(day): f"{root}/{self._folder(day, name)}"
            for day, name in self._by_day("days").items()
        }

    def digests(self, source_df: DataFrame, days: Iterable[date]) -> dict[date, str]:
        """Compute a checksum of each date's source rows. Row order is ignored; duplicates count."""
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
        checksums = dict(
            source_df.groupBy(self.day_column).agg(F.sum(row_hash)).collect()
        )
        return {day: str(checksums.get(day, 0)) for day in days}

    def outdated(self, digests: Mapping[date, str]) -> dict[date, str]:
        """Return the digests that differ from those last stored for the same dates."""
        stored_digests = self._by_day("digests")
        return {
            day: digest
            for day, digest in digests.items()
            if digest != stored_digests.get(str(day))
        }

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[date] = (),
        file_format: str = "parquet",
        subpartition_columns: Sequence[str] = (),
        regroup: bool = True,
        order: Sequence[str] = (),
        digests: Mapping[date, str] | None = None,
    ) -> None:
        """Atomically replace every date partition that occurs in `df` or is listed in `days`.

        `subpartition_columns` further partition each date. Each partition gets one file, unless it
        is large enough for Spark to split across tasks. Pass `regroup=False` to skip that shuffle
        if the input is already roughly clustered by date. The `order` columns sort the rows within
        each file and are not written. `digests` are stored for later comparison by `outdated`.
        """
        if regroup:
            df = df.hint("rebalance", self.day_column, *subpartition_columns)
        with self.output.publish() as release:
            partition_columns = [self.day_column, "release", *subpartition_columns]
            # Avoid a literal partition column, which would make Spark replace our sort with its own.
            output_df = df.withColumn(
                "release", F.when(F.year(self.day_column) > 0, release.name)
            )
            if order:
                output_df = output_df.sortWithinPartitions(
                    *partition_columns, *order
                ).drop(*order)
            create_writer(output_df, file_format).mode("append").partitionBy(
                *partition_columns
            ).save(release.root)
            release.describe(
                _PART_NAME, df.drop(*order).schema, file_format, partition_columns
            )

            cleared_days = {day.isoformat() for day in days}
            release_by_day = {
                d: name
                for d, name in self._by_day("days").items()
                if d not in cleared_days
            }
            for path in self.output.folder.find(self._folder("*", release.name)):
                day = path.split("/")[0].removeprefix(f"{self.day_column}=")
                release_by_day[date.fromisoformat(day).isoformat()] = release.name
            replaced_days = cleared_days | {
                day for day, name in release_by_day.items() if name == release.name
            }
            retained_digests = {
                d: digest
                for d, digest in self._by_day("digests").items()
                if d not in replaced_days
            }
            new_digests = {
                day.isoformat(): digest for day, digest in (digests or {}).items()
            }
            release.facts.update(
                days=release_by_day, digests=retained_digests | new_digests
            )
            release.builds_on = [
                self._folder(day, name) for day, name in release_by_day.items()
            ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows for `days` (default: all) without scanning other partitions."""
        release = self.output.current()
        path_by_day = self.folders()
        paths = [
            path_by_day[day]
            for day in (path_by_day if days is None else days)
            if day in path_by_day
        ]
        return release.load(_PART_NAME, paths, basePath=release.root)
