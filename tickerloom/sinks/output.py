"""Atomic publishing of versioned outputs on plain files.

A run writes its files to a new release folder, then commits a small manifest that points to it.
Readers follow the latest manifest, so they never see a partial release. A rerun supersedes the
previous release without overwriting or deleting any files.

    <output>/release=000002-1f0c9e7a/<part>/...
    <output>/_releases/000002.json
"""

import bisect
import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tickerloom.files import Folder

log = logging.getLogger(__name__)

# CSV with the header written as the first data row, so it appears only in the first file.
JOINED_CSV = "joined csv"

# Disable the CSV writer's default whitespace trimming, and double quotes as in RFC 4180.
_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Maps each format to its Spark data source and options.
FORMATS = {
    "parquet": ("parquet", {}),
    "json": ("json", {}),
    "text": ("text", {"lineSep": "\n"}),
    "csv": ("csv", {**_CSV_OPTIONS, "header": "true"}),
    JOINED_CSV: ("csv", _CSV_OPTIONS),
}


@dataclass
class Release:
    """One version of an output: named datasets (`parts`) and metadata (`facts`) such as row counts.

    `builds_on` lists the folders of earlier releases that must be retained with this one.
    """

    spark: SparkSession
    root: str
    number: int
    name: str
    parts: dict[str, dict] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    builds_on: list[str] = field(default_factory=list)

    @property
    def folder(self) -> str:
        return f"release={self.name}"

    def path(self, part: str) -> str:
        return f"{self.root}/{self.folder}/{part}"

    def describe(
        self,
        part: str,
        schema: StructType,
        file_format: str,
        partition_columns: Sequence[str] = (),
    ) -> None:
        self.parts[part] = {"format": file_format, "schema": schema.jsonValue()}
        if file_format == JOINED_CSV:
            string_columns = [
                column.name for column in schema if column.dataType == StringType()
            ]
            self.parts[part]["header"] = [
                name for name in string_columns if name not in partition_columns
            ]

    def schema(self, part: str) -> StructType:
        return StructType.fromJson(self.parts[part]["schema"])

    def load(self, part: str, paths: Sequence[str], **options: str) -> DataFrame:
        """Read `paths` using the format and schema recorded for `part`."""
        file_format = self.parts[part]["format"]
        schema = self.schema(part)
        source, format_options = FORMATS[file_format]
        if source == "csv":
            # Use a null marker that never occurs so the reader distinguishes a quoted "" from null.
            options["nullValue"] = "\0"
        df = self.spark.read.load(paths, source, schema, **format_options, **options)
        if header := self.parts[part].get("header"):
            df = df.filter(F.array(*header) != F.lit(header))
        return df.to(schema.toNullable())

    def write(
        self,
        part: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a DataFrame as a part of this release and read it back.

        Sort order is preserved across a part's files when they are taken in filename order.
        """
        create_writer(df, file_format).partitionBy(*partition_by).save(self.path(part))
        self.describe(part, df.schema, file_format)
        return self.read(part)

    def write_sorted_csv(
        self, part: str, df: DataFrame, columns: Sequence[str], *order: Column | str
    ) -> None:
        """Write `columns` as files that concatenate in filename order into a single-header CSV."""
        header_df = self.spark.range(0, 1, 1, 1).select(
            F.lit(list(columns)).alias("_header")
        )
        combined_df = df.unionByName(header_df, allowMissingColumns=True)
        string_exprs = [
            F.coalesce(F.col("_header")[i], F.col(name).cast("string")).alias(name)
            for i, name in enumerate(columns)
        ]
        sorted_df = combined_df.orderBy(F.isnull("_header"), *order).select(
            string_exprs
        )
        create_writer(sorted_df, JOINED_CSV).save(self.path(part))
        self.describe(part, df.select(*columns).schema, JOINED_CSV)

    def read(self, part: str) -> DataFrame:
        return self.load(part, [self.path(part)])


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer configured with the standard options for `file_format`."""
    source, options = FORMATS[file_format]
    return df.write.format(source).options(**options)


def _release_metadata_path(number: int) -> str:
    return f"_releases/{number:06d}.json"


class Output:
    """A folder of sequentially numbered releases. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def _count(self) -> int:
        """Count the published releases.

        Manifests are numbered without gaps, so an exponential search avoids listing thousands.
        """

        def is_unused(number: int) -> bool:
            return not self.folder.has(_release_metadata_path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect.bisect(
            range(1, upper_bound), False, lo=upper_bound // 2, key=is_unused
        )

    def releases(self) -> Iterator[Release]:
        """Yield the published releases, newest first."""
        for number in range(self._count(), 0, -1):
            manifest = json.loads(self.folder.read_text(_release_metadata_path(number)))
            yield Release(self.spark, self.folder.path, number, **manifest)

    def latest(self) -> Release | None:
        return next(self.releases(), None)

    def current(self) -> Release:
        release = self.latest()
        if release is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return release

    def read(self, part: str) -> DataFrame:
        return self.current().read(part)

    @contextmanager
    def publish(self) -> Iterator[Release]:
        """Open the next release and commit it only if the block exits without an error."""
        number = self._count() + 1
        name = f"{number:06d}-{uuid.uuid4().hex[:8]}"
        release = Release(self.spark, self.folder.path, number, name)
        yield release
        manifest = {
            key: getattr(release, key)
            for key in ("name", "parts", "facts", "builds_on")
        }
        self.folder.create_text(
            _release_metadata_path(number), json.dumps(manifest, default=str)
        )
        log.info("published release %s of %s", name, self.folder.path)

    def superseded(self) -> list[str]:
        """List the folders of replaced or abandoned releases that a retention policy can delete."""
        current = self.current()
        partition_paths = self.folder.find("*=*/release=*")
        owned_paths = [
            path
            for path in partition_paths
            if not self.folder.has(f"{path}/../_releases")
        ]
        candidate_paths = {*self.folder.find("release=*"), *owned_paths} - {
            *current.builds_on
        }
        release_numbers = {
            path: int(path.rpartition("=")[2].partition("-")[0])
            for path in sorted(candidate_paths)
        }
        return [
            f"{self.folder.path}/{path}"
            for path, n in release_numbers.items()
            if n < current.number
        ]
