"""Tables stored as appended batches, so the cost of a write scales with the size of the change."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickerloom.functions.columns import create_literal_df
from tickerloom.operators.skipping import apply_bloom_filter
from tickerloom.sinks.output import Output, Release
from tickerloom.sources.schemas import Schema, conform_to_schema, to_ddl

# This many similarly sized batches are compacted into one, which keeps the file count logarithmic.
BATCHES_PER_MERGE = 16

# Key types that round-trip through a string cast regardless of session settings.
_LOSSLESS_STRING_TYPES = ("string", "int", "bigint", "decimal", "date", "timestamp_ntz")


def _read_batches(output: Output, schema: Schema, batches: Sequence[dict]) -> DataFrame:
    paths = [
        f"{output.folder.path}/{batch['folder']}/level-{batch['level']}"
        for batch in batches
    ]
    return output.spark.read.schema(to_ddl(schema)).parquet(*paths)


def _write_batch(release: Release, df: DataFrame, level: int = 0) -> dict:
    """Write a batch and return its metadata. `level` counts the compactions of its rows."""
    df.write.parquet(release.path(f"level-{level}"))
    return {"folder": release.folder, "level": level}


def _get_size_tier(batch: dict) -> int:
    """Return the size tier. Row counts within a tier differ by less than `BATCHES_PER_MERGE`x."""
    return next(
        n for n in itertools.count() if batch.get("rows", 0) < BATCHES_PER_MERGE**n
    )


def _get_latest_metadata(output: Output) -> dict:
    latest = output.latest()
    return latest.facts if latest else {"batches": []}


def _update_metadata(release: Release, metadata: dict, **changes: object) -> None:
    release.facts.update(metadata, **changes)
    release.builds_on = [batch["folder"] for batch in release.facts["batches"]]


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    By default an upserted row replaces the stored one. Pass `combine`, a list of aggregates aliased
    to the value columns, to aggregate the two instead, e.g. for running sums or minimums. An upsert
    writes only its own rows; rows with the same key are merged at read time.
    """

    def __init__(
        self,
        output: Output,
        schema: Schema,
        keys: Sequence[str],
        combine: Sequence[Column] | None = None,
    ):
        self.output = output
        self.schema = schema
        self.keys = list(keys)
        self._stored_schema = {**schema, "_release": "bigint"}
        value_cols = [name for name in schema if name not in keys]
        self._combine = combine or [
            F.max_by(name, "_release").alias(name) for name in value_cols
        ]

    def combine(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Reduce `df` to one row per key using this table's aggregates."""
        return df.groupBy(self.keys).agg(*self._combine, *extra_aggs)

    def _merged(
        self, batches: Sequence[dict], grouped_by: Sequence[str] = ()
    ) -> DataFrame:
        stored_df = _read_batches(self.output, self._stored_schema, batches)
        if grouped_by:
            stored_df = stored_df.repartition(*grouped_by)
        merged_df = self.combine(stored_df, F.max("_release").alias("_release"))
        return conform_to_schema(merged_df, self._stored_schema)

    def read(self, grouped_by: Sequence[str] = ()) -> DataFrame:
        """Return one row per key.

        Set `grouped_by` to the key columns of a downstream grouping to save a shuffle.
        """
        return self._merged(
            _get_latest_metadata(self.output)["batches"], grouped_by
        ).drop("_release")

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Atomically upsert rows with distinct keys and return them for reuse.

        Replaying the last batch ID writes nothing.
        """
        metadata = _get_latest_metadata(self.output)
        last_id = metadata.get("batch_id")
        if batch_id is not None and last_id is not None and batch_id <= last_id:
            if batch_id == last_id:
                return conform_to_schema(df, self.schema)
            raise ValueError(
                f"batch {batch_id} is older than the stored batch {last_id}"
            )
        with self.output.publish() as release:
            versioned_df = df.withColumn("_release", F.lit(release.number))
            new_batch = _write_batch(
                release, conform_to_schema(versioned_df, self._stored_schema)
            )
            batches = self._merge_full_levels(
                release, [*metadata["batches"], new_batch]
            )
            _update_metadata(release, metadata, batches=batches, batch_id=batch_id)
        return _read_batches(self.output, self.schema, [new_batch])

    def _merge_full_levels(self, release: Release, batches: list[dict]) -> list[dict]:
        for level in itertools.count():
            level_batches = [batch for batch in batches if batch["level"] == level]
            if len(level_batches) < BATCHES_PER_MERGE:
                return batches
            other_batches = [batch for batch in batches if batch["level"] != level]
            batches = [
                *other_batches,
                _write_batch(release, self._merged(level_batches), level + 1),
            ]


class AppendOnlyTable:
    """An append-only table with a primary key and support for adding nullable columns.

    Adding columns is a metadata-only change; existing rows read as null in the new columns.
    Each batch records its key range. To enforce uniqueness, an append reads only the batches whose
    range overlaps its own, and shuffles only the keys that pass a Bloom filter of the new keys.

    Similarly sized batches are compacted in key order, which keeps the batch count low over years
    of appends and lets Parquet skip data outside an append's key range. Small batches never
    trigger a rewrite of a large one.
    """

    def __init__(self, output: Output, key: str):
        self.output = output
        self.key = key

    def add_columns(self, columns: Schema) -> None:
        """Create the table or add columns to it. Existing columns cannot change type."""
        metadata = _get_latest_metadata(self.output)
        schema = metadata.get("schema", {})
        type_conflicts = [
            name
            for name, sql_type in columns.items()
            if schema.get(name, sql_type) != sql_type
        ]
        if type_conflicts:
            raise ValueError(
                f"columns cannot change their type: {', '.join(type_conflicts)}"
            )
        with self.output.publish() as release:
            _update_metadata(release, metadata, schema={**schema, **columns})

    def append(self, df: DataFrame) -> None:
        """Atomically append rows, rejecting unknown columns and null or duplicate keys."""
        metadata = self.output.current().facts
        unknown_cols = [name for name in df.columns if name not in metadata["schema"]]
        if unknown_cols:
            raise ValueError(
                f"add these columns to the table first: {', '.join(unknown_cols)}"
            )
        with self.output.publish() as release:
            batch = self._store_described(
                release, conform_to_schema(df, metadata["schema"])
            )
            key_counts = self._contested_keys(metadata, batch).groupBy(self.key).count()
            violation = key_counts.filter(
                F.col(self.key).isNull() | (F.col("count") > 1)
            ).first()
            if violation:
                raise ValueError(
                    f"{self.key} is null or repeated: {violation[self.key]!r}"
                )
            batches = (
                [*metadata["batches"], batch] if batch["rows"] else metadata["batches"]
            )
            _update_metadata(
                release,
                metadata,
                batches=self._compact(release, metadata["schema"], batches),
            )

    def _compact(
        self, release: Release, schema: Schema, batches: list[dict]
    ) -> list[dict]:
        """Compact the smallest full size tier into a single batch in a higher tier."""
        for _, group in itertools.groupby(
            sorted(batches, key=_get_size_tier), _get_size_tier
        ):
            tier_batches = list(group)
            if len(tier_batches) >= BATCHES_PER_MERGE:
                sorted_df = _read_batches(self.output, schema, tier_batches).orderBy(
                    self.key
                )
                level = max(batch["level"] for batch in tier_batches) + 1
                other_batches = [
                    batch for batch in batches if batch not in tier_batches
                ]
                return [
                    *other_batches,
                    self._store_described(release, sorted_df, level),
                ]
        return batches

    def _store_described(self, release: Release, df: DataFrame, level: int = 0) -> dict:
        """Write a batch, recording its `rows` count and its `low` and `high` keys as strings."""
        observation = Observation()
        bounds = {"low": F.min(self.key), "high": F.max(self.key)}
        string_bounds = [
            bound.cast("string").alias(name) for name, bound in bounds.items()
        ]
        observed_df = df.observe(
            observation, F.count("*").alias("rows"), *string_bounds
        )
        return _write_batch(release, observed_df, level) | observation.get

    def _keys_in_range(
        self, key: Schema, stored_batches: list[dict], batch: dict
    ) -> DataFrame:
        """Return the stored keys within a batch's key range, compared by Spark in the key's type.

        Key types that do not round-trip through a string are not pruned.
        """
        key_type = key[self.key]
        if not key_type.startswith(_LOSSLESS_STRING_TYPES):
            return _read_batches(self.output, key, stored_batches)
        indexed_batches = [
            {"place": index, **other} for index, other in enumerate(stored_batches)
        ]
        ranges = create_literal_df(
            self.output.spark, indexed_batches, "place int, low string, high string"
        )
        low, high = (F.lit(batch[bound]).cast(key_type) for bound in ("low", "high"))
        is_disjoint = (F.col("high").cast(key_type) < low) | (
            F.col("low").cast(key_type) > high
        )
        pruned_indexes = {row.place for row in ranges.filter(is_disjoint).collect()}
        overlapping = [
            other for other in indexed_batches if other["place"] not in pruned_indexes
        ]
        return _read_batches(self.output, key, overlapping).filter(
            F.col(self.key).between(low, high)
        )

    def _contested_keys(self, metadata: dict, batch: dict) -> DataFrame:
        """Return a new batch's keys together with the stored keys that may duplicate them."""
        key = {self.key: metadata["schema"][self.key]}
        new_keys = _read_batches(self.output, key, [batch])
        stored_keys = self._keys_in_range(key, metadata["batches"], batch)
        return new_keys.union(
            apply_bloom_filter(stored_keys, new_keys, self.key, batch["rows"])
        )

    def read(self) -> DataFrame:
        metadata = self.output.current().facts
        return _read_batches(self.output, metadata["schema"], metadata["batches"])
