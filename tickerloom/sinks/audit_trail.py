"""Audit trail for ratings batches, with one batch appended per run date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.ordering import next_sequence_number, with_row_numbers
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sources.schemas import RATING_AUDIT_SCHEMA, conform_to_schema


@dataclass(frozen=True)
class AuditTrail:
    """Historical input rows (`earlier`) plus appended batches partitioned by `asof_dt`."""

    earlier: DataFrame
    batches: DatedArchive

    def read(self, without: date | None = None) -> DataFrame:
        """Read the audit trail, deduplicating appended rows against the historical input."""
        days = [day for day in self.batches.folders() if day != without]
        if not days:
            return self.earlier
        join_keys = ["audit_id", "batch_id", "asof_dt"]
        appended_df = self.batches.read(days).join(self.earlier, join_keys, "left_anti")
        return self.earlier.unionByName(appended_df)

    def batch_id(self, day: date) -> int:
        """Return the existing batch ID for `day`, or the next available ID if it has no batch."""
        if day in self.batches.folders():
            return self.batches.read([day]).first().batch_id
        return next_sequence_number(self.read(), "batch_id")

    def record(
        self, day: date, entries_df: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        """Write the batch for `day` and return its entries with newly assigned `audit_id`s.

        Recording the same day again replaces its batch.
        """
        first_id = next_sequence_number(self.read(without=day), "audit_id")
        batch_metadata = {
            "batch_id": self.batch_id(day),
            "asof_dt": day,
            "logged_at": day,
        }
        numbered_df = with_row_numbers(entries_df, order, "audit_id", first_id)
        batch_df = numbered_df.withColumns(
            {name: F.lit(value) for name, value in batch_metadata.items()}
        )
        self.batches.replace_days(
            conform_to_schema(batch_df, RATING_AUDIT_SCHEMA), [day]
        )
        return numbered_df
