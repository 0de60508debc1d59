"""Track which changes from a feed a job has applied.

Changes can arrive with any landing time, so a high-water mark cannot identify new ones and the ledger stores every ID.
Comparing all IDs would shuffle the feed's full history on every run. To avoid that, the ledger also stores a checksum
of the IDs per landing hour, computed in one scan of two columns, and only compares hours whose checksum has changed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from orderlake.functions.times import floor_to_seconds, from_epoch_seconds
from orderlake.operators.incremental import prune_to_batch_keys, time_span, unseen_rows
from orderlake.operators.joins import skew_join, join_on_keys
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Transaction, Snapshot

_HOUR_SECONDS = 3600


def _landing_hour() -> Column:
    return floor_to_seconds(
        col("landed_at").cast("timestamp_ntz"), _HOUR_SECONDS
    ).alias("_hour")


def hourly_checksums(feed: DataFrame) -> DataFrame:
    """Return the row count and the sum of 64-bit `feed_id` hashes for each landing hour."""
    hashes = xxhash64("feed_id").cast("decimal(19,0)")
    return stage(
        feed.groupBy(_landing_hour()).agg(
            count("*").alias("rows"), F.sum(hashes).alias("checksum")
        )
    )


def _filter_by_landing_hours(feed: DataFrame, hours: DataFrame) -> DataFrame:
    """Return changes that landed in the given hours. Filtering on the earliest hour lets the scan skip older files."""
    span = time_span(hours, "_hour")
    landed_at = col("landed_at")
    recent = feed.filter(
        landed_at.isNull()
        | (landed_at >= from_epoch_seconds(lit(span[0])) if span else False)
    )
    return skew_join(
        recent.select("*", _landing_hour()), hours, "_hour", "semi", nulls_match=True
    ).drop("_hour")


@dataclass(frozen=True)
class AppliedChangeLedger:
    """A table of applied change IDs, with a companion table of checksums for fully applied hours."""

    name: str

    @property
    def _settled(self) -> str:
        return f"{self.name}_hours"

    def unapplied(
        self, snapshot: Snapshot, feed: DataFrame, checksums: DataFrame
    ) -> DataFrame:
        """Return changes missing from the ledger. Only IDs are compared; full rows are fetched only for new IDs."""
        if self.name not in snapshot:
            return feed
        changed_hours = stage(
            checksums.subtract(
                snapshot.read_or_empty(self._settled, checksums.schema)
            ).select("_hour")
        )
        if changed_hours.isEmpty():
            return feed.limit(0)
        candidates = _filter_by_landing_hours(feed, changed_hours)
        new_ids = stage(
            unseen_rows(
                stage(candidates.select("feed_id")), snapshot.read(self.name), "feed_id"
            )
        )
        return stage(
            join_on_keys(
                prune_to_batch_keys(candidates, new_ids, "feed_id"),
                new_ids,
                "feed_id",
                "semi",
            )
        )

    def enter(self, txn: Transaction, changes: DataFrame) -> None:
        txn.append(self.name, changes.select("feed_id"))

    def settle(self, txn: Transaction, checksums: DataFrame) -> None:
        """Store the checksums to record that all changes they cover are in the ledger as of this transaction."""
        txn.replace(self._settled, checksums)
