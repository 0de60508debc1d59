"""Secondary index for foreign key lookups on a keyed table, such as orders by customer, without a full scan.

For each foreign key value and each range partition that contains it, the index stores a span: the min and max primary
key of the matching rows. Even a hot key, such as a customer with a third of all orders, has no more spans than the
table has partitions, and spans remain valid when a partition is split. Reassigning or deleting a row leaves a stale
span, which at worst causes an extra read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from orderlake.changes.feeds import get_active_records, add_initial_version
from orderlake.changes.tables import KeyedTable
from orderlake.operators.joins import join_on_keys
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Transaction, Snapshot


@dataclass(frozen=True)
class ReferenceIndex:
    """A secondary index on a foreign key column of `table`. That column is the key of `index`."""

    table: KeyedTable
    index: KeyedTable

    def load(self, txn: Transaction) -> None:
        """Build the index, unless it already exists or the table has a single partition and nothing to prune."""
        if not self.index.exists(txn) and self.table.is_cut(txn):
            self.index.load(
                txn, stage(self._entries(txn, self._own_spans(self.table.read(txn))))
            )

    def add(self, txn: Transaction, df: DataFrame) -> None:
        """Index rows just upserted into the table. Rows already covered by a span leave the index unchanged."""
        if not self.index.exists(txn):
            self.load(txn)
            return
        existing = self._known(txn, df)
        entries = self._entries(
            txn,
            existing.select(self.index.key, inline("spans")).union(self._own_spans(df)),
        )
        self.index.put(txn, add_initial_version(entries.subtract(existing)))

    def read_around(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the table's `read_versions`, pruned to partitions that may contain the given foreign keys."""
        if not self.index.exists(snapshot):
            return self.table.read_versions(snapshot)
        return self.table.read_spans(
            snapshot, self._known(snapshot, keys).select(inline("spans"))
        )

    def _known(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        lookup_keys = keys.select(self.index.key).dropna().distinct()
        return join_on_keys(
            get_active_records(self.index.read_around(snapshot, lookup_keys)),
            lookup_keys,
            self.index.key,
            "semi",
        )

    def _own_spans(self, df: DataFrame) -> DataFrame:
        pk_col = col(self.table.key)
        return df.select(
            self.index.key, pk_col.alias("least"), pk_col.alias("greatest")
        ).dropna(subset=self.index.key)

    def _entries(self, snapshot: Snapshot, spans: DataFrame) -> DataFrame:
        by_range = spans.groupBy(
            self.index.key, self.table.range_of(snapshot, col("least"))
        )
        merged = by_range.agg(
            F.min("least").alias("least"), F.max("greatest").alias("greatest")
        )
        sorted_spans = sort_array(collect_list(struct("least", "greatest")))
        return merged.groupBy(self.index.key).agg(sorted_spans.alias("spans"))
