"""Incrementally maintain per-customer order totals from changed orders.

Sums and counts are updated by adding the new version of an order and subtracting the old one. Min and max cannot be
retracted this way, so each customer also stores the k lowest and highest prices with their order counts. A boundary
entry (`is_fence`) marks the price from which that list is incomplete. A customer's orders are rescanned only when
every price before a boundary is removed. See Yi et al., "Efficient Maintenance of Materialized Top-k Views" (2003).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    nvl2,
    size,
    sort_array,
    struct,
    when,
)

from orderlake.changes.feeds import get_active_records
from orderlake.changes.tables import KeyedTable
from orderlake.operators.joins import skew_join, join_on_keys
from orderlake.operators.ordered import top_per_group
from orderlake.plans.outreach import with_means
from orderlake.session import run_concurrently
from orderlake.sources.schemas import MONEY_TOTAL
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Transaction, Snapshot

# Number of distinct prices retained per customer on each side (lowest and highest).
_MAX_RETAINED_PRICES = 16
# Prices are stored multiplied by their side's sign, so the extreme price sorts first on both sides.
_LOW, _HIGH = 1, -1
_SUM_COLUMNS = [
    "order_count",
    "price_sum",
    "priced_orders",
    "item_sum",
    "orders_with_lines",
]


def _compute_order_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Return each order's signed contribution to its customer's totals, using the totals schema."""
    price = col("totalprice")
    weight = lit(sign).cast("long")
    items = (
        col("num_lineitems")
        if "num_lineitems" in orders.columns
        else lit(None).cast("long")
    )
    price_entries = [
        struct(
            lit(side).alias("side"),
            value.alias("value"),
            weight.alias("orders"),
            lit(False).alias("is_fence"),
        )
        for side, value in ((_LOW, price), (_HIGH, -price))
    ]
    return orders.select(
        "customer_key",
        weight.alias("order_count"),
        (weight * price).cast(MONEY_TOTAL).alias("price_sum"),
        nvl2(price, weight, lit(0)).alias("priced_orders"),
        (weight * items).alias("item_sum"),
        nvl2(items, weight, lit(0)).alias("orders_with_lines"),
        when(price.isNotNull(), array(*price_entries)).alias("ends"),
    )


def _aggregate_totals(partials: DataFrame) -> DataFrame:
    """Aggregate partial totals into one row per customer, dropping customers with no remaining orders."""
    sum_exprs = [
        F.sum(name).cast(partials.schema[name].dataType).alias(name)
        for name in _SUM_COLUMNS
    ]
    sums = partials.groupBy("customer_key").agg(*sum_exprs)
    by_price = partials.select("customer_key", inline("ends")).groupBy(
        "customer_key", "side", "value"
    )
    prices = by_price.agg(
        F.sum("orders").alias("orders"), F.max("is_fence").alias("is_fence")
    )
    remaining = prices.filter("orders > 0 OR is_fence")
    top_prices = top_per_group(
        remaining,
        ["customer_key", "side"],
        ["value"],
        _MAX_RETAINED_PRICES + 1,
        "place",
    )
    entry = struct(
        "side",
        "value",
        "orders",
        expr(f"is_fence OR place > {_MAX_RETAINED_PRICES}").alias("is_fence"),
    )
    # Union the sums into the aggregation that collects the prices. A later join would shuffle every list again.
    combined = sums.unionByName(
        top_prices.select("customer_key", entry.alias("entry")),
        allowMissingColumns=True,
    )
    totals = combined.groupBy("customer_key").agg(
        *sum_exprs, sort_array(collect_list("entry")).alias("ends")
    )
    return totals.filter("order_count > 0").withColumn(
        "ends", when(size("ends") > 0, col("ends"))
    )


def _extreme_price_entry(side: int) -> Column:
    return when(
        col("priced_orders") > 0,
        get(F.filter("ends", lambda entry: entry["side"] == side), 0),
    )


@dataclass(frozen=True)
class CustomerTotals:
    """An `orders` table with decimal prices, updated from a change feed, and its per-customer `totals` table."""

    orders: KeyedTable
    totals: KeyedTable

    def load(self, txn: Transaction) -> None:
        """Initialize the totals table from the stored orders if it does not exist."""
        if not self.totals.exists(txn):
            self.totals.load(
                txn,
                stage(
                    _aggregate_totals(_compute_order_deltas(self.orders.read(txn), 1))
                ),
            )

    def put_orders(self, txn: Transaction, effective_changes: DataFrame) -> DataFrame:
        """Apply order changes and update the totals. Return the changed orders' old and new customer keys."""
        changes = stage(effective_changes)
        previous = join_on_keys(
            get_active_records(self.orders.read_around(txn, changes)),
            changes,
            "order_key",
            "semi",
        )
        deltas, _ = run_concurrently(
            txn.spark,
            lambda: stage(
                _compute_order_deltas(previous, -1).union(
                    _compute_order_deltas(get_active_records(changes), 1)
                )
            ),
            lambda: self.orders.put_stored(txn, changes),
        )
        affected_keys = deltas.select("customer_key").distinct()
        updated_totals = stage(
            _aggregate_totals(self._of(txn, affected_keys).unionByName(deltas))
        )
        needs_rescan = coalesce(
            _extreme_price_entry(_LOW)["is_fence"]
            | _extreme_price_entry(_HIGH)["is_fence"],
            lit(False),
        )
        if not (
            rescan_keys := updated_totals.filter(needs_rescan).select("customer_key")
        ).isEmpty():
            updated_totals = updated_totals.filter(~needs_rescan).union(
                self.recounted(txn, rescan_keys)
            )
        self.totals.replace_keys(txn, affected_keys, updated_totals)
        return affected_keys

    def recounted(self, snapshot: Snapshot, customers: DataFrame) -> DataFrame:
        """Recompute the given customers' totals with a full scan of the orders table."""
        orders = skew_join(
            self.orders.read(snapshot),
            stage(customers),
            "customer_key",
            "semi",
            nulls_match=True,
        )
        return _aggregate_totals(stage(_compute_order_deltas(orders, 1)))

    def metrics(
        self, snapshot: Snapshot, customers: DataFrame | None = None
    ) -> DataFrame:
        """Return order counts and outreach metrics for customers with orders, optionally filtered to `customers`."""
        totals = (
            self.totals.read(snapshot)
            if customers is None
            else self._of(snapshot, customers)
        )
        extremes = {
            "min_order_value": _extreme_price_entry(_LOW)["value"],
            "max_order_value": -_extreme_price_entry(_HIGH)["value"],
        }
        return with_means(totals.withColumns(extremes))

    def _of(self, snapshot: Snapshot, customers: DataFrame) -> DataFrame:
        stored_totals = get_active_records(self.totals.read_around(snapshot, customers))
        return join_on_keys(
            stored_totals, customers, "customer_key", "semi", nulls_match=True
        )
