"""Incremental upserts for the order fact table, the customer dimension and the wide order table."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.changes.feeds import (
    DEFAULT_BATCHES,
    apply_in_batches,
    get_latest_changes,
)
from orderlake.changes.references import ReferenceIndex
from orderlake.changes.tables import KeyedTable
from orderlake.operators.incremental import prune_to_batch_keys
from orderlake.operators.joins import skew_join
from orderlake.plans import gold, silver
from orderlake.plans.model import Model
from orderlake.session import run_concurrently
from orderlake.sources.catalog import SourceLike
from orderlake.sources.warehouse import Transaction, Warehouse

FCT_ORDERS = KeyedTable("current_fct_orders", "order_key")
DIM_CUSTOMER = KeyedTable("current_dim_customer", "customer_key")
WIDE_ORDERS = KeyedTable("current_wide_orders", "order_key")
# The wide table has its own copy of the dimension so that both always reflect the same batch.
WIDE_CUSTOMERS = KeyedTable("current_wide_orders_customers", "customer_key")
ORDERS_BY_CUSTOMER = ReferenceIndex(
    WIDE_ORDERS, KeyedTable("current_wide_orders_by_customer", "customer_key")
)


def fct_orders_upsert(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the order feed into the order fact table. The first run initializes the table from the extract."""
    model = Model(spark, source, "orders", "order_feed")
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.change() as txn:
        FCT_ORDERS.load(txn, model.fct_orders)
    apply_in_batches(
        warehouse,
        FCT_ORDERS.name,
        [model.bronze("order_feed")],
        FCT_ORDERS.merge,
        batches,
    )
    return FCT_ORDERS.read(warehouse.snapshot())


def _merge_customers(
    txn: Transaction, dimension: KeyedTable, changes: DataFrame, model: Model
) -> DataFrame:
    """Merge customer changes with refreshed nation and region lookups, and return the applied changes."""
    effective_changes = dimension.effective_changes(txn, changes)
    return dimension.put(
        txn,
        silver.dim_customer(
            effective_changes, model.bronze("nation"), model.bronze("region")
        ),
    )


def dim_customer_upsert(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the customer feed into the customer dimension. The first run initializes the table from the extract."""
    model = Model(spark, source, "customer", "nation", "region", "customer_feed")
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.change() as init_txn:
        DIM_CUSTOMER.load(init_txn, model.dim_customer, keys=model.bronze("customer"))

    def merge_batch(txn: Transaction, changes: DataFrame) -> None:
        _merge_customers(txn, DIM_CUSTOMER, changes, model)

    apply_in_batches(
        warehouse,
        DIM_CUSTOMER.name,
        [model.bronze("customer_feed")],
        merge_batch,
        batches,
    )
    return DIM_CUSTOMER.read(warehouse.snapshot())


def _refresh_wide_orders(
    txn: Transaction, order_changes: DataFrame, changed_customers: DataFrame
) -> None:
    """Refresh the customer attributes on changed orders and on all orders of changed customers.

    The lookup of those customers' orders scans only the ranges listed in the index. Only order columns are read and
    shuffled; the many customer columns are joined last.
    """
    changed_orders = WIDE_ORDERS.effective_changes(txn, order_changes).drop("landed_at")
    customer_keys = changed_customers.select("customer_key")
    candidate_orders = ORDERS_BY_CUSTOMER.read_around(txn, customer_keys)
    matched_orders = skew_join(candidate_orders, customer_keys, "customer_key", "semi")
    orders = get_latest_changes(
        matched_orders.select(*changed_orders.columns).unionByName(changed_orders),
        "order_key",
    )
    probe_keys = candidate_orders.select("customer_key").union(
        order_changes.select("customer_key")
    )
    lookup_keys = customer_keys.union(order_changes.select("customer_key"))
    customers = prune_to_batch_keys(
        WIDE_CUSTOMERS.read(txn), lookup_keys, "customer_key"
    )
    WIDE_ORDERS.put(txn, gold.wide_orders(orders, customers, probe_keys))
    ORDERS_BY_CUSTOMER.add(txn, order_changes)


def wide_orders_upsert(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the order and customer feeds into the wide order table, and return its main columns.

    A customer change propagates to all of that customer's orders, including those that arrived before the customer.
    """
    model = Model(
        spark,
        source,
        "customer",
        "nation",
        "region",
        "orders",
        "order_feed",
        "customer_feed",
    )
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.change() as init_txn:
        run_concurrently(
            spark,
            lambda: WIDE_CUSTOMERS.load(
                init_txn, model.dim_customer, keys=model.bronze("customer")
            ),
            lambda: WIDE_ORDERS.load(
                init_txn, model.wide_orders, keys=model.fct_orders
            ),
        )
        ORDERS_BY_CUSTOMER.load(init_txn)

    def merge_batch(
        txn: Transaction, order_changes: DataFrame, customer_changes: DataFrame
    ) -> None:
        _refresh_wide_orders(
            txn,
            order_changes,
            _merge_customers(txn, WIDE_CUSTOMERS, customer_changes, model),
        )

    feeds = [model.bronze("order_feed"), model.bronze("customer_feed")]
    apply_in_batches(warehouse, WIDE_ORDERS.name, feeds, merge_batch, batches)
    return WIDE_ORDERS.read(warehouse.snapshot()).select(
        "order_key",
        "customer_key",
        "totalprice",
        "orderdate",
        "name",
        "mktsegment",
        "nation_name",
        "region_name",
    )
