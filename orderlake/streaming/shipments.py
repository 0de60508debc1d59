"""Incremental join of orders and line items, which may arrive in either order and with any delay.

The join state holds three columns for each order and for each line item that arrived before its order. An order
arrives only once, so it is joined to its buffered line items only once, and all tables are append-only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, when
from pyspark.sql.types import StructType

from orderlake.operators.incremental import prune_to_batch_keys
from orderlake.operators.joins import skew_join
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike
from orderlake.sources.warehouse import Transaction, Snapshot, Warehouse
from orderlake.streaming.intake import backfill, take_in

SHIPMENTS_TABLE = "prompt_shipments"
EARLY_LINES_TABLE = "prompt_shipments_waiting_lines"
_ORDERS_TABLE = "prompt_shipments_orders"

_ORDER_SCHEMA = "order_key long, customer_key long, orderdate date"
_LINE_SCHEMA = "order_key long, linenumber int, shipdate date"
_MATCH_SCHEMA = "order_key long, linenumber int, customer_key long, orderdate date, shipdate date, days_to_ship int"

MAX_DAYS_TO_SHIP = 30


def _join_orders(lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Return line items shipped within `MAX_DAYS_TO_SHIP`. A left join also keeps unmatched ones (null `has_order`)."""
    joined = skew_join(
        lines, orders.withColumn("has_order", lit(True)), "order_key", how
    )
    with_days_to_ship = joined.withColumn(
        "days_to_ship", datediff("shipdate", "orderdate")
    )
    return with_days_to_ship.filter(
        col("has_order").isNull() | col("days_to_ship").between(0, MAX_DAYS_TO_SHIP)
    )


def _add_orders(draft: Transaction, batch: DataFrame) -> None:
    orders = draft.append(_ORDERS_TABLE, batch)
    if draft.partitions(EARLY_LINES_TABLE):
        early_lines = prune_to_batch_keys(
            draft.read(EARLY_LINES_TABLE), orders, "order_key"
        )
        draft.append(
            SHIPMENTS_TABLE,
            _join_orders(early_lines, orders, "inner").select(
                *draft.schema(SHIPMENTS_TABLE).names
            ),
        )


def _add_lines(draft: Transaction, batch: DataFrame) -> None:
    lines = batch.filter(col("shipdate").isNotNull())
    joined = _join_orders(
        lines,
        prune_to_batch_keys(draft.read(_ORDERS_TABLE), lines, "order_key"),
        "left",
    )
    draft.append_routed(
        joined, when(col("has_order"), SHIPMENTS_TABLE).otherwise(EARLY_LINES_TABLE)
    )


def read_pending_lines(snapshot: Snapshot) -> DataFrame:
    """Return the shipped line items whose order has not arrived yet."""
    return skew_join(
        snapshot.read(EARLY_LINES_TABLE),
        snapshot.read(_ORDERS_TABLE),
        "order_key",
        "anti",
    )


def update_shipments(warehouse: Warehouse, landing: str) -> None:
    """Ingest new files from `<landing>/orders` and `<landing>/lineitem`, and append the new matches."""
    with warehouse.change() as draft:
        if SHIPMENTS_TABLE not in draft:
            draft.create(_ORDERS_TABLE, StructType.fromDDL(_ORDER_SCHEMA))
            draft.create(EARLY_LINES_TABLE, StructType.fromDDL(_LINE_SCHEMA))
            draft.create(SHIPMENTS_TABLE, StructType.fromDDL(_MATCH_SCHEMA))
    take_in(
        warehouse,
        SHIPMENTS_TABLE,
        "orders",
        landing,
        _add_orders,
        draft.schema(_ORDERS_TABLE).names,
    )
    take_in(
        warehouse,
        SHIPMENTS_TABLE,
        "lineitem",
        landing,
        _add_lines,
        draft.schema(EARLY_LINES_TABLE).names,
    )


def stream_order_line_match(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Backfill from the archived tables and return the line items shipped within 30 days of their order date."""
    warehouse = Warehouse(spark, warehouse_root)
    model = Model(spark, source, "orders", "lineitem")
    archived_tables = {
        "orders": model.raw("orders").select("o_orderkey", "o_custkey", "o_orderdate"),
        "lineitem": model.raw("lineitem").select(
            "l_orderkey", "l_linenumber", "l_shipdate"
        ),
    }
    for landing, _ in backfill(warehouse, SHIPMENTS_TABLE, archived_tables, deliveries):
        update_shipments(warehouse, landing)
    return warehouse.read(SHIPMENTS_TABLE)
