"""Order and line item facts as catalog tables co-bucketed on `order_key`, and the jobs that read them.

Each fact table is shuffled once on write. After that, aggregating lines by order and joining them to orders
needs no shuffle.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, when

from orderlake.operators.joins import join_on_keys
from orderlake.plans.model import Model
from orderlake.plans.outreach import (
    build_mart_from_metrics,
    order_metrics,
    with_item_counts,
)
from orderlake.session import run_concurrently
from orderlake.sources import bucketed
from orderlake.sources.catalog import SourceLike, as_source
from orderlake.sources.warehouse import Warehouse

FULFILMENT_TABLE = "fct_order_fulfilment"


class Facts(NamedTuple):
    """The order and line item fact tables. Field names are also the catalog table names."""

    fct_orders: DataFrame
    fct_lineitem: DataFrame


def register_fact_tables(warehouse: Warehouse, database: str | None = None) -> Facts:
    """Register both fact tables from the same snapshot in the session catalog, without rewriting their data."""
    snapshot = warehouse.snapshot()
    database = bucketed.ensure_database(snapshot, database)
    return Facts(
        *(bucketed.register_table(snapshot, database, name) for name in Facts._fields)
    )


def store_facts(
    warehouse: Warehouse,
    facts: Facts,
    database: str | None = None,
    buckets: int | None = None,
) -> Facts:
    """Atomically overwrite both fact tables and return them as bucketed catalog tables."""
    buckets = buckets or bucketed.bucket_count(facts.fct_lineitem)
    with warehouse.change() as txn:
        database = bucketed.ensure_database(txn, database)
        write_table = partial(
            bucketed.write_bucketed, txn, database, key="order_key", buckets=buckets
        )
        run_concurrently(
            warehouse.spark,
            *(partial(write_table, name, df) for name, df in facts._asdict().items()),
        )
    return register_fact_tables(warehouse, database)


def build_order_fulfilment(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute shipped and received line counts, completion dates and lead times for each order.

    `shipped_date` and `received_date` are null unless the order has lines and all of them have that date.
    """

    def max_if_complete(col_name: str) -> Column:
        return when(count(col_name) == count("*"), F.max(col_name))

    count_cols = {
        "line_count": "*",
        "shipped_lines": "shipdate",
        "received_lines": "receiptdate",
    }
    line_stats = lines.groupBy("order_key").agg(
        *[count(col_name).alias(alias) for alias, col_name in count_cols.items()],
        F.min("shipdate").alias("first_shipdate"),
        max_if_complete("shipdate").alias("shipped_date"),
        max_if_complete("receiptdate").alias("received_date"),
    )
    joined_df = join_on_keys(
        orders.select("order_key", "customer_key", "orderdate"),
        line_stats,
        "order_key",
        "left",
    )
    return joined_df.fillna(0, list(count_cols)).select(
        "*",
        datediff("shipped_date", "orderdate").alias("days_to_ship"),
        datediff("received_date", "orderdate").alias("days_to_receive"),
    )


def fct_order_fulfilment(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write both facts as bucketed catalog tables, then materialize the order fulfilment table from them."""
    model = Model(spark, source, "orders", "lineitem")
    warehouse = Warehouse(spark, warehouse_root)
    facts = store_facts(
        warehouse, Facts(model.fct_orders, model.fct_lineitem), database, buckets
    )
    return warehouse.replace(FULFILMENT_TABLE, build_order_fulfilment(*facts))


def fulfilment_from_stored_facts(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Rebuild the fulfilment table of the warehouse at `source` from its bucketed fact tables."""
    warehouse = Warehouse(spark, as_source(source).location)
    return warehouse.replace(
        FULFILMENT_TABLE,
        build_order_fulfilment(*register_fact_tables(warehouse, database)),
    )


def outreach_from_stored_facts(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str,
    database: str | None = None,
) -> DataFrame:
    """Build the outreach mart from bucketed fact tables and the source's customers, shuffling only by customer."""
    orders_df = with_item_counts(
        *register_fact_tables(Warehouse(spark, warehouse_root), database)
    )
    return build_mart_from_metrics(
        order_metrics(orders_df, "customer_key"),
        Model(spark, source).bronze("customer"),
    )
