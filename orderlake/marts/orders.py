"""Order-level tables that all basket metrics are built on."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.columns import select_as
from orderlake.operators.joins import skew_join
from orderlake.plans.model import Model
from orderlake.plans.outreach import item_counts
from orderlake.sources.catalog import SourceLike


def order_item_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count numbered and total line items per order key in the line item fact table, including orphaned keys."""
    return item_counts(Model(spark, source).wide_lineitem)


def orders_with_item_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return every order with its numbered and total line item counts, which are null (not 0) if it has no lines."""
    orders = Model(spark, source, "orders", "lineitem").counted_orders
    return orders.select(
        "order_key", "customer_key", "totalprice", "num_lineitems", "item_count"
    )


def customer_orders_inner(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return orders with line items and a matching customer, for drilling down into the analyst's metrics."""
    model = Model(spark, source, "customer", "orders", "lineitem")
    customer_names = select_as(
        model.bronze("customer"), "customer_key", customer_name="name"
    )
    customer_orders = skew_join(
        model.fct_orders, customer_names, "customer_key", "inner"
    )
    return customer_orders.join(item_counts(model.fct_lineitem), "order_key").select(
        "customer_key", "customer_name", "order_key", "totalprice", "item_count"
    )
