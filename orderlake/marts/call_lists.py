"""Call lists for each nation's outreach team, exported as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from orderlake.functions.text import is_dialable
from orderlake.operators.ordered import top_per_group
from orderlake.plans.model import Model
from orderlake.plans.outreach import order_metrics
from orderlake.sources.catalog import SourceLike
from orderlake.sources.csv_files import read_csv, write_csv
from orderlake.sources.warehouse import Warehouse

CALL_LISTS = "call_lists"


def best_reachable_customers(
    customers: DataFrame, orders: DataFrame, per_nation: int
) -> DataFrame:
    """Return the top customers per nation key by average order value, among those with a dialable phone number."""
    metrics = order_metrics(orders, "customer_key").filter("priced_orders > 0")
    candidates = customers.filter(is_dialable(col("phone"))).join(
        metrics, "customer_key"
    )
    # Sort by whole cents, then fractional cents, to distinguish averages that round to the same double.
    whole_cents = expr("cast(price_sum * 100 AS decimal(30,0)) div priced_orders")
    fractional_cents = (col("price_sum") * 100 % col("priced_orders")).cast(
        "double"
    ) / col("priced_orders")
    sort_order = [whole_cents.desc(), fractional_cents.desc(), "customer_key"]
    top_customers = top_per_group(
        candidates, "nationkey", sort_order, per_nation, "call_rank"
    )
    contact_cols = [col("name").alias("customer_name"), "phone", "address"]
    return top_customers.select(
        "nationkey", "call_rank", "customer_key", *contact_cols, "avg_order_value"
    )


def outreach_call_lists(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    per_nation: int = 25,
) -> DataFrame:
    """Overwrite the call list CSV files, partitioned by nation key, and return the data read back from them."""
    model = Model(spark, source, "customer", "orders")
    call_lists = best_reachable_customers(
        model.bronze("customer"), model.fct_orders, per_nation
    )
    with Warehouse(spark, warehouse_root).change() as txn:
        write_csv(
            call_lists.sortWithinPartitions("nationkey", "call_rank"),
            txn.new_folder(CALL_LISTS),
            "nationkey",
        )
    return read_csv(spark, txn.folder(CALL_LISTS), call_lists.schema)
