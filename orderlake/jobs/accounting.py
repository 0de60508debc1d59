"""Statistics for a publishing run: input, output and incomplete row counts for each step.

The counts are observed while the mart is written, so they need no extra scan. An observation before a shuffle would
double-count rows whenever a lost executor's tasks are recomputed. The counts are therefore carried through the plan as
columns, outer joins retain the rows that the mart excludes, and everything is observed once, in the write stage.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from orderlake.operators.frames import small_frame
from orderlake.operators.joins import join_on_keys
from orderlake.plans.outreach import MART_COLUMNS, item_counts, order_totals, with_means
from orderlake.sources.catalog import SourceLike, as_source
from orderlake.sources.warehouse import Warehouse

RUN_STATS_TABLE = "run_accounts"
_RUN_STATS_SCHEMA = (
    "run_id string, step string, rows_in long, rows_out long, flagged_rows long"
)

_IN_MART_PREDICATE = "customer_key IS NOT NULL AND orders > 0"
# Observed over one row per customer, plus one row covering orders without a customer and lines without an order.
_COUNT_EXPRESSIONS = {
    "customers": "count(is_located)",
    "unlocated_customers": "count_if(NOT is_located)",
    "all_orders": "sum(orders)",
    "unassigned_orders": "sum(IF(customer_key IS NULL, orders, 0))",
    "clean_orders": f"sum(IF({_IN_MART_PREDICATE}, orders, 0))",
    "orphan_orders": f"sum(IF({_IN_MART_PREDICATE} AND is_located IS NULL, orders, 0))",
    "orders_without_lines": f"sum(IF({_IN_MART_PREDICATE}, orders - orders_with_lines, 0))",
    "unpriced_orders": f"sum(IF({_IN_MART_PREDICATE}, orders - priced_orders, 0))",
    "all_lines": "sum(lines)",
    "unnumbered_lines": "sum(lines - item_sum)",
    "keys_with_lines": "sum(orders_with_lines)",
    "mart_rows": f"count_if({_IN_MART_PREDICATE})",
}
# Maps each step to its (input, output, flagged) row count metrics.
_STEP_COUNTS = {
    "dim_customer": ("customers", "customers", "unlocated_customers"),
    "clean_orders": ("all_orders", "clean_orders", "unassigned_orders"),
    "wide_orders": ("clean_orders", "clean_orders", "orphan_orders"),
    "order_lineitem_metrics": ("all_lines", "keys_with_lines", "unnumbered_lines"),
    "orders_with_item_counts": ("clean_orders", "clean_orders", "orders_without_lines"),
    "customer_outreach_metrics": ("clean_orders", "mart_rows", "unpriced_orders"),
}


class InstrumentedMart:
    """Builds `mart` from orders that have a customer key and collects row counts during its first write."""

    def __init__(self, orders: DataFrame, lines: DataFrame, dim_customer: DataFrame):
        counted_orders_df = join_on_keys(
            orders.withColumn("is_order", lit(True)),
            item_counts(lines),
            "order_key",
            "full",
        )
        count_exprs = [
            count("is_order").alias("orders"),
            F.sum("item_count").alias("lines"),
        ]
        metrics_df = with_means(
            order_totals(counted_orders_df, "customer_key", also=count_exprs)
        )
        customers_df = dim_customer.selectExpr(
            "customer_key",
            "name AS customer_name",
            "isnotnull(region_name) AS is_located",
        )
        joined_df = join_on_keys(metrics_df, customers_df, "customer_key", "full")
        self._observation = Observation()
        observed_df = joined_df.observe(
            self._observation,
            *[expr(sql).alias(name) for name, sql in _COUNT_EXPRESSIONS.items()],
        )
        self.mart = observed_df.filter(_IN_MART_PREDICATE).select(*MART_COLUMNS)

    def account(self, run_id: str) -> DataFrame:
        """Return one row of statistics per step. Blocks until the mart has been written."""
        counts = self._observation.get
        step_rows = [
            (run_id, step, *(counts[name] or 0 for name in metric_names))
            for step, metric_names in _STEP_COUNTS.items()
        ]
        return small_frame(self.mart.sparkSession, _RUN_STATS_SCHEMA, step_rows)


def run_account(spark: SparkSession, source: SourceLike, run_id: str) -> DataFrame:
    """Return a run's statistics from the `source` warehouse, or no rows if the run was not published there."""
    stats_df = (
        Warehouse(spark, as_source(source).location)
        .snapshot()
        .read_or_empty(RUN_STATS_TABLE, _RUN_STATS_SCHEMA)
    )
    return stats_df.filter(col("run_id") == run_id)
