"""The two run-level metrics: each of the mart's average columns, summed over all customers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderlake.functions.numbers import truncate_to_long
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike

ITEMS_METRIC = "sum_avg_num_items_per_order"
VALUE_METRIC = "sum_avg_order_value"
RUN_METRICS = [ITEMS_METRIC, VALUE_METRIC]

# A difference of at least this percentage from the previous run's metrics counts as drift.
DRIFT_THRESHOLD = 5.0

# Averages are summed as decimals because a sum of doubles would depend on row order.
_DECIMAL_TYPE = "decimal(28,15)"


def metric_contributions(
    truncated: bool = True,
    value: str = "avg_order_value",
    items: str = "avg_num_items_per_order",
) -> dict[str, Column]:
    """Return a customer's contribution to each run metric, from the average columns `value` and `items`.

    The average order value is first truncated to an integer, unless `truncated` is false.
    """
    truncated_value = truncate_to_long(col(value)).cast("decimal(20,0)")
    contributions = {
        ITEMS_METRIC: col(items).cast(_DECIMAL_TYPE),
        VALUE_METRIC: truncated_value if truncated else col(value).cast(_DECIMAL_TYPE),
    }
    return {
        metric: coalesce(contribution, lit(0))
        for metric, contribution in contributions.items()
    }


def sum_contributions() -> list[Column]:
    """Return expressions that sum the `metric_contributions` columns, yielding 0 for empty input."""
    return [coalesce(F.sum(metric), lit(0)).alias(metric) for metric in RUN_METRICS]


def cast_to_recorded_types(totals: DataFrame, truncated: bool = True) -> DataFrame:
    """Cast summed contributions to the types recorded in the run history."""
    return totals.withColumns(
        {
            ITEMS_METRIC: col(ITEMS_METRIC).cast("double"),
            VALUE_METRIC: col(VALUE_METRIC).cast("long" if truncated else "double"),
        }
    )


def compute_run_metrics(mart: DataFrame, truncated: bool = True) -> DataFrame:
    """Aggregate a mart into a single row of run metrics."""
    return cast_to_recorded_types(
        mart.withColumns(metric_contributions(truncated)).agg(*sum_contributions()),
        truncated,
    )


def run_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the metrics used by the drift check from the current source data."""
    return compute_run_metrics(
        Model(spark, source, "orders", "lineitem").customer_metrics
    )


def run_metrics_raw(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the run metrics without truncating average order values, as recorded for an initial baseline."""
    return compute_run_metrics(
        Model(spark, source, "orders", "lineitem").customer_metrics, truncated=False
    )
