"""The daily backlog of unshipped orders per region.

To avoid exploding each line item into one row per open day, it is encoded as a positive delta on its first day and a
negative delta after its last. Deltas are aggregated by order, then customer, then region, with at most one row per key
and day. A final running sum gives the backlog.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from orderlake.operators.joins import skew_join, join_on_keys
from orderlake.plans.bronze import CORE_ROLES
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike
from orderlake.sources.schemas import MONEY_TOTAL
from orderlake.sources.warehouse import Warehouse

BACKLOG_TABLE = "order_backlog_daily"
_METRICS = [
    "open_lines",
    "open_orders",
    "waiting_customers",
    "overdue_lines",
    "open_value",
]


def _line_deltas(
    orders: DataFrame, lines: DataFrame, first_day: date, end_day: date
) -> DataFrame:
    dated_orders = orders.dropna(subset="orderdate").select(
        "order_key", "customer_key", "orderdate"
    )
    line_items = lines.select(
        "order_key", "linenumber", "shipdate", "commitdate", "extendedprice"
    )
    joined = skew_join(
        line_items, dated_orders, "order_key", "inner", left_rows=lines.count()
    )
    start = greatest("orderdate", lit(first_day))
    end = least("shipdate", lit(end_day))
    overdue_start = when(
        col("commitdate") < end, greatest(start, date_add("commitdate", 1))
    ).otherwise(end)
    value = coalesce("extendedprice", lit(0))

    def build_delta(day: Column, opened: int, overdue: int) -> Column:
        changes = {
            "open_lines": lit(opened),
            "overdue_lines": lit(overdue),
            "open_value": opened * value,
        }
        return struct(
            day.alias("day"), *[change.alias(name) for name, change in changes.items()]
        )

    deltas = array(
        build_delta(start, 1, 0),
        build_delta(overdue_start, 0, 1),
        build_delta(end, -1, -1),
    )
    return joined.filter(start < end).select(
        "order_key", "customer_key", inline(deltas)
    )


def _sum_daily_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    return deltas.groupBy(*keys, "day").agg(
        *[F.sum(name).alias(name) for name in _METRICS if name in deltas.columns]
    )


def _open_status_delta(key: str) -> Column:
    """Return 1 on days when a key's open line count rises from zero, -1 when it drops to zero, and 0 otherwise."""
    total = F.sum("open_lines").over(Window.partitionBy(key).orderBy("day"))
    return when(col(key).isNull(), 0).otherwise(
        (total > 0).cast("int") - (total > col("open_lines")).cast("int")
    )


def daily_backlog(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return one row per day and region with open line items (ordered but not shipped as of that day)."""
    deltas = _line_deltas(orders, lines, first_day, last_day + timedelta(days=1))
    by_order = _sum_daily_deltas(deltas, "order_key", "customer_key")
    by_customer = _sum_daily_deltas(
        by_order.withColumn("open_orders", _open_status_delta("order_key")),
        "customer_key",
    )
    with_waiting = by_customer.withColumn(
        "waiting_customers", _open_status_delta("customer_key")
    )
    with_region = join_on_keys(
        with_waiting,
        customers.select("customer_key", "region_name"),
        "customer_key",
        "left",
    )
    window = Window.partitionBy("region_name").orderBy("day")
    window_cols = {
        **{name: F.sum(name).over(window) for name in _METRICS},
        "next_day": lead("day").over(window),
    }
    periods = (
        _sum_daily_deltas(with_region, "region_name")
        .withColumns(window_cols)
        .filter("open_lines > 0")
    )
    snapshot_date = explode(sequence("day", date_sub("next_day", 1))).alias(
        "snapshot_date"
    )
    daily = periods.select(snapshot_date, "region_name", *_METRICS)
    return daily.withColumn("open_value", col("open_value").cast(MONEY_TOTAL))


def order_backlog_daily(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    first_day: date = date(2018, 1, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Write the daily backlog per region: open and overdue lines, open orders, open value and waiting customers."""
    model = Model(spark, source, *CORE_ROLES)
    backlog = daily_backlog(
        model.fct_orders, model.fct_lineitem, model.dim_customer, first_day, last_day
    )
    return Warehouse(spark, warehouse_root).replace(BACKLOG_TABLE, backlog)
