"""Customer history as a slowly changing dimension (SCD Type 2), and point-in-time customer lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orderlake.changes.feeds import is_delete, get_latest_changes
from orderlake.operators.joins import skew_join
from orderlake.operators.ordered import (
    Next,
    Previous,
    SumBefore,
    as_of_join,
    scan_in_order,
    time_slice,
)
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Warehouse

HISTORY_TABLE = "dim_customer_history"

# Only changes to these columns create a new customer version.
TRACKED_COLUMNS = ["name", "nationkey", "mktsegment"]


def _state(exists: Column) -> Column:
    return struct(
        exists.alias("exists"),
        *[when(exists, col(name)).alias(name) for name in TRACKED_COLUMNS],
    )


def _get_states_per_change_time(changes: DataFrame) -> DataFrame:
    """Return each customer's final state at each change timestamp."""
    latest_changes = get_latest_changes(changes, ["customer_key", "changed_at"])
    return latest_changes.select(
        "customer_key", "changed_at", _state(~is_delete()).alias("state")
    )


def _number_versions(states: DataFrame) -> DataFrame:
    """Drop consecutive duplicate states, add the `earlier_versions` count and `valid_to`, then filter out deletes."""
    window_args = ("customer_key", ["changed_at"], time_slice(col("changed_at")))
    with_previous = scan_in_order(states, *window_args, previous=Previous(col("state")))
    transitions = stage(
        with_previous.filter(~col("state").eqNullSafe(col("previous"))).drop("previous")
    )
    versions = scan_in_order(
        transitions,
        *window_args,
        earlier_versions=SumBefore(col("state.exists").cast("int")),
        valid_to=Next(col("changed_at")),
    )
    return versions.filter("state.exists")


def build_customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per customer and validity period of the tracked attributes.

    The version from the extract has a null `valid_from`. A delete closes a version without opening a new one.
    Customers with no changes need no sorting and skip the ordered scans.
    """
    extract_states = customers.select("customer_key", _state(lit(True)).alias("state"))
    changed_keys = changes.select("customer_key").distinct()
    initial_states = extract_states.join(changed_keys, "customer_key", "semi")
    unchanged = extract_states.join(changed_keys, "customer_key", "anti").withColumn(
        "earlier_versions", lit(0)
    )
    versions = _number_versions(
        _get_states_per_change_time(changes).unionByName(
            initial_states, allowMissingColumns=True
        )
    )
    return versions.unionByName(unchanged, allowMissingColumns=True).select(
        "customer_key",
        (col("earlier_versions") + 1).cast("int").alias("version_number"),
        *[f"state.{name}" for name in TRACKED_COLUMNS],
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def dim_customer_history(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, which tracks validity periods for name, nation and segment."""
    model = Model(spark, source, "customer", "customer_feed")
    versions = build_customer_history(
        model.bronze("customer"), model.bronze("customer_feed")
    )
    return Warehouse(spark, warehouse_root).replace(HISTORY_TABLE, versions)


def with_customer_as_of(
    order_changes: DataFrame, customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Return deduplicated order inserts and updates, enriched with customer attributes as of `changed_at`."""
    columns = ["feed_id", "order_key", "customer_key", "changed_at"]
    events = order_changes.filter(~is_delete()).select(*columns).distinct()
    skew_probe = order_changes.select("customer_key").union(
        customer_changes.select("customer_key")
    )
    with_state = as_of_join(
        events,
        _get_states_per_change_time(customer_changes),
        "customer_key",
        "changed_at",
        "state",
        skew_probe,
    )
    extract_states = customers.select(
        "customer_key", _state(lit(True)).alias("extracted")
    )
    state = coalesce("state", "extracted")
    return skew_join(
        with_state, extract_states, "customer_key", probe=order_changes
    ).select(
        *columns,
        *[state[name].alias(name) for name in TRACKED_COLUMNS],
        coalesce(state["exists"], lit(False)).alias("customer_found"),
    )


def orders_customer_as_of(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Enrich each order change with the customer's name, nation and segment as of the time of the change."""
    model = Model(spark, source, "order_feed", "customer", "customer_feed")
    return with_customer_as_of(
        model.bronze("order_feed"),
        model.bronze("customer"),
        model.bronze("customer_feed"),
    )
