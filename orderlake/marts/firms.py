"""Entity resolution for firms that registered more than one account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from orderlake.functions.text import normalize_phone, normalize_text
from orderlake.operators.components import connected_components
from orderlake.operators.joins import skew_join, join_on_keys
from orderlake.plans.model import Model
from orderlake.plans.outreach import METRICS, combined_totals, order_totals, with_means
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import materialize_for_size_estimate


def account_links(customers: DataFrame) -> DataFrame:
    """Return edges from each account to the minimum customer key with the same phone or address.

    For n accounts that share a value, this takes n - 1 edges (plus a self-loop) instead of all pairs.
    """
    normalized = customers.select(
        "customer_key",
        normalize_phone(col("phone")).alias("phone"),
        normalize_text(col("address")).alias("address"),
    )
    contacts = normalized.unpivot(
        "customer_key", ["phone", "address"], "kind", "contact"
    ).dropna()
    stats = contacts.groupBy("kind", "contact").agg(
        F.min("customer_key").alias("first"), count("*").alias("uses")
    )
    edges = skew_join(
        contacts,
        materialize_for_size_estimate(stats.filter("uses > 1")),
        ["kind", "contact"],
        "inner",
    )
    return edges.select("customer_key", "first")


def account_groups(customers: DataFrame) -> DataFrame:
    """Cluster accounts by shared contact details and return each account with its group's minimum key and size."""
    members = connected_components(account_links(customers)).toDF(
        "customer_key", "group_key"
    )
    sizes = members.groupBy("group_key").agg((count("*") + 1).alias("group_size"))
    roots = sizes.withColumn("customer_key", col("group_key"))
    grouped = skew_join(members, sizes, "group_key").unionByName(roots)
    return join_on_keys(
        customers.select("customer_key"), grouped, "customer_key", "left"
    ).select(
        "customer_key",
        coalesce("group_key", "customer_key").alias("group_key"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def duplicate_customer_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group accounts transitively by shared phone or address, so that outreach contacts each firm once."""
    return account_groups(Model(spark, source).bronze("customer"))


def outreach_by_firm(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate outreach metrics per firm, using the key and name of the account with the minimum customer key."""
    model = Model(spark, source, "customer", "orders", "lineitem")
    customers = model.bronze("customer")
    per_account = order_totals(model.counted_orders, "customer_key")
    accounts = join_on_keys(
        account_groups(customers),
        customers.select("customer_key", "name"),
        "customer_key",
        "left",
    )
    firms = join_on_keys(accounts, per_account, "customer_key", "left").groupBy(
        "group_key"
    )
    totals = firms.agg(
        min_by("name", "customer_key").alias("firm_name"),
        count("*").alias("account_count"),
        *combined_totals(per_account),
    )
    columns = ["group_key", "firm_name", "account_count", "order_count", *METRICS]
    return with_means(totals).fillna({"order_count": 0}).select(*columns)
