"""The data model that connects the bronze, silver and gold datasets of a source."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import bronze, gold, outreach, silver
from orderlake.session import map_concurrently
from orderlake.sources.catalog import SourceLike, as_source


class Model:
    """The lazy bronze, silver and gold datasets of a source.

    Nothing is materialized: each dataset extends the plan of its upstream layer, and Spark reads only the columns
    that the final result needs. The inputs in `roles` are opened eagerly and all others on first use.
    """

    def __init__(self, spark: SparkSession, source: SourceLike, *roles: str):
        self.spark = spark
        self.source = as_source(source)
        self._raw: dict[str, DataFrame] = {}
        map_concurrently(spark, self.raw, roles)

    def raw(self, role: str) -> DataFrame:
        if role not in self._raw:
            self._raw[role] = self.source.read(self.spark, role)
        return self._raw[role]

    def bronze(self, role: str) -> DataFrame:
        return bronze.standardize_names(self.raw(role), role)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return silver.dim_customer(
            self.bronze("customer"), self.bronze("nation"), self.bronze("region")
        )

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self.bronze("orders")

    @cached_property
    def fct_lineitem(self) -> DataFrame:
        return self.bronze("lineitem")

    @cached_property
    def wide_orders(self) -> DataFrame:
        return gold.wide_orders(self.fct_orders, self.dim_customer)

    @cached_property
    def wide_lineitem(self) -> DataFrame:
        return self.fct_lineitem

    @cached_property
    def outreach_mart(self) -> DataFrame:
        """Wide orders with their line item counts, aggregated per customer.

        The customer join commutes with the aggregation. Running it last joins one row per customer, so there are
        no hot keys and no salting is needed.
        """
        orders = outreach.with_item_counts(self.fct_orders, self.wide_lineitem)
        return outreach.build_mart_from_metrics(
            outreach.order_metrics(orders, "customer_key"), self.dim_customer
        )

    @cached_property
    def counted_orders(self) -> DataFrame:
        """The orders fact table with line item counts per order."""
        return outreach.with_item_counts(self.fct_orders, self.fct_lineitem)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        """The mart's metrics without customer names, computed directly from the two fact tables."""
        return outreach.order_metrics(self.counted_orders, "customer_key")
