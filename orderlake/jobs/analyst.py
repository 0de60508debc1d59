"""Ad-hoc SQL on the raw tables, including the analyst's customer outreach query."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.bronze import CORE_ROLES
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike

_ANALYST_ROLES = ("customer", "orders", "lineitem")

# Pre-aggregate line items and orders to avoid join skew from hot keys.
_OUTREACH_QUERY = """
SELECT c_custkey AS customer_key, c_name AS customer_name,
       min_order_value, max_order_value, avg_order_value, avg_num_items_per_order
FROM (
    SELECT o_custkey,
           min(o_totalprice) AS min_order_value,
           max(o_totalprice) AS max_order_value,
           try_divide(double(sum(o_totalprice) * 100), count(o_totalprice) * 100) AS avg_order_value,
           avg(line_count) AS avg_num_items_per_order
    FROM `{orders}`
    JOIN (SELECT l_orderkey, count(*) AS line_count FROM `{lineitem}` GROUP BY ALL) ON l_orderkey = o_orderkey
    GROUP BY ALL
)
JOIN `{customer}` ON c_custkey = o_custkey
"""


def register_views(
    spark: SparkSession, source: SourceLike, *roles: str
) -> dict[str, str]:
    """Register raw inputs as temporary views under their table names and return the view name for each role."""
    model = Model(spark, source, *roles)
    view_names = {role: model.source.table_name(role) for role in roles}
    for role, view_name in view_names.items():
        model.raw(role).createOrReplaceTempView(f"`{view_name}`")
    return view_names


def customer_outreach_sql(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the outreach metrics in a single SQL statement.

    Includes only known customers and orders with line items. Every line counts as an item.
    """
    return spark.sql(
        _OUTREACH_QUERY.format(**register_views(spark, source, *_ANALYST_ROLES))
    )


def ad_hoc_sql(
    spark: SparkSession,
    source: SourceLike,
    query: str,
    inputs: str = ",".join(CORE_ROLES),
) -> DataFrame:
    """Run any Spark SQL statement on the raw tables of the comma-separated `inputs`."""
    register_views(spark, source, *inputs.split(","))
    return spark.sql(query)
