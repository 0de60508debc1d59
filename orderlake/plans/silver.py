"""Silver layer: a customer dimension and two fact tables. The facts pass through from bronze unchanged."""

from pyspark.sql import DataFrame

from orderlake.operators.columns import rename_columns, require_columns
from orderlake.operators.joins import lookup

# Output names for the name and comment columns added by the nation and region lookups.
_GEOGRAPHY_NAMES = {
    "name_nation": "nation_name",
    "name_region": "region_name",
    "comment_nation": "nation_comment",
    "comment_region": "region_comment",
}


def dim_customer(
    customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Left join customers to nation, then region. A null or unmatched key yields nulls from that lookup onward.

    Comment columns are optional in the source tables.
    """
    joined = lookup(
        lookup(customer, nation, "nationkey", "_nation"), region, "regionkey", "_region"
    )
    require_columns(joined, ["name_nation", "name_region"])
    return rename_columns(joined, _GEOGRAPHY_NAMES, missing_ok=True)
