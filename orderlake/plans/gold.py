"""Gold layer: wide tables that join each fact to its dimensions, preserving the grain of the fact."""

from pyspark.sql import DataFrame

from orderlake.operators.columns import rename_columns
from orderlake.operators.joins import lookup, star_lookup


def wide_orders(
    fct_orders: DataFrame, dim_customer: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Left join orders to customers. The customer comment becomes `comment_right`. For `probe`, see `skew_join`."""
    return lookup(fct_orders, dim_customer, "customer_key", probe=probe)


def wide_lineitem_enriched(
    fct_lineitem: DataFrame,
    part: DataFrame,
    supplier: DataFrame,
    partsupp: DataFrame | None = None,
) -> DataFrame:
    """Left join line items to `partsupp`, `part` and `supplier`. A miss in one lookup does not affect the others."""

    def prefix_columns(dimension: DataFrame, role: str) -> DataFrame:
        return rename_columns(
            dimension,
            {"name": f"{role}_name", "comment": f"{role}_comment"},
            missing_ok=True,
        )

    optional_dims = (
        []
        if partsupp is None
        else [(prefix_columns(partsupp, "partsupp"), ["partkey", "suppkey"])]
    )
    required_dims = [
        (prefix_columns(part, "part"), ["partkey"]),
        (prefix_columns(supplier, "supplier"), ["suppkey"]),
    ]
    return star_lookup(fct_lineitem, optional_dims + required_dims)
