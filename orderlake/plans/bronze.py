"""Bronze layer: raw tables with standardized column names. Rows and values are unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from orderlake.operators.columns import rename_columns, strip_prefix
from orderlake.sources.schemas import CHANGE_HEADER, LINEITEM, ORDERS

# Input tables of the outreach mart.
CORE_ROLES = ("customer", "nation", "region", "orders", "lineitem")

# Standard names of the join keys between customers, orders and line items.
KEY_NAMES = {"custkey": "customer_key", "orderkey": "order_key"}

# Join keys required in each input table.
_REQUIRED_KEYS = {
    "customer": ["custkey"],
    "orders": ["orderkey", "custkey"],
    "lineitem": ["orderkey"],
    "customer_feed": ["custkey"],
    "order_feed": ["orderkey", "custkey"],
}


def standardize_names(
    raw_df: DataFrame, role: str, missing_ok: bool = False
) -> DataFrame:
    """Strip the table prefix from column names and rename the join keys, which are required unless `missing_ok`."""
    prefix_length = len("ps_") if role == "partsupp" else len("o_")
    stripped = strip_prefix(
        raw_df,
        prefix_length,
        keep=CHANGE_HEADER.names if role.endswith("_feed") else (),
    )
    return rename_columns(
        stripped,
        {key: KEY_NAMES[key] for key in _REQUIRED_KEYS.get(role, [])},
        missing_ok,
    )


def _standard_schema(raw_schema: StructType) -> StructType:
    stripped = {field.name[len("o_") :]: field.dataType for field in raw_schema}
    return StructType(
        [
            StructField(KEY_NAMES.get(name, name), data_type)
            for name, data_type in stripped.items()
        ]
    )


ORDER_SCHEMA = _standard_schema(ORDERS)
LINE_SCHEMA = _standard_schema(LINEITEM)
