"""Resolve raw tables from a directory of files or a Spark catalog database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The table name for each input, unless overridden by a `Source`.
DEFAULT_TABLE_NAMES = {
    "customer": "src_customer",
    "nation": "src_nation",
    "region": "src_region",
    "orders": "src_orders",
    "lineitem": "src_lineitem",
    "part": "src_part",
    "supplier": "src_supplier",
    "partsupp": "src_partsupp",
    "order_feed": "order_feed",
    "customer_feed": "customer_feed",
    "line_export": "line_export",
    "run_metadata": "run_metadata",
}

CATALOG = "catalog"


@dataclass(frozen=True)
class Source:
    """The location, names and format of the raw tables.

    `location` is a directory containing `<table>.<format>` files or subdirectories, or a database name if the
    format is "catalog". `table_names` overrides `DEFAULT_TABLE_NAMES` for individual inputs.
    """

    location: str
    table_names: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"

    def __post_init__(self):
        if unknown := self.table_names.keys() - DEFAULT_TABLE_NAMES.keys():
            raise ValueError(
                f"unknown inputs {sorted(unknown)}; choose from {sorted(DEFAULT_TABLE_NAMES)}"
            )

    def table_name(self, role: str) -> str:
        return self.table_names.get(role, DEFAULT_TABLE_NAMES[role])

    def describe_key(self, role: str, columns: Sequence[str]) -> str:
        """Format an input's key columns for reports as `table(first,second)`."""
        return f"{self.table_name(role)}({','.join(columns)})"

    def read(self, spark: SparkSession, role: str) -> DataFrame:
        """Read an input with its stored schema."""
        return self.read_named(spark, self.table_name(role))

    def read_named(self, spark: SparkSession, table: str) -> DataFrame:
        """Read any table in this source by its table name."""
        if self.format == CATALOG:
            return spark.table(f"{self.location}.{table}")
        return spark.read.load(
            f"{self.location}/{table}.{self.format}", format=self.format
        )


SourceLike = Source | str


def as_source(source: SourceLike) -> Source:
    """Convert to a `Source`, treating a plain path as a directory of Parquet tables with the default names."""
    return source if isinstance(source, Source) else Source(str(source))


def narrow_source(source: SourceLike) -> Source:
    """Return the second order system at the same location: unprefixed tables, fewer columns, floating-point amounts."""
    source = as_source(source)
    roles = ("customer", "nation", "region", "orders", "lineitem", "part", "supplier")
    return Source(source.location, {role: role for role in roles}, source.format)
