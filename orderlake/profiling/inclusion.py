"""Discover foreign keys from data values alone.

Each table is scanned once to build a shared inverted index that maps each value to the columns containing it. Values
that occur in the same columns are then aggregated, and those few totals give the overlap of every column pair. The cost
therefore does not grow with the number of pairs, and a hot key takes one entry per column like any other value. See
Kruse, Papenbrock and Naumann, "Scaling Out the Discovery of Inclusion Dependencies" (2015).
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import IntegralType, StructField

from orderlake.functions.values import to_binary_key, combine_binary_keys
from orderlake.operators.columns import column
from orderlake.operators.frames import union_all
from orderlake.session import map_concurrently
from orderlake.sources.catalog import SourceLike, as_source
from orderlake.sources.scratch import stage

MIN_PERCENT = 90.0
METRIC_COLUMNS = ["filled_rows", "matched_rows", "matched_keys", "parent_keys"]
_EXTRACT_ROLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "partsupp",
    "orders",
    "lineitem",
)

Tables = Mapping[str, DataFrame]


class ColumnGroup(NamedTuple):
    """An ordered group of one or more columns from a table. Its value is null if any of the columns is null."""

    table: str
    names: tuple[str, ...]

    def fields(self, tables: Tables) -> list[StructField]:
        return [tables[self.table].schema[name] for name in self.names]


def single_column_groups(tables: Tables) -> list[ColumnGroup]:
    return [
        ColumnGroup(table, (name,))
        for table, df in tables.items()
        for name in df.columns
    ]


def _type_family(field: StructField) -> str:
    return (
        "integer"
        if isinstance(field.dataType, IntegralType)
        else field.dataType.simpleString()
    )


def value_counts(tables: Tables, groups: Sequence[ColumnGroup]) -> DataFrame:
    """Count `rows` per column group and non-null `value`. `child` is the index into `groups` and `kind` is a type ID."""
    type_families = [list(map(_type_family, group.fields(tables))) for group in groups]

    def build_entry(index: int) -> Column:
        key_parts = [
            to_binary_key(column(field.name), field.dataType)
            for field in groups[index].fields(tables)
        ]
        return struct(
            lit(type_families.index(type_families[index])),
            combine_binary_keys(key_parts),
            lit(index),
        )

    def unpivot_table(table: str) -> DataFrame:
        entries = [
            build_entry(index)
            for index, group in enumerate(groups)
            if group.table == table
        ]
        return (
            tables[table].select(inline(array(*entries))).toDF("kind", "value", "child")
        )

    non_null_values = union_all(
        map(unpivot_table, dict.fromkeys(group.table for group in groups))
    ).dropna()
    return non_null_values.groupBy("kind", "value", "child").agg(
        count("*").alias("rows")
    )


def find_inclusions(
    tables: Tables, groups: Sequence[ColumnGroup], min_percent: float
) -> DataFrame:
    """Find column group pairs where at least `min_percent` of the child's non-null rows match the parent.

    Returns `child` and `parent` as indices into `groups`, the `METRIC_COLUMNS`, and `is_key`, which flags a unique
    parent. Every group with a non-null value is also reported as its own parent.
    """
    postings = sort_array(collect_list(struct("child", "rows"))).alias("holders")
    inverted_index = value_counts(tables, groups).groupBy("kind", "value").agg(postings)
    entries = inverted_index.select(
        col("holders.child").alias("held_by"), inline("holders")
    )
    totals = stage(
        entries.groupBy("held_by", "child").agg(
            F.sum("rows").alias("rows"), count("*").alias("keys")
        )
    )
    group_counts = totals.groupBy("child").agg(
        F.sum("rows").alias("filled_rows"), F.sum("keys").alias("keys")
    )
    parents = group_counts.selectExpr(
        "child AS parent", "keys AS parent_keys", "keys = filled_rows AS is_key"
    )
    grouped_by_pair = totals.withColumn("parent", explode("held_by")).groupBy(
        "child", "parent"
    )
    overlaps = grouped_by_pair.agg(
        F.sum("rows").alias("matched_rows"), F.sum("keys").alias("matched_keys")
    )
    pairs = (
        overlaps.join(group_counts, "child")
        .join(parents, "parent")
        .select("child", "parent", *METRIC_COLUMNS, "is_key")
    )
    return pairs.filter(
        100 * col("matched_rows") >= col("filled_rows") * Decimal(str(min_percent))
    )


def _parent_key_coverage() -> Column:
    """Return the fraction of parent keys matched, as two 18-decimal parts so that distinct fractions never tie."""
    scaled = f"cast(matched_keys AS decimal(18)) * {10**18}BD"
    remainder = f"cast({scaled} % parent_keys AS decimal(18)) * {10**18}BD"
    return expr(f"struct({scaled} div parent_keys, {remainder} div parent_keys)")


def with_parent_rank(links: DataFrame, child: str, parent: str) -> DataFrame:
    """Rank the parents of each `child` by descending key coverage, breaking ties by parent table and `parent`."""
    window = Window.partitionBy("child_table", child).orderBy(
        _parent_key_coverage().desc(), "parent_table", parent
    )
    return links.withColumn("parent_rank", row_number().over(window))


def find_inclusion_dependencies(
    tables: Tables, min_percent: float = MIN_PERCENT
) -> DataFrame:
    """Find columns where at least `min_percent` of the non-null rows match a key of another table.

    A key is a column that has non-null values and no duplicates among them. Only columns of the same type are compared;
    all integer types count as one type, and strings must match exactly. Small numbers match many keys by chance, so
    `parent_rank` orders a column's parents by key coverage. All counts are exact, and matching ignores column names.
    """
    groups = single_column_groups(tables)
    lookups = {
        "table": lit([group.table for group in groups]),
        "column": lit([group.names[0] for group in groups]),
    }
    name_cols = [
        lookups[suffix][col(side)].alias(f"{side}_{suffix}")
        for side in ("child", "parent")
        for suffix in lookups
    ]
    links = (
        find_inclusions(tables, groups, min_percent)
        .filter("is_key")
        .select(*name_cols, *METRIC_COLUMNS)
    )
    return with_parent_rank(
        links.filter("child_table != parent_table"), "child_column", "parent_column"
    )


def read_named_tables(
    spark: SparkSession, source: SourceLike, tables: str | None
) -> Tables:
    """Read a comma-separated list of source tables, defaulting to the eight tables of the order system."""
    source = as_source(source)
    names = (
        tables.split(",") if tables else list(map(source.table_name, _EXTRACT_ROLES))
    )
    return dict(
        zip(names, map_concurrently(spark, partial(source.read_named, spark), names))
    )


def discover_foreign_keys(
    spark: SparkSession,
    source: SourceLike,
    min_percent: float = MIN_PERCENT,
    tables: str | None = None,
) -> DataFrame:
    """Discover single-column foreign keys, tolerating nulls and orphan rows.

    `tables` is a comma-separated list of source tables. It defaults to the eight tables of the order system.
    """
    return find_inclusion_dependencies(
        read_named_tables(spark, source, tables), min_percent
    )
