"""Discover composite foreign keys from data values, such as the part and supplier keys from lineitem to partsupp.

A composite inclusion dependency can only hold if it holds for each column individually, so unary dependencies are used
to generate a small set of candidates. Candidates are evaluated one size at a time with the inverted index in
`inclusion`, treating each column group as a single column. Only metrics per pair of column groups are collected, so the
data sent to the driver depends on the schemas rather than the row count.
See De Marchi, Lopes and Petit, "Unary and n-ary Inclusion Dependency Discovery in Relational Databases" (2009).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from orderlake.operators.frames import small_frame
from orderlake.profiling.inclusion import (
    METRIC_COLUMNS,
    MIN_PERCENT,
    ColumnGroup,
    Tables,
    find_inclusions,
    read_named_tables,
    single_column_groups,
    value_counts,
    with_parent_rank,
)
from orderlake.sources.catalog import SourceLike

# Number of rows sampled for duplicates before scanning the full table. Affects performance only, not results.
_PROBED_ROWS = 20_000
_NAME_COLUMNS = ["child_table", "child_columns", "parent_table", "parent_columns"]
_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _NAME_COLUMNS),
        *(f"{name} long" for name in METRIC_COLUMNS),
    ]
)


class _Reference(NamedTuple):
    child: ColumnGroup
    parent: ColumnGroup


def _measure_references(
    tables: Tables, groups: list[ColumnGroup], min_percent: float
) -> dict[_Reference, Row]:
    rows = find_inclusions(tables, groups, min_percent).collect() if groups else []
    return {_Reference(groups[row.child], groups[row.parent]): row for row in rows}


def _unique_parent_keys(links: dict[_Reference, Row]) -> set[ColumnGroup]:
    return {ref.parent for ref, row in links.items() if row.is_key}


def _generate_candidates(
    tables: Tables, unary_refs: Iterable[_Reference], keys: set[ColumnGroup], size: int
) -> Iterator[_Reference]:
    """Yield combinations of `size` unary references between two tables, skipping parents that contain a known key."""
    refs_by_table_pair = defaultdict(lambda: defaultdict(list))
    for child, parent in unary_refs:
        if child.table != parent.table:
            refs_by_table_pair[child.table, parent.table][
                parent.names[0]
            ] += child.names
    for (child_table, parent_table), children_by_parent in refs_by_table_pair.items():
        parent_keys = [set(key.names) for key in keys if key.table == parent_table]
        for parent_cols in combinations(
            filter(children_by_parent.__contains__, tables[parent_table].columns), size
        ):
            if any(key.issubset(parent_cols) for key in parent_keys):
                continue
            for child_cols in product(*map(children_by_parent.get, parent_cols)):
                if len(set(child_cols)) == size:
                    yield _Reference(
                        ColumnGroup(child_table, child_cols),
                        ColumnGroup(parent_table, parent_cols),
                    )


def _non_unique_in_sample(
    tables: Tables, parents: list[ColumnGroup]
) -> set[ColumnGroup]:
    """Return the parents with duplicates in a sample. Pruning them avoids most of the shuffle on large fact tables."""
    if not parents:
        return set()
    counts = value_counts(
        {name: df.limit(_PROBED_ROWS) for name, df in tables.items()}, parents
    )
    return {
        parents[row.child]
        for row in counts.filter("rows > 1").select("child").distinct().collect()
    }


def composite_references(
    tables: Tables, min_percent: float = MIN_PERCENT, max_columns: int = 2
) -> DataFrame:
    """Find groups of 2 to `max_columns` columns that reference a key of another table.

    At least `min_percent` of a group's non-null rows must match the key, where a row is non-null if none of the group's
    columns is null. A key must have non-null rows, be unique across them, and contain no smaller key. Each child column
    must also match its parent column in at least `min_percent` of its own non-null rows.

    `parent_columns` is comma-separated in schema order, and `child_columns` is in the corresponding order. Type
    matching, counts and `parent_rank` follow `find_inclusion_dependencies`.
    """
    unary_refs = _measure_references(tables, single_column_groups(tables), min_percent)
    keys = _unique_parent_keys(unary_refs)
    results = []
    for size in range(2, max_columns + 1):
        candidates = list(_generate_candidates(tables, unary_refs, keys, size))
        non_unique_parents = _non_unique_in_sample(
            tables, sorted({ref.parent for ref in candidates})
        )
        viable_refs = {
            ref for ref in candidates if ref.parent not in non_unique_parents
        }
        metrics_by_ref = _measure_references(
            tables, sorted(set(chain.from_iterable(viable_refs))), min_percent
        )
        keys |= _unique_parent_keys(metrics_by_ref)
        for (child, parent), row in metrics_by_ref.items():
            if row.is_key and (child, parent) in viable_refs:
                names = (
                    child.table,
                    ",".join(child.names),
                    parent.table,
                    ",".join(parent.names),
                )
                results.append((*names, *(row[metric] for metric in METRIC_COLUMNS)))
    spark = next(iter(tables.values())).sparkSession
    return with_parent_rank(
        small_frame(spark, _RESULT_SCHEMA, results), "child_columns", "parent_columns"
    )


def discover_composite_foreign_keys(
    spark: SparkSession,
    source: SourceLike,
    min_percent: float = MIN_PERCENT,
    max_columns: int = 2,
    tables: str | None = None,
) -> DataFrame:
    """Discover composite foreign keys, tolerating nulls and orphan rows.

    `tables` is a comma-separated list of source tables. It defaults to the eight tables of the order system.
    """
    return composite_references(
        read_named_tables(spark, source, tables), min_percent, max_columns
    )
