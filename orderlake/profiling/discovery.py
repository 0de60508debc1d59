"""Discover the grain of a table with dirty data: the minimal column sets that uniquely identify nearly every row."""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.sketches import estimate_combinations, standard_error
from orderlake.plans.model import Model
from orderlake.session import map_concurrently
from orderlake.sources.catalog import SourceLike

# Candidate key columns for each raw input.
KEY_COLUMN_CANDIDATES = {
    "lineitem": ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_shipdate"],
    "orders": ["o_orderkey", "o_custkey", "o_orderdate", "o_clerk"],
    "partsupp": ["ps_partkey", "ps_suppkey", "ps_availqty"],
}

# A column set is an unlikely key if its estimated distinct count is this many standard errors below the threshold.
_SAFETY_MARGIN = 8
_SKETCH_SIZE_LOG2 = 14

_RESULT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "key_columns": pa.string(),
        "key_count": pa.int64(),
        "row_count": pa.int64(),
    }
)

ColumnSet = tuple[str, ...]


def _is_proper_superset_of_any(columns: ColumnSet, others: Iterable[ColumnSet]) -> bool:
    return any(set(other) < set(columns) for other in others)


def find_minimal_approximate_keys(
    df: DataFrame, candidates: Sequence[str], min_share: float
) -> tuple[dict[ColumnSet, int], int]:
    """Find the minimal column sets whose distinct count is at least `min_share` of the row count.

    Returns a mapping from each set to its distinct count, and the total row count.

    Exact counts for all 2^n sets would take one shuffle each, so a single scan with sketches first flags unlikely keys.
    The maximal ones are counted exactly, and each that fails prunes its subsets. The remaining sets are counted
    smallest first, and each that qualifies prunes its supersets. Sketches only affect which sets are counted, never
    the result.
    """

    def count_distinct(column_sets: list[ColumnSet]) -> dict[ColumnSet, int]:
        counts = map_concurrently(
            df.sparkSession,
            lambda columns: df.select(*columns).distinct().count(),
            column_sets,
        )
        return dict(zip(column_sets, counts))

    all_sets = [
        columns
        for size in range(len(candidates))
        for columns in combinations(candidates, size + 1)
    ]
    row_count, estimates = estimate_combinations(
        df, all_sets, _SKETCH_SIZE_LOG2
    ).first()
    min_distinct = row_count * Fraction(str(min_share))
    min_estimate = min_distinct * (
        1 - _SAFETY_MARGIN * standard_error(_SKETCH_SIZE_LOG2)
    )
    unlikely_keys = [
        columns
        for columns, estimate in zip(all_sets, estimates)
        if estimate < min_estimate
    ]
    maximal_sets = [
        columns
        for columns in unlikely_keys
        if not any(set(columns) < set(other) for other in unlikely_keys)
    ]
    non_keys = [
        set(columns)
        for columns, count in count_distinct(maximal_sets).items()
        if count < min_distinct
    ]
    pending = [
        columns
        for columns in all_sets
        if not any(set(columns) <= other for other in non_keys)
    ]
    keys: dict[ColumnSet, int] = {}
    while pending:
        minimal_sets = [
            columns
            for columns in pending
            if not _is_proper_superset_of_any(columns, pending)
        ]
        keys |= {
            columns: count
            for columns, count in count_distinct(minimal_sets).items()
            if count >= min_distinct
        }
        remaining = [columns for columns in pending if columns not in minimal_sets]
        pending = [
            columns
            for columns in remaining
            if not _is_proper_superset_of_any(columns, keys)
        ]
    return keys, row_count


def discover_grain(
    spark: SparkSession, source: SourceLike, min_share: float = 0.95
) -> DataFrame:
    """Return one row per minimal column set whose distinct count is at least `min_share` of its table's row count."""
    model = Model(spark, source)

    def profile_table(role: str) -> list[dict]:
        keys, row_count = find_minimal_approximate_keys(
            model.raw(role), KEY_COLUMN_CANDIDATES[role], min_share
        )
        table = model.source.table_name(role)
        return [
            dict(
                zip(
                    _RESULT_SCHEMA.names,
                    (table, ",".join(columns), key_count, row_count),
                )
            )
            for columns, key_count in keys.items()
        ]

    table_results = map_concurrently(spark, profile_table, KEY_COLUMN_CANDIDATES)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [row for rows in table_results for row in rows], _RESULT_SCHEMA
        )
    )
