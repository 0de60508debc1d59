"""Discover approximate functional dependencies, which reveal where a table mixes several grains.

A column set partitions the rows into equivalence classes. It determines another column to the extent that adding that
column does not split those classes. Sets are tested in order of size, and a set is only considered if all its subsets
failed. See Huhtala et al., "TANE" (1999).

To avoid a shuffle per set, rows are bucketed by one column. Each class of any set containing that column then falls in
a single bucket, so those sets share one shuffle. The highest-cardinality column is processed first and then aggregated
away, leaving fewer rows for the next column.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from orderlake.operators.columns import column
from orderlake.operators.frames import (
    hash_bucket,
    group_by_bucket,
    with_labels,
    small_frame,
    union_all,
)
from orderlake.operators.sizes import rows_per_task
from orderlake.session import map_concurrently
from orderlake.sources.catalog import SourceLike, as_source
from orderlake.sources.scratch import stage

MAX_PERCENT = 5.0
CANDIDATES = {
    "lineitem": [
        "l_orderkey",
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
        "l_tax",
        "l_shipmode",
    ],
    "orders": ["o_custkey", "o_orderstatus", "o_orderpriority", "o_shippriority"],
    "part": ["p_mfgr", "p_brand", "p_type", "p_container"],
}

_RESULT_SCHEMA = "determinant_columns string, dependent_column string, group_count long, violating_rows long, row_count long"
# Column sets of different sizes are batched into one pass as long as the number of tests stays within this limit.
_TESTS_PER_PASS = 256
# A bucket larger than this multiple of the target size is skewed by a hot key and is not processed in a single task.
_MAX_FILL = 3
# Maximum number of column sets whose equivalence classes are cached per task.
_MAX_CACHED_SETS = 32
# Non-numeric types with the same equality semantics in Arrow and Spark.
_PLAIN_TYPES = (
    StringType(),
    BinaryType(),
    BooleanType(),
    DateType(),
    TimestampType(),
    TimestampNTZType(),
)


class _DependencyCandidate(NamedTuple):
    """A candidate dependency from a column set to another column. Both are bitmasks with one bit per column."""

    determinant: int
    dependent: int

    @property
    def refined(self) -> int:
        return self.determinant | self.dependent


class _Projection(NamedTuple):
    """The distinct values of a column subset with their `rows` counts, to be bucketed by the first column."""

    rows: DataFrame
    bits: list[int]
    buckets: int
    unfit_buckets: list[int]


def _value(bit: int) -> str:
    return f"value_{bit}"


def _mask_columns(columns: Column, bits: list[int]) -> list[Column]:
    """Return the value columns, replacing those outside the `columns` bitmask with null."""
    return [
        when(columns.bitwiseAND(bit) != 0, col(_value(bit))).alias(_value(bit))
        for bit in bits
    ]


def _projections(rows: DataFrame, bits: list[int]) -> Iterator[_Projection]:
    """Yield projections, starting with all columns and dropping one at a time by descending approximate cardinality.

    The column order does not affect correctness.
    """
    cardinalities = dict(
        zip(
            bits,
            rows.agg(*[approx_count_distinct(_value(bit)) for bit in bits]).first(),
        )
    )
    bits, target_size = sorted(
        bits, key=cardinalities.get, reverse=True
    ), rows_per_task(rows.sparkSession)
    for index, bit in enumerate(bits):
        if index:
            rows = stage(
                rows.groupBy(*map(_value, bits[index:])).agg(
                    F.sum("rows").alias("rows")
                )
            )
        buckets = math.ceil(rows.count() / target_size)
        fallback_buckets = []
        if not all(
            isinstance(field.dataType, NumericType) or field.dataType in _PLAIN_TYPES
            for field in rows.schema
        ):
            fallback_buckets = list(range(buckets))
        elif buckets > _MAX_FILL:
            sizes = rows.groupBy(hash_bucket(buckets, _value(bit))).count()
            fallback_buckets = [
                bucket
                for bucket, _ in sizes.filter(
                    col("count") > _MAX_FILL * target_size
                ).collect()
            ]
        yield _Projection(rows, bits[index:], buckets, fallback_buckets)


def _refined_classes_by_grouping(
    rows: DataFrame, tests: list[_DependencyCandidate], bits: list[int]
) -> DataFrame:
    """Return each test's non-singleton refined classes with their determinant values and `repeats` (size minus one)."""
    masks = lit(sorted({test.refined for test in tests})).cast("array<long>")
    grouped = rows.withColumn("set", explode(masks)).groupBy(
        "set", *_mask_columns(col("set"), bits)
    )
    classes = grouped.agg((F.sum("rows") - 1).alias("repeats")).filter("repeats > 0")
    test_array = expr(
        f"array({', '.join(f'struct({test.determinant}L, {test.dependent}L)' for test in tests)})"
    )
    matching_tests = F.filter(
        test_array, lambda test: test["col1"].bitwiseOR(test["col2"]) == col("set")
    )
    test_classes = classes.select(
        "*",
        inline(matching_tests).alias(*_DependencyCandidate._fields),
        lit(None).cast("int").alias("bucket"),
    )
    return test_classes.select(
        *_DependencyCandidate._fields,
        "bucket",
        "repeats",
        *_mask_columns(col("determinant"), bits),
    )


def _largest_classes_by_bucket(
    rows: DataFrame, tests: list[_DependencyCandidate], bits: list[int], buckets: int
) -> DataFrame:
    """Like `_refined_classes_by_grouping`, but return only the largest class per bucket and determinant value.

    If the determinant includes the bucketing column, its values cannot occur in any other bucket. In that case its
    classes are summed into a single row labeled with the `bucket` ID.
    """
    names = {bit: _value(bit) for bit in bits}
    pairs = sorted(map(tuple, tests), key=sum)

    def find_largest_classes(bucket: pa.Table) -> pa.Table:
        num_rows = len(bucket)
        weights = bucket["rows"].to_numpy()
        results = []
        arrays = {bit: bucket[name].combine_chunks() for bit, name in names.items()}

        @lru_cache(_MAX_CACHED_SETS)
        def get_class_ids(columns: int) -> np.ndarray:
            if not columns:
                return np.zeros(num_rows, np.int32)
            if columns in arrays:
                return arrays[columns].dictionary_encode("encode").indices.to_numpy()
            lowest_bit = columns & -columns
            combined_ids = get_class_ids(columns ^ lowest_bit).astype(
                np.int64
            ) * num_rows + get_class_ids(lowest_bit)
            return pa.array(combined_ids).dictionary_encode().indices.to_numpy()

        @lru_cache(1)
        def get_non_singleton_classes(columns: int) -> tuple[np.ndarray, np.ndarray]:
            repeats = np.bincount(get_class_ids(columns), weights).astype(np.int64) - 1
            row_indices = np.empty(len(repeats), np.int64)
            row_indices[get_class_ids(columns)] = np.arange(num_rows)
            return row_indices[repeats > 0], repeats[repeats > 0]

        for determinant, dependent in pairs:
            representatives, repeats = get_non_singleton_classes(
                determinant | dependent
            )
            parent_ids = get_class_ids(determinant)[representatives]
            max_repeats, row_indices = np.zeros(
                (2, parent_ids.max(initial=0) + 1), np.int64
            )
            np.maximum.at(max_repeats, parent_ids, repeats)
            row_indices[parent_ids] = representatives
            if determinant & bits[0]:
                bucket_id, output_mask, row_indices, max_repeats = (
                    bucket["bucket"][0].as_py(),
                    0,
                    [0],
                    [max_repeats.sum()],
                )
            else:
                bucket_id, output_mask, row_indices, max_repeats = (
                    None,
                    determinant,
                    row_indices[max_repeats > 0],
                    max_repeats[max_repeats > 0],
                )
            labels = {
                "determinant": determinant,
                "dependent": dependent,
                "bucket": pa.scalar(bucket_id, pa.int32()),
            }
            result = {
                name: pa.repeat(label, len(row_indices))
                for name, label in labels.items()
            } | {"repeats": max_repeats}
            for bit, array in arrays.items():
                result[names[bit]] = (
                    array.take(row_indices)
                    if output_mask & bit
                    else pa.nulls(len(row_indices), array.type)
                )
            results.append(pa.table(result))
        # The recursive closure forms a reference cycle, so release its data explicitly or it would outlive this bucket.
        get_class_ids.cache_clear()
        arrays.clear()
        return pa.concat_tables(results).combine_chunks()

    base_schema = StructType.fromDDL(
        "determinant long, dependent long, bucket int, repeats long"
    )
    schema = StructType(
        [
            *base_schema,
            *[StructField(name, rows.schema[name].dataType) for name in names.values()],
        ]
    )
    return group_by_bucket(rows, buckets, names[bits[0]]).applyInArrow(
        find_largest_classes, schema
    )


def _count_agreeing_rows(
    projection: _Projection, tests: list[_DependencyCandidate]
) -> dict[_DependencyCandidate, int]:
    """For each test, sum the `repeats` (size minus one) of the largest refined class in each determinant class.

    Only evaluates tests that include the projection's first column and use no columns outside the projection.
    """
    rows, bits, buckets, fallback_buckets = projection
    tests = [
        test
        for test in tests
        if test.refined & bits[0] and not test.refined & ~sum(bits)
    ]
    if not tests:
        return {}
    if len(fallback_buckets) == buckets:
        classes = _refined_classes_by_grouping(rows, tests, bits)
    elif fallback_buckets:
        needs_fallback = hash_bucket(buckets, _value(bits[0])).isin(fallback_buckets)
        classes = _largest_classes_by_bucket(
            rows.filter(~needs_fallback), tests, bits, buckets
        )
        classes = classes.unionByName(
            _refined_classes_by_grouping(rows.filter(needs_fallback), tests, bits)
        )
    else:
        classes = _largest_classes_by_bucket(rows, tests, bits, buckets)
    largest_classes = classes.groupBy(
        *_DependencyCandidate._fields, "bucket", *map(_value, bits)
    ).agg(F.max("repeats").alias("repeats"))
    totals = (
        largest_classes.groupBy(*_DependencyCandidate._fields)
        .agg(F.sum("repeats"))
        .collect()
    )
    return dict.fromkeys(tests, 0) | {
        _DependencyCandidate(*test): total for *test, total in totals
    }


def _next_level_tests(
    failed: set[_DependencyCandidate], bits: list[int]
) -> list[_DependencyCandidate]:
    def all_subsets_failed(test: _DependencyCandidate) -> bool:
        return all(
            _DependencyCandidate(test.determinant ^ bit, test.dependent) in failed
            for bit in bits
            if test.determinant & bit
        )

    next_level = {
        _DependencyCandidate(test.determinant | bit, test.dependent)
        for test in failed
        for bit in bits
        if not test.refined & bit
    }
    return sorted(filter(all_subsets_failed, next_level))


def _plan_next_pass(
    tests: list[_DependencyCandidate], bits: list[int]
) -> list[_DependencyCandidate]:
    """Return `tests`, speculative tests from later levels, and one test per determinant that only counts its classes."""
    planned = list(tests)
    while (tests := _next_level_tests(set(tests), bits)) and len(planned) + len(
        tests
    ) <= _TESTS_PER_PASS:
        planned += tests
    return [*planned, *{_DependencyCandidate(test.determinant, 0) for test in planned}]


def find_approximate_dependencies(
    df: DataFrame, columns: Sequence[str], max_percent: float = MAX_PERCENT
) -> DataFrame:
    """Find the minimal functional dependencies among `columns` that at most `max_percent` of the rows violate.

    The determinant may be empty. `violating_rows` is the exact number of rows that must be removed for the dependency
    to hold, and `group_count` is the number of distinct determinant values. Null is treated as a regular value and
    duplicate rows are counted. An empty input has no dependencies. The search space can double with each additional
    column, so pass around a dozen columns rather than a hundred.
    """
    names = {1 << index: name for index, name in enumerate(columns)}
    bits = list(names)
    grouped = df.groupBy(
        *[column(name).alias(_value(bit)) for bit, name in names.items()]
    )
    rows = stage(grouped.agg(count("*").alias("rows")))
    row_count = rows.agg(F.sum("rows")).first()[0] or 0
    agreeing_counts = {_DependencyCandidate(0, 0): row_count - 1}
    results = []
    tests = [_DependencyCandidate(0, bit) for bit in bits] if row_count else []
    projections = list(_projections(rows, bits)) if tests else []
    while tests:
        if not agreeing_counts.keys() >= set(tests):
            count_agreeing = partial(
                _count_agreeing_rows, tests=_plan_next_pass(tests, bits)
            )
            for counts in map_concurrently(
                df.sparkSession, count_agreeing, projections
            ):
                agreeing_counts |= counts
        failed = set()
        for test in tests:
            repeats = agreeing_counts[_DependencyCandidate(test.determinant, 0)]
            if (
                100 * (violating_rows := repeats - agreeing_counts[test])
                > Fraction(str(max_percent)) * row_count
            ):
                failed.add(test)
            else:
                determinant = ",".join(
                    names[bit] for bit in bits if test.determinant & bit
                )
                results.append(
                    (
                        determinant,
                        names[test.dependent],
                        row_count - repeats,
                        violating_rows,
                        row_count,
                    )
                )
        tests = _next_level_tests(failed, bits)
    return small_frame(df.sparkSession, _RESULT_SCHEMA, results)


def discover_dependencies(
    spark: SparkSession,
    source: SourceLike,
    max_percent: float = MAX_PERCENT,
    candidates: str | None = None,
) -> DataFrame:
    """Discover minimal approximate functional dependencies in the source tables.

    `candidates` lists tables and their columns, e.g. `orders:a,b,c;lines:d,e`. It defaults to selected columns of the
    lineitem, orders and part tables.
    """
    source = as_source(source)
    columns_by_table = {
        source.table_name(role): columns for role, columns in CANDIDATES.items()
    }
    if candidates:
        columns_by_table = {
            table: columns.split(",")
            for table, columns in (spec.split(":") for spec in candidates.split(";"))
        }

    def profile_table(table: str) -> DataFrame:
        dependencies = find_approximate_dependencies(
            source.read_named(spark, table), columns_by_table[table], max_percent
        )
        return with_labels(dependencies, table_name=table)

    return union_all(map_concurrently(spark, profile_table, columns_by_table))
