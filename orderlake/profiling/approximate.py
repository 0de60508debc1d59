"""Low-cost approximate profiling of the large fact tables using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
)

from orderlake.operators.frames import with_labels, union_all
from orderlake.operators.sketches import estimate_combinations
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike

# Column sets to estimate cardinality for in each raw fact table.
KEY_CANDIDATES = {
    "orders": [["o_orderkey"], ["o_custkey"]],
    "lineitem": [
        ["l_orderkey"],
        ["l_orderkey", "l_linenumber"],
        ["l_partkey", "l_suppkey"],
    ],
}

# Join keys of the raw fact tables.
JOIN_KEYS = [
    ("orders", "o_custkey"),
    ("lineitem", "l_orderkey"),
    ("lineitem", "l_partkey"),
    ("lineitem", "l_suppkey"),
]

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2500
# Distinct counts have a standard error of about 0.8%.
_SKETCH_SIZE_LOG2 = 14
# Cap the number of frequent-items sketches, since a single task merges them all.
_MAX_SKETCH_TASKS = 10_000


def key_cardinality(df: DataFrame, column_sets: dict[str, list[str]]) -> DataFrame:
    """Return the row count and the approximate distinct count of each named column set, in a single scan."""
    estimates = estimate_combinations(df, list(column_sets.values()), _SKETCH_SIZE_LOG2)
    exploded = estimates.select(
        "row_count", posexplode("estimates").alias("index", "approx_keys")
    )
    return exploded.select(
        get(lit(list(column_sets)), "index").alias("subject"),
        "row_count",
        "approx_keys",
    )


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Return the heavy hitters: values that account for at least `min_share` of a column's non-null rows.

    A frequent-items sketch yields a few candidates with no false negatives. A second scan counts
    only those, so the long tail of rare values is never shuffled.
    """
    values = df.select(col(key).alias("key_value")).dropna()
    sketch = (
        values.coalesce(_MAX_SKETCH_TASKS)
        .freqItems(["key_value"], min_share / 2)
        .toDF("candidates")
    )
    # Safe to broadcast: the sketch holds at most 2 / min_share values, regardless of table size.
    candidates = broadcast(sketch.select(explode("candidates").alias("candidate")))
    counts = (
        values.join(candidates, col("key_value") == col("candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    key_stats = struct(
        col("candidate").alias("key_value"), col("count").alias("approx_rows")
    )
    summary = counts.agg(
        collect_list(key_stats).alias("figures"), F.sum("count").alias("filled_rows")
    )
    candidate_counts = summary.select(inline("figures"), "filled_rows").dropna()
    return candidate_counts.filter(col("approx_rows") / col("filled_rows") >= min_share)


def approx_key_cardinality(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the key cardinality of the large fact tables as an initial check of their grain."""
    model = Model(spark, source, *KEY_CANDIDATES)
    return union_all(
        key_cardinality(
            model.raw(role),
            {model.source.describe_key(role, keys): keys for keys in candidates},
        )
        for role, candidates in KEY_CANDIDATES.items()
    )


def approx_heavy_keys(
    spark: SparkSession, source: SourceLike, min_share: float = 0.01
) -> DataFrame:
    """Find the join keys that would skew a shuffle, such as a catch-all account or a dominant supplier."""
    model = Model(spark, source, "orders", "lineitem")
    return union_all(
        with_labels(
            heavy_keys(model.raw(role), key, min_share),
            subject=f"{model.source.table_name(role)}.{key}",
        )
        for role, key in JOIN_KEYS
    )


def approx_order_value_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate order value quantiles per region and market segment. Each is an observed price, not interpolated."""
    orders = Model(
        spark, source, "customer", "nation", "region", "orders"
    ).wide_orders.dropna(subset=["totalprice"])
    quantiles = percentile_approx(
        "totalprice", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy("region_name", "mktsegment").agg(
        count("*").alias("order_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def approx_active_customers(
    spark: SparkSession, source: SourceLike, trailing_months: int = 12
) -> DataFrame:
    """Estimate the distinct customers with orders in each month and in the `trailing_months` ending with it.

    Orders are scanned once to build one HLL sketch per month. Trailing counts come from unions of those sketches.
    """
    orders = Model(spark, source).fct_orders.dropna(
        subset=["customer_key", "orderdate"]
    )
    monthly = orders.groupBy(trunc("orderdate", "month").alias("month")).agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_key", _SKETCH_SIZE_LOG2).alias("customers"),
    )
    is_reporting_month = col("age") == 0
    return (
        monthly.withColumn("age", explode(sequence(lit(0), lit(trailing_months - 1))))
        .groupBy(add_months("month", "age").alias("order_month"))
        .agg(
            F.max(when(is_reporting_month, col("orders"))).alias("order_count"),
            F.max(when(is_reporting_month, hll_sketch_estimate("customers"))).alias(
                "approx_month_customers"
            ),
            hll_sketch_estimate(hll_union_agg("customers")).alias(
                "approx_year_customers"
            ),
        )
        .dropna(subset=["order_count"])
    )
