"""Product recommendations based on the purchases of similar customers.

Each customer belongs to one cohort (the `circle` column) per favourite product, plus a global cohort. The model
ranks each cohort's products by affinity, the fraction of its members who bought them. A product's score for a
customer is the sum of its affinities over the customer's cohorts. The exact top-k is computed with Fagin's
threshold algorithm, which scans the rankings only until no remaining product could score higher.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from orderlake.learning.outlook import DEFAULT_CUTOFF
from orderlake.marts.products import purchases
from orderlake.operators.frames import explode_range, union_all
from orderlake.operators.joins import skew_join, repartition_by_row_count
from orderlake.operators.ordered import SumBefore, scan_in_order, top_per_group
from orderlake.operators.sizes import rows_per_task
from orderlake.operators.weighted_lists import best_candidates
from orderlake.plans.model import Model
from orderlake.session import map_concurrently
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage, materialize_for_size_estimate
from orderlake.sources.warehouse import Warehouse

RANKINGS_TABLE = "circle_product_rankings"

FAVOURITES = 3
# Affinities are scaled to integers so that their sums do not depend on row order.
_AFFINITY_UNITS = 1e12
# Products with the same buyer count are spread over this many buckets for ranking.
_TIE_BREAK_BUCKETS = 256
# Rankings are joined to customers in pages of this many products.
_PAGE_SIZE = 32
# The scan depth grows by this factor on each pass for customers whose top-k is not yet final.
_DEPTH_GROWTH_FACTOR = 4
# Approximate limit on the pages of a ranking or purchase history stored in one row.
_PAGES_PER_ROW = 64


def assign_cohorts(bought: DataFrame, favourites: int = FAVOURITES) -> DataFrame:
    """Return one row per customer and cohort, with the customer's `products_bought` count.

    The `circle` column holds a favourite product's key, or null for the global cohort.
    """
    # Break ties by hash to avoid a bias towards low product keys.
    sort_order = [desc("order_count"), xxhash64("customer_key", "partkey"), "partkey"]
    top_products = top_per_group(
        bought, "customer_key", sort_order, favourites, "position"
    )
    favourite_lists = top_products.groupBy("customer_key").agg(
        collect_list("partkey").alias("favourites")
    )
    with_counts = favourite_lists.join(
        bought.groupBy("customer_key").agg(count("*").alias("products_bought")),
        "customer_key",
    )
    cohort = explode(array_append("favourites", lit(None)))
    return with_counts.select("customer_key", "products_bought", cohort.alias("circle"))


def _compute_affinities(cohort_purchases: DataFrame) -> DataFrame:
    buyer_counts = cohort_purchases.groupBy("circle", "size", "partkey").count()
    return buyer_counts.select(
        "circle",
        "partkey",
        # Adding 1 to the denominator smooths the estimate for very small cohorts.
        (col("count") / (col("size") + 1) * _AFFINITY_UNITS)
        .cast("long")
        .alias("affinity"),
        (
            pmod(xxhash64("partkey"), lit(_TIE_BREAK_BUCKETS))
            - col("count") * _TIE_BREAK_BUCKETS
        ).alias("tier"),
    )


def compute_rankings(bought: DataFrame, members: DataFrame) -> DataFrame:
    """Rank the products bought in each cohort, returning their `affinity` and 1-based `position`.

    Cohorts whose purchases fit in one task are aggregated and ranked with a single shuffle. Larger cohorts are
    ranked in buckets.
    """
    cohort_sizes = members.groupBy("circle").agg(
        count("*").alias("size"), F.sum("products_bought").alias("purchases")
    )
    with_sizes = stage(skew_join(members, cohort_sizes, "circle", nulls_match=True))
    fits_in_task = col("purchases") <= rows_per_task(bought.sparkSession)
    sort_order = ["tier", "partkey"]
    small_cohorts, large_cohorts = (
        skew_join(bought, with_sizes.filter(condition), "customer_key", "inner")
        for condition in (fits_in_task, ~fits_in_task)
    )
    small_cohorts = repartition_by_row_count(
        small_cohorts,
        "circle",
        with_sizes.filter(fits_in_task).agg(F.sum("products_bought")).first()[0] or 0,
    )
    ranked_small = _compute_affinities(small_cohorts).withColumn(
        "ahead", row_number().over(Window.partitionBy("circle").orderBy(sort_order)) - 1
    )
    ranked_large = scan_in_order(
        stage(_compute_affinities(large_cohorts)),
        "circle",
        sort_order,
        col("tier"),
        ahead=SumBefore(lit(1)),
    )
    return ranked_small.unionByName(ranked_large).select(
        "circle", (col("ahead") + 1).alias("position"), "partkey", "affinity"
    )


def _list_id(key_column: str) -> Column:
    """Build the list ID for a cohort's ranking or a customer's purchases."""
    return concat_ws(":", lit(key_column), col(key_column).cast("string"))


def _entries(weight: Column) -> Column:
    return collect_list(
        struct(col("partkey").alias("item"), weight.alias("weight"))
    ).alias("entries")


def _paginate_rankings(rankings: DataFrame) -> DataFrame:
    """Return one row per cohort and ranking `page`, with the page's `entries` and maximum `affinity`."""
    by_page = rankings.groupBy(
        "circle", ceil(col("position") / _PAGE_SIZE).alias("page")
    )
    return by_page.agg(_entries(col("affinity")), F.max("affinity").alias("affinity"))


def _build_exclusion_lists(bought: DataFrame, members: DataFrame) -> DataFrame:
    """List each customer's purchases with null weights, which excludes them from recommendations."""
    items_per_row = _PAGES_PER_ROW * _PAGE_SIZE
    heavy_buyers = (
        members.filter(col("products_bought") > items_per_row)
        .select("customer_key", "products_bought")
        .distinct()
    )
    salt = pmod(xxhash64("partkey"), ceil(col("products_bought") / items_per_row))
    grouped = skew_join(
        bought, materialize_for_size_estimate(heavy_buyers), "customer_key"
    ).groupBy("customer_key", salt)
    return grouped.agg(_entries(lit(None).cast("long"))).select(
        _list_id("customer_key").alias("list"), "entries"
    )


def _select_top_candidates(
    pages: DataFrame, exclusions: DataFrame, pending: DataFrame, offers: int
) -> DataFrame:
    """Select the top unpurchased products within each customer's scan depth, scored over all their cohorts."""
    requested_pages = explode_range(pending, col("pages"), "page")
    products = pages.select("circle", "page", col("entries.item").alias("items"))
    scanned_pages = skew_join(
        requested_pages, products, ["circle", "page"], "inner", nulls_match=True
    )
    grouped = scanned_pages.groupBy("customer_key", ceil(col("page") / _PAGES_PER_ROW))
    candidates = grouped.agg(
        array_distinct(flatten(collect_list("items"))).alias("items")
    )
    list_ids = array_append(
        collect_list(_list_id("circle")), _list_id("customer_key")
    ).alias("lists")
    requests = candidates.join(
        pending.groupBy("customer_key").agg(list_ids), "customer_key"
    )
    lists = pages.select(_list_id("circle").alias("list"), "entries").unionByName(
        exclusions
    )
    top_candidates = best_candidates(
        requests.select("customer_key", "items", "lists"), lists, "customer_key", offers
    )
    scores = top_candidates.withColumnRenamed("item", "partkey").distinct()
    return top_per_group(
        scores, "customer_key", [desc("score"), "partkey"], offers, "offer_rank"
    )


def _find_unresolved_customers(
    pages: DataFrame, pending: DataFrame, top_candidates: DataFrame
) -> DataFrame:
    """Return the customers for whom an unscanned product could still outscore one of `top_candidates`."""
    next_pages = pending.withColumn("page", col("pages") + 1)
    next_affinities = skew_join(
        next_pages, pages.drop("entries"), ["circle", "page"], "inner", nulls_match=True
    )
    upper_bounds = next_affinities.groupBy("customer_key").agg(
        F.sum("affinity").alias("ceiling")
    )
    min_scores = top_candidates.groupBy("customer_key").agg(
        F.min("score").alias("score")
    )
    return (
        upper_bounds.join(min_scores, "customer_key")
        .filter("ceiling > score")
        .select("customer_key")
    )


def recommend(
    rankings: DataFrame, bought: DataFrame, members: DataFrame, offers: int
) -> DataFrame:
    """Return the highest-scoring products that each customer has not yet bought.

    The first pass scans each ranking to a depth of `products_bought` plus `offers`. The global ranking contains all
    products, so this is guaranteed to yield a full set of recommendations, or every remaining product.
    """
    pending = members.withColumn(
        "pages", ceil((col("products_bought") + offers) / _PAGE_SIZE)
    )
    pages, exclusions = map_concurrently(
        bought.sparkSession,
        stage,
        [_paginate_rankings(rankings), _build_exclusion_lists(bought, members)],
    )
    results = []
    while not results or not pending.isEmpty():
        top_candidates = stage(
            _select_top_candidates(pages, exclusions, pending, offers)
        )
        unresolved = pending.join(
            _find_unresolved_customers(pages, pending, top_candidates),
            "customer_key",
            "semi",
        )
        pending = stage(
            unresolved.withColumn("pages", col("pages") * _DEPTH_GROWTH_FACTOR)
        )
        results.append(top_candidates.join(pending, "customer_key", "anti"))
    return union_all(results).select("customer_key", "offer_rank", "partkey")


def product_recommendations(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    offers: int = 10,
    favourites: int = FAVOURITES,
) -> DataFrame:
    """Compute and store rankings from purchases through `cutoff`, then recommend new products to each buyer.

    Each customer is assigned to the cohorts of their top `favourites` products by order count.
    """
    model = Model(spark, source, "orders", "lineitem")
    training_orders = model.fct_orders.filter(col("orderdate") <= cutoff)
    bought = stage(purchases(training_orders, model.fct_lineitem).drop("list_value"))
    members = stage(assign_cohorts(bought, favourites))
    rankings = Warehouse(spark, warehouse_root).replace(
        RANKINGS_TABLE, compute_rankings(bought, members)
    )
    return recommend(rankings, bought, members, offers)
