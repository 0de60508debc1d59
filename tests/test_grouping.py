"""Test account grouping and product co-occurrence against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, floor

from orderlake.marts.firms import duplicate_customer_groups, outreach_by_firm
from orderlake.operators.components import connected_components
from orderlake.operators.cooccurrence import frequent_pairs
from tests.support import assert_rows, make_df, query


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_connected_components_on_chain_star_and_random_graphs(request, session):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(-50, 50), 100)))
    edges += [(299, spoke) for spoke in range(200, 299)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)] + [
        (600, 600)
    ]
    groups = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        make_df(request.getfixturevalue(session), "a long, b long", edges)
    )
    assert_rows(
        actual_df,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )


def brute_force_account_groups(source_dir):
    contacts = {}
    for key, phone, address in query(
        source_dir, "SELECT c_custkey, c_phone, c_address FROM src_customer"
    ):
        digits = re.sub("[^0-9]", "", phone or "")
        normalized_address = (address or "").strip(" ").encode().lower()
        contacts[key] = {
            contact
            for contact in (digits if digits.strip("0") else "", normalized_address)
            if contact
        }
    return reference_connected_components(
        contacts,
        [(a, b) for a, b in combinations(contacts, 2) if contacts[a] & contacts[b]],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_account_groups_match_brute_force(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    expected = [
        (key, min(group), len(group))
        for key, group in brute_force_account_groups(source_dir).items()
    ]
    assert_rows(duplicate_customer_groups(spark, source_dir), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_firm_metrics_aggregate_orders_across_all_accounts(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    firms = ", ".join(
        f"({key}, {min(group)})"
        for key, group in brute_force_account_groups(source_dir).items()
    )
    expected_sql = f"""
        WITH items AS (SELECT l_orderkey, count(l_linenumber) AS item_count FROM src_lineitem GROUP BY ALL)
        SELECT firm, arg_min_null(c_name, c_custkey), count(DISTINCT c_custkey), count(o_orderkey),
               min(o_totalprice), max(o_totalprice), avg(o_totalprice), avg(item_count)
        FROM (VALUES {firms}) AS firms(c_custkey, firm) JOIN src_customer USING (c_custkey)
        LEFT JOIN src_orders ON o_custkey = c_custkey LEFT JOIN items ON l_orderkey = o_orderkey
        GROUP BY firm"""
    assert_rows(outreach_by_firm(spark, source_dir), query(source_dir, expected_sql))


@pytest.mark.parametrize("min_shared", [1, 2, 3, 5])
def test_frequent_pairs_match_brute_force(spark, min_shared):
    rng = random.Random(min_shared)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 35, 35, 20, 9, 5, 4] + [1, 2, 3] * 25
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items_df = make_df(
        spark,
        "basket long, item long",
        [(index, item) for index, items in enumerate(baskets) for item in items],
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    ]
    assert_rows(frequent_pairs(basket_items_df, min_shared, block_size=4), expected)


def test_frequent_pairs_counts_two_large_baskets_without_pair_explosion(spark):
    large_df = spark.range(400_000).select(
        (col("id") % 2).alias("basket"), floor(col("id") / 2).alias("item")
    )
    basket_items_df = large_df.union(
        make_df(spark, "basket long, item long", [(2, 7), (2, 9), (3, 11)])
    )
    assert_rows(frequent_pairs(basket_items_df, 3), [(7, 9, 3)])
