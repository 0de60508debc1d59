"""Data quality checks for the order system's tables and feeds. Pass a report to `gate.enforce` to raise on failure."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderlake.operators import duplicates
from orderlake.operators.frames import with_labels, union_all
from orderlake.plans.bronze import CORE_ROLES
from orderlake.plans.model import Model
from orderlake.quality import checks
from orderlake.sources.catalog import SourceLike
from orderlake.sources.schemas import MONEY_TOTAL

# The expected unique key of each raw input.
EXPECTED_KEYS = {
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
    "order_feed": ["feed_id"],
    "customer_feed": ["feed_id"],
}

# The column used to measure the freshness of each raw input.
TIME_COLUMNS = {
    "orders": "o_orderdate",
    "lineitem": "l_shipdate",
    "order_feed": "changed_at",
    "customer_feed": "changed_at",
    "line_export": "landed_at",
}

# The valid codes defined by the order system.
ACCEPTED_CODES = {
    "customer": {"c_mktsegment": ["BODYSHOP", "DEALER", "FLEET", "GARAGE", "RETAIL"]},
    "orders": {"o_orderstatus": ["F", "O", "P"]},
    "lineitem": {"l_returnflag": ["A", "N", "R"], "l_linestatus": ["F", "O"]},
    "order_feed": {"change_type": ["D", "I", "U"]},
    "customer_feed": {"change_type": ["D", "I", "U"]},
}

# (child table, parent table, bronze join keys)
FOREIGN_KEYS = [
    ("nation", "region", ["regionkey"]),
    ("customer", "nation", ["nationkey"]),
    ("orders", "customer", ["customer_key"]),
    ("lineitem", "orders", ["order_key"]),
    ("lineitem", "part", ["partkey"]),
    ("lineitem", "supplier", ["suppkey"]),
    ("lineitem", "partsupp", ["partkey", "suppkey"]),
]

LINE_KEY = ["order_key", "linenumber"]
_PARTSUPP_KEY = ["partkey", "suppkey"]


def check_unique(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report rows with duplicate keys in each input."""
    model = Model(spark, source, *EXPECTED_KEYS)
    return union_all(
        checks.unique(model.raw(role), keys, model.source.table_name(role))
        for role, keys in EXPECTED_KEYS.items()
    )


def check_not_null(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report nulls in the columns the mart depends on, including nulls introduced by unmatched lookups."""
    model = Model(spark, source, *CORE_ROLES)
    report = checks.not_null(
        model.wide_orders,
        ["customer_key", "totalprice", "name", "region_name"],
        "wide_orders",
    )
    return report.unionByName(
        checks.not_null(model.fct_lineitem, LINE_KEY, "fct_lineitem")
    )


def check_accepted_values(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report invalid codes. Jobs match codes exactly, so a typo would split a segment or hide a return or delete."""
    model = Model(spark, source, *ACCEPTED_CODES)
    return union_all(
        checks.check_column_values(
            model.raw(role), codes, model.source.table_name(role)
        )
        for role, codes in ACCEPTED_CODES.items()
    )


def check_freshness(
    spark: SparkSession,
    source: SourceLike,
    as_of: datetime,
    max_age_hours: float = checks.MAX_AGE_HOURS,
) -> DataFrame:
    """Report the age of each input at `as_of` (UTC) against the freshness SLA."""
    model = Model(spark, source, *TIME_COLUMNS)
    return union_all(
        checks.check_table_freshness(
            model.raw(role),
            time_column,
            model.source.table_name(role),
            as_of,
            max_age_hours,
        )
        for role, time_column in TIME_COLUMNS.items()
    )


def check_foreign_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report null and orphaned foreign keys, for which the model's left joins would silently produce nulls."""
    model = Model(spark, source, *CORE_ROLES, "part", "supplier", "partsupp")
    # Pre-aggregate so that the part, supplier and partsupp checks share one shuffle of the line items.
    partsupp_counts = duplicates.key_counts(model.fct_lineitem, _PARTSUPP_KEY)

    def get_child_df(child: str, keys: list[str]) -> DataFrame:
        return (
            partsupp_counts
            if child == "lineitem" and set(keys) <= set(_PARTSUPP_KEY)
            else model.bronze(child)
        )

    return union_all(
        with_labels(
            checks.check_foreign_key(
                get_child_df(child, keys), model.bronze(parent), keys
            ),
            child_table=model.source.table_name(child),
            parent_table=model.source.table_name(parent),
        )
        for child, parent, keys in FOREIGN_KEYS
    )


def find_mismatched_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose non-null total differs from the sum of their line items by more than one cent per line."""
    price, discount, tax = (
        coalesce(name, lit(0)) for name in ("extendedprice", "discount", "tax")
    )
    line_total = F.round(F.sum(price * (1 - discount) * (1 + tax)), 2).cast(MONEY_TOTAL)
    totals_by_order = lines.groupBy("order_key").agg(
        count("*").alias("line_count"), line_total.alias("line_total")
    )
    joined = orders.select("order_key", "totalprice").join(totals_by_order, "order_key")
    difference = (col("totalprice") - col("line_total")).cast(MONEY_TOTAL)
    return joined.withColumn("difference", difference).filter(
        F.abs("difference") * 100 > col("line_count")
    )


def check_order_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return orders whose billed total does not reconcile with their line items."""
    model = Model(spark, source, "orders", "lineitem")
    return find_mismatched_totals(model.fct_orders, model.fct_lineitem)


def flag_duplicates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Flag line items with a duplicate order key and line number, without dropping any rows."""
    lines = Model(spark, source).fct_lineitem.select(
        *LINE_KEY, "partkey", "suppkey", "quantity"
    )
    return duplicates.flag_duplicates(lines, LINE_KEY)


def duplicate_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the full rows of line items with duplicate keys, for debugging a failed uniqueness check."""
    return duplicates.duplicate_rows(Model(spark, source).fct_lineitem, LINE_KEY)
