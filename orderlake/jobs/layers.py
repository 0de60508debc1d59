"""Jobs that materialize the model's datasets as warehouse tables, individually or in a full build."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from orderlake.operators.frames import union_all
from orderlake.plans import gold, silver
from orderlake.plans.bronze import CORE_ROLES
from orderlake.plans.model import Model
from orderlake.plans.outreach import MART_TABLE, outreach_mart
from orderlake.quality import checks
from orderlake.quality.gate import CheckFailed, enforce
from orderlake.session import map_concurrently
from orderlake.sources.catalog import SourceLike
from orderlake.sources.schemas import MONEY_TOTAL
from orderlake.sources.warehouse import Snapshot, Warehouse

_FINISHED_BUILDS_KEY = "layers.finished_builds"


@dataclass(frozen=True)
class Dataset:
    """A table definition: its inputs, its build function, and the amount column to reconcile across layers."""

    name: str
    inputs: tuple[str, ...]
    amount: str | None
    build: Callable[..., DataFrame] = lambda df: df


# The first layer reads source tables. Later layers read the materialized tables of upstream layers.
BRONZE_LAYER = [
    Dataset("bronze_customer", ("customer",), "acctbal"),
    Dataset("bronze_nation", ("nation",), None),
    Dataset("bronze_region", ("region",), None),
    Dataset("bronze_orders", ("orders",), "totalprice"),
    Dataset("bronze_lineitem", ("lineitem",), "extendedprice"),
]
LAYERS = [
    BRONZE_LAYER,
    [
        Dataset(
            "dim_customer",
            ("bronze_customer", "bronze_nation", "bronze_region"),
            "acctbal",
            silver.dim_customer,
        ),
        Dataset("fct_orders", ("bronze_orders",), "totalprice"),
        Dataset("fct_lineitem", ("bronze_lineitem",), "extendedprice"),
    ],
    [
        Dataset(
            "wide_orders",
            ("fct_orders", "dim_customer"),
            "totalprice",
            gold.wide_orders,
        ),
        Dataset("wide_lineitem", ("fct_lineitem",), "extendedprice"),
    ],
    [
        Dataset(
            MART_TABLE,
            ("wide_orders", "wide_lineitem"),
            "max_order_value",
            outreach_mart,
        )
    ],
]


def compute_control_totals(dataset: Dataset, df: DataFrame) -> DataFrame:
    """Return a table's row count, distinct key count and total amount, using its first column as the key."""
    total_amount = F.sum(dataset.amount) if dataset.amount else lit(None)
    return df.agg(
        lit(dataset.name).alias("dataset"),
        count("*").alias("row_count"),
        count_distinct(df.columns[0]).alias("key_count"),
        total_amount.cast(MONEY_TOTAL).alias("control_total"),
    )


def materialize_layers(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Materialize all eleven datasets layer by layer and return their control totals.

    Each table is committed with its build number. If a build is interrupted, the next call resumes it and skips
    the tables already written. If the previous build finished, the next call starts a new one.
    """
    model = Model(spark, source, *CORE_ROLES)
    warehouse = Warehouse(spark, warehouse_root)
    build_number = warehouse.snapshot().note(_FINISHED_BUILDS_KEY, 0) + 1

    def materialize_dataset(dataset: Dataset) -> None:
        with warehouse.change() as txn:
            if txn.note(f"{dataset.name}.build") == build_number:
                return
            read_input = model.bronze if dataset in BRONZE_LAYER else txn.read
            written_df = txn.replace(
                dataset.name, dataset.build(*map(read_input, dataset.inputs))
            )
            if dataset.name == MART_TABLE:
                enforce(checks.unique(written_df, "customer_key", MART_TABLE))
            txn.set_note(f"{dataset.name}.build", build_number)

    def mark_build_finished() -> Snapshot:
        with warehouse.change() as txn:
            txn.set_note(_FINISHED_BUILDS_KEY, build_number)
        return txn

    try:
        for layer in LAYERS:
            map_concurrently(spark, materialize_dataset, layer)
    except CheckFailed:
        # Resuming would fail again on the same rows, so make the next call rebuild from the corrected source.
        mark_build_finished()
        raise
    snapshot = mark_build_finished()
    return union_all(
        compute_control_totals(dataset, snapshot.read(dataset.name))
        for layer in LAYERS
        for dataset in layer
    )


def model_dataset(spark: SparkSession, source: SourceLike, name: str) -> DataFrame:
    """Return a dataset by name, such as bronze_customer or wide_lineitem, without materializing or validating it."""
    model = Model(spark, source)
    datasets = {dataset.name: dataset for layer in LAYERS for dataset in layer}
    if name not in datasets:
        raise ValueError(f"unknown dataset {name}; choose from {', '.join(datasets)}")

    def build_plan(dataset_name: str) -> DataFrame:
        dataset = datasets[dataset_name]
        return dataset.build(
            *map(
                model.bronze if dataset in BRONZE_LAYER else build_plan, dataset.inputs
            )
        )

    return build_plan(name)


def dim_customer(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Materialize the customer dimension: every customer with its nation and region."""
    model = Model(spark, source, "customer", "nation", "region")
    return Warehouse(spark, warehouse_root).replace("dim_customer", model.dim_customer)


def fct_orders(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Materialize the order fact table with standard column names, keeping incomplete orders."""
    return Warehouse(spark, warehouse_root).replace(
        "fct_orders", Model(spark, source).fct_orders
    )


def fct_lineitem(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Materialize the line item fact table, keeping duplicates. The gold table `wide_lineitem` shares its files."""
    with Warehouse(spark, warehouse_root).change() as txn:
        written_df = txn.replace("fct_lineitem", Model(spark, source).fct_lineitem)
        txn.share("fct_lineitem", as_name="wide_lineitem")
    return written_df


def wide_orders(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Materialize the wide order table: every order with all of its customer, nation and region attributes."""
    model = Model(spark, source, "customer", "nation", "region", "orders")
    # Spark estimates a join's size as the product of its inputs. Join lookups one at a time so it uses file sizes.
    with_customers = gold.wide_orders(model.fct_orders, model.bronze("customer"))
    wide_df = silver.dim_customer(
        with_customers, model.bronze("nation"), model.bronze("region")
    )
    return Warehouse(spark, warehouse_root).replace("wide_orders", wide_df)


def wide_lineitem_enriched(
    spark: SparkSession, source: SourceLike, warehouse_root: str | None = None
) -> DataFrame:
    """Materialize the wide line item table: every line with its part, supplier and part-supplier attributes."""
    model = Model(spark, source, "lineitem", "part", "supplier", "partsupp")
    wide_df = gold.wide_lineitem_enriched(
        model.fct_lineitem, *map(model.bronze, ("part", "supplier", "partsupp"))
    )
    return Warehouse(spark, warehouse_root).replace("wide_lineitem_enriched", wide_df)
