"""Write-audit-publish: readers see a new mart only after its quality checks have passed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlake.functions.times import make_run_id, run_id_to_datetime
from orderlake.history import store
from orderlake.history.metrics import DRIFT_THRESHOLD
from orderlake.jobs.accounting import RUN_STATS_TABLE, InstrumentedMart, run_account
from orderlake.plans.bronze import CORE_ROLES
from orderlake.plans.model import Model
from orderlake.quality.audit import ALL_KEY_CHECKS, audit_mart, extract_run_metrics
from orderlake.quality.distribution import compare_marts
from orderlake.quality.gate import enforce
from orderlake.sources.catalog import SourceLike
from orderlake.sources.warehouse import Transaction, Snapshot, Warehouse

PUBLISHED_TABLE = "published_outreach"
UNASSIGNED_ORDERS_TABLE = "orders_without_customer"
PUBLISHED_RUN_KEY = f"{PUBLISHED_TABLE}.run_id"


def require_newest_run(snapshot: Snapshot, run_id: str) -> None:
    """Raise `RunRefused` unless the run id is a timestamp newer than every recorded run.

    An id that is not a timestamp could sort after all future ids and remain the latest permanently.
    """
    if run_id_to_datetime(run_id) is None:
        raise store.RunRefused(f"run id {run_id} is not a time like {make_run_id()}")
    if not store.read_history(snapshot).filter(col("run_id") >= run_id).isEmpty():
        raise store.RunRefused(
            f"run {run_id} is not newer than the latest published run"
        )


def publish_mart(
    txn: Transaction,
    mart: DataFrame,
    run_id: str,
    threshold: float | None = DRIFT_THRESHOLD,
    key_checks: tuple[str, ...] = ALL_KEY_CHECKS,
    max_shift: float | None = None,
) -> None:
    """Write a mart, audit the written rows, and record the run metrics in the same transaction.

    Committing publishes the mart and metrics atomically. A failed audit raises `CheckFailed`, which aborts the
    transaction. If `max_shift` is set, each metric's distribution shift from the published mart must be below it.
    """
    require_newest_run(txn, run_id)
    written_df = txn.replace(PUBLISHED_TABLE, mart)
    audit_results = enforce(
        audit_mart(written_df, store.read_history(txn), threshold, key_checks)
    )
    if max_shift is not None and PUBLISHED_TABLE in txn.base:
        enforce(compare_marts(txn.base.read(PUBLISHED_TABLE), written_df, max_shift))
    store.record_run(txn, run_id, extract_run_metrics(audit_results))
    txn.set_note(PUBLISHED_RUN_KEY, run_id)


def read_published_mart(warehouse: Warehouse) -> DataFrame:
    """Return the published mart with the id of the run that published it."""
    snapshot = warehouse.snapshot()
    return snapshot.read(PUBLISHED_TABLE).withColumn(
        "run_id", lit(snapshot.note(PUBLISHED_RUN_KEY))
    )


def write_audit_publish(
    warehouse: Warehouse,
    orders: DataFrame,
    lines: DataFrame,
    dim_customer: DataFrame,
    run_id: str,
    threshold: float | None = DRIFT_THRESHOLD,
    max_shift: float | None = None,
) -> None:
    """Quarantine orders with a null customer key, then build, audit and publish the mart from the rest.

    Each run writes its own quarantine partition, which is kept for debugging even if the audit fails.
    A failed or interrupted run can be retried with the same id, which overwrites only that partition. The mart is
    published atomically with the run's metrics and row counts.
    """
    require_newest_run(warehouse.snapshot(), run_id)
    unassigned_df = orders.filter("customer_key IS NULL").withColumn(
        "run_id", lit(run_id)
    )
    with warehouse.change() as txn:
        if UNASSIGNED_ORDERS_TABLE not in txn:
            txn.create(UNASSIGNED_ORDERS_TABLE, unassigned_df.schema)
        txn.replace_partitions(
            UNASSIGNED_ORDERS_TABLE, unassigned_df, col("run_id"), [run_id]
        )
    instrumented = InstrumentedMart(orders, lines, dim_customer)
    with warehouse.change() as txn:
        publish_mart(txn, instrumented.mart, run_id, threshold, max_shift=max_shift)
        txn.append(RUN_STATS_TABLE, instrumented.account(run_id))


def publish_outreach(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    run_id: str | None = None,
    threshold: float | None = DRIFT_THRESHOLD,
    max_shift: float | None = None,
) -> DataFrame:
    """Build, publish and return the mart for a source. The run id defaults to the current minute."""
    model = Model(spark, source, *CORE_ROLES)
    warehouse = Warehouse(spark, warehouse_root)
    inputs = model.fct_orders, model.fct_lineitem, model.dim_customer
    write_audit_publish(
        warehouse, *inputs, run_id or make_run_id(), threshold, max_shift
    )
    return read_published_mart(warehouse)


def publish_row_accounting(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    run_id: str = "2024-07-01-00-00",
    threshold: float | None = DRIFT_THRESHOLD,
) -> DataFrame:
    """Publish the mart and return the input, output and incomplete row counts for each step of the run."""
    root = Warehouse(spark, warehouse_root).root
    publish_outreach(spark, source, root, run_id, threshold)
    return run_account(spark, root, run_id)
