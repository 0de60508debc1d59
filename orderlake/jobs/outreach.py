"""End-to-end outreach job: build and validate the per-customer mart from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.history.metrics import DRIFT_THRESHOLD
from orderlake.history.store import read_history
from orderlake.plans.bronze import CORE_ROLES
from orderlake.plans.model import Model
from orderlake.quality.audit import UNIQUE_KEY_ONLY, audit_mart
from orderlake.quality.gate import enforce
from orderlake.sources.catalog import SourceLike, narrow_source
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Warehouse


def customer_outreach_metrics(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    threshold: float | None = DRIFT_THRESHOLD,
) -> DataFrame:
    """Build the outreach mart through bronze, silver and gold, then validate and return it.

    Raises `CheckFailed` on duplicate customer keys, or if the run metrics have drifted from the latest run
    recorded in the warehouse. This job only reads the warehouse; use `publish_outreach` to write to it.
    """
    # Stage the mart so that the returned rows are exactly the ones that were validated.
    mart = stage(Model(spark, source, *CORE_ROLES).outreach_mart)
    history = (
        read_history(Warehouse(spark, warehouse_root).snapshot())
        if warehouse_root
        else None
    )
    enforce(audit_mart(mart, history, threshold, UNIQUE_KEY_ONLY))
    return mart


def customer_outreach_narrow_source(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    threshold: float | None = DRIFT_THRESHOLD,
) -> DataFrame:
    """Run the outreach job on the second order system, which has no comment columns and stores amounts as floats."""
    return customer_outreach_metrics(
        spark, narrow_source(source), warehouse_root, threshold
    )


def outreach_preview(
    spark: SparkSession, source: SourceLike, rows: int = 10
) -> DataFrame:
    """Return the first rows of the validated mart, ordered by customer key for a deterministic preview."""
    mart = customer_outreach_metrics(spark, source)
    return mart.orderBy(mart.customer_key.asc_nulls_last()).limit(rows)
