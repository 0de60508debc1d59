import pytest

from orderlake.definitions import get_sql_definition
from orderlake.jobs.accounting import InstrumentedMart, run_account
from orderlake.jobs.publish import publish_row_accounting, read_published_mart
from orderlake.plans.model import Model
from orderlake.quality.gate import CheckFailed
from tests.support import assert_matches_sql, physical_plan


def test_metrics_are_observed_after_last_shuffle_without_extra_scans(
    spark_at_scale, tiny
):
    model = Model(spark_at_scale, tiny)
    plan = physical_plan(
        InstrumentedMart(model.fct_orders, model.fct_lineitem, model.dim_customer).mart
    )
    assert plan.count("CollectMetrics") == 1 and plan.index(
        "CollectMetrics"
    ) < plan.index("Exchange")
    assert plan.count("FileScan") == 5


def test_row_accounting_is_stored_only_for_published_runs(
    spark, tiny, source_of, warehouse
):
    publish_row_accounting(spark, tiny, warehouse.root)
    smaller_source = source_of(src_orders=[(1, 1), (2, 1), (3, None)])
    second_run_id = "2024-07-02-00-00"
    with pytest.raises(CheckFailed):
        publish_row_accounting(spark, smaller_source, warehouse.root, second_run_id)
    assert run_account(spark, warehouse.root, second_run_id).isEmpty()
    second_run_df = publish_row_accounting(
        spark, smaller_source, warehouse.root, second_run_id, threshold=None
    )
    assert second_run_df.filter("step = 'customer_outreach_metrics'").first()[2:] == (
        2,
        read_published_mart(warehouse).count(),
        2,
    )
    first_run_df = run_account(spark, warehouse.root, "2024-07-01-00-00")
    assert_matches_sql(first_run_df, get_sql_definition(publish_row_accounting), tiny)
