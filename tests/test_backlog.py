import re
from datetime import date

import pytest

from orderlake.definitions import get_sql_definition
from orderlake.marts.backlog import daily_backlog, order_backlog_daily
from orderlake.plans.model import Model
from tests.support import assert_matches_sql, physical_plan, settings


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
def test_partition_count_scales_with_line_item_count(request, spark_at_scale, tables):
    source = request.getfixturevalue(tables)
    model = Model(spark_at_scale, source)
    date_range = (date(2018, 1, 1), date(2024, 6, 30))
    with settings(
        spark_at_scale,
        {"spark.orderlake.rowsPerTask": str(model.fct_lineitem.count() // 20)},
    ):
        backlog = daily_backlog(
            model.fct_orders, model.fct_lineitem, model.dim_customer, *date_range
        )
    partition_counts = re.findall(
        r"hashpartitioning\(order_key.*, (\d+)\), REPARTITION_BY_NUM",
        physical_plan(backlog),
    )
    assert partition_counts and int(partition_counts[0]) >= 20
    assert_matches_sql(backlog, get_sql_definition(order_backlog_daily), source)
