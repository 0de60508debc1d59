"""Freshness reports for the 2024 data handover, with fixed check times for reproducibility.

These reports do not reflect current freshness. To monitor a live system, call the checks directly with the current time.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.history.monitoring import check_mart_freshness
from orderlake.quality.inputs import check_freshness
from orderlake.sources.catalog import SourceLike

BEFORE_FIRST_RUN = datetime(2017, 12, 31)
END_OF_EXTRACT = datetime(2024, 7, 1)
HANDOVER = datetime(2024, 10, 1, 6)


def input_freshness_at_handover(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report the freshness of each input as of the morning of 2024-10-01."""
    return check_freshness(spark, source, HANDOVER)


def mart_freshness_at_handover(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report the freshness of the published mart before its first run, at extract time and on 2024-10-01."""
    return check_mart_freshness(
        spark, source, [BEFORE_FIRST_RUN, END_OF_EXTRACT, HANDOVER]
    )
