"""Check reports and the data quality gate.

Checks never raise: they return a report with one row per subject, so that all results can be displayed or
stored. The gate fails the run if a report contains a failure.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, struct, when

REPORT_COLUMNS = ["check_name", "subject", "observed", "threshold", "passed"]

# Report the most fundamental failure first, since it is often the root cause of the others.
_CHECK_PRIORITY = {"unique": 0, "not_null": 1, "drift": 2}


class CheckFailed(RuntimeError):
    """Raised when a data quality check fails the run. `failures` holds the failed report rows in priority order."""

    def __init__(self, failures: list[Row]):
        self.failures = failures
        super().__init__(
            ", ".join(f"{name}={value}" for name, value in failures[0].asDict().items())
        )


def report_columns(
    check_name: str, subject: Column, observed: Column, threshold: float = 0
) -> list[Column]:
    """Build the report columns for a check that passes if the observed value is non-null and at most the threshold."""
    return [
        lit(check_name).alias("check_name"),
        subject.alias("subject"),
        observed.cast("double").alias("observed"),
        lit(float(threshold)).alias("threshold"),
        coalesce(observed <= threshold, lit(False)).alias("passed"),
    ]


def get_top_failures(report: DataFrame, limit: int) -> DataFrame:
    """Return the highest-priority failures in deterministic order, for reports that may be too large to collect."""
    check_name = col("check_name") if "check_name" in report.columns else lit(None)
    priority = coalesce(
        *[when(check_name == check, rank) for check, rank in _CHECK_PRIORITY.items()]
    )
    return (
        report.filter("NOT passed")
        .orderBy(priority.asc_nulls_last(), struct(*report.columns))
        .limit(limit)
    )


def enforce(report: DataFrame) -> list[Row]:
    """Collect a report and return its rows, or raise `CheckFailed` if any check did not pass."""
    results = report.collect()
    failures = [result for result in results if not result.passed]
    if failures:
        failures.sort(
            key=lambda failure: _CHECK_PRIORITY.get(
                failure.asDict().get("check_name"), len(_CHECK_PRIORITY)
            )
        )
        raise CheckFailed(failures)
    return results
