"""Drift alerts that account for the trend and seasonality of each run metric.

A fixed threshold against the previous run misses small anomalies and fires twice for each spike. Instead, each
run is compared with a fitted trend and yearly seasonality, in units of the metric's residual standard deviation.

The model uses the same terms for any history. A ridge penalty shrinks the seasonal coefficients towards zero
unless the data supports them.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    expm1,
    lit,
    percentile_approx,
    signum,
    sin,
    when,
)

from orderlake.functions.numbers import (
    finite_or_null,
    is_under,
    percentage_difference,
    signed_log,
)
from orderlake.functions.times import epoch_seconds, parse_run_id
from orderlake.history.metrics import RUN_METRICS
from orderlake.history.store import read_source_history, extract_stored_metrics
from orderlake.session import map_concurrently
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Warehouse

DRIFT_MODEL = "drift_model"

# Gaussian noise reaches this absolute z-score about once in 150,000 runs.
MAX_SCORE = 4.5

_SECONDS_PER_YEAR = 365.25 * 24 * 3600
_CYCLES_PER_YEAR = (1, 2)
# Log-scale priors for the seasonal amplitude, residual standard deviation and yearly growth.
# The growth prior is wide enough to leave the trend effectively unregularized.
_PRIOR_SEASONAL_AMPLITUDE = 0.03
_PRIOR_STDDEV = 0.01
_PRIOR_GROWTH = 1e5
_FIT_ITERATIONS = 3
# Runs more than this many standard deviations from the fit are excluded from the next iteration.
_TRIM_THRESHOLD = 3.5
# Scale factor from median absolute deviation to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826


def build_observations(history: DataFrame) -> DataFrame:
    """Unpivot the history to one row per run and metric, with the run time in `years`.

    Run times and metric values that cannot be parsed are null.
    """
    years = epoch_seconds(parse_run_id(col("run_id"))) / _SECONDS_PER_YEAR
    runs = extract_stored_metrics(history).withColumn("years", years)
    return runs.unpivot(["run_id", "years"], RUN_METRICS, "metric", "metric_value")


def _regression_terms(origin: float) -> list[Column]:
    harmonics = [
        fn(col("years") * (2 * math.pi * cycles))
        for cycles in _CYCLES_PER_YEAR
        for fn in (sin, cos)
    ]
    return [lit(1.0), col("years") - origin, *harmonics]


def _log_metric() -> Column:
    """Return the metric on a log scale, where a constant growth rate is linear and residuals are relative."""
    return signed_log(col("metric_value"))


def _predict_log_metric(curve: dict) -> Column:
    return sum(
        term * coef
        for term, coef in zip(_regression_terms(curve["origin"]), curve["factors"])
    )


def _with_residual_stddev(
    rows: DataFrame, origin: float, factors: list[float], freedom: float
) -> dict:
    """Return the curve parameters with a robust estimate of the residual standard deviation under "scatter".

    The prior counts as one observation. `freedom` is the effective degrees of freedom used by the fit.
    """
    curve = {"origin": origin, "factors": factors}
    run_count, mad = rows.agg(
        count("*"),
        percentile_approx(F.abs(_log_metric() - _predict_log_metric(curve)), 0.5),
    ).first()
    variance = (_PRIOR_STDDEV**2 + run_count * (_MAD_TO_STDDEV * mad) ** 2) / (
        1 + run_count - freedom
    )
    return {**curve, "scatter": math.sqrt(variance)}


def _refit(rows: DataFrame, curve: dict) -> dict:
    """Refit a curve on its inliers with ridge regression. Only sums of products are collected to the driver."""
    terms = _regression_terms(curve["origin"])
    inliers = rows.filter(
        F.abs(_log_metric() - _predict_log_metric(curve))
        <= _TRIM_THRESHOLD * curve["scatter"]
    )
    sums = inliers.agg(
        *[F.sum(left * right) for left in [*terms, _log_metric()] for right in terms]
    ).first()
    *gram_matrix, moments = np.reshape(sums, (-1, len(terms)))
    priors = np.array(
        [math.inf, _PRIOR_GROWTH, *[_PRIOR_SEASONAL_AMPLITUDE] * (len(terms) - 2)]
    )
    inverse = np.linalg.inv(gram_matrix + np.diag((curve["scatter"] / priors) ** 2))
    return _with_residual_stddev(
        rows,
        curve["origin"],
        (inverse @ moments).tolist(),
        freedom=np.trace(inverse @ gram_matrix),
    )


def _fit_curve(rows: DataFrame) -> dict | None:
    """Fit one metric by trimmed least squares, initialized at its median so that outliers do not bias the fit."""
    rows = rows.filter(
        finite_or_null(col("metric_value")).isNotNull() & col("years").isNotNull()
    )
    origin, median = rows.agg(
        percentile_approx("years", 0.5), percentile_approx(_log_metric(), 0.5)
    ).first()
    if origin is None:
        return None
    curve = _with_residual_stddev(rows, origin, [median], freedom=1)
    for _ in range(_FIT_ITERATIONS):
        curve = _refit(rows, curve)
    return curve


def train_drift_model(warehouse: Warehouse, observations: DataFrame) -> None:
    """Fit and save a baseline curve for each run metric. Materialize `observations` first, as it is read repeatedly."""
    series = [observations.filter(col("metric") == metric) for metric in RUN_METRICS]
    curves = map_concurrently(warehouse.spark, _fit_curve, series)
    with warehouse.change() as txn:
        txn.set_note(
            DRIFT_MODEL,
            {metric: curve for metric, curve in zip(RUN_METRICS, curves) if curve},
        )


def score_runs(
    warehouse: Warehouse, observations: DataFrame, max_score: float = MAX_SCORE
) -> DataFrame:
    """Score historical or new rows from `build_observations` against the saved curves. `score` is a signed z-score.

    A missing metric, or a run id that is not a timestamp, gets a null score and is flagged as an alert.
    """
    log_prediction = stddev = lit(None).cast("double")
    for metric, curve in warehouse.snapshot().note(DRIFT_MODEL).items():
        log_prediction = when(
            col("metric") == metric, _predict_log_metric(curve)
        ).otherwise(log_prediction)
        stddev = when(col("metric") == metric, curve["scatter"]).otherwise(stddev)
    expected = signum("level") * expm1(F.abs("level"))
    scored_df = observations.withColumn("level", log_prediction).select(
        "run_id",
        "metric",
        "metric_value",
        expected.alias("expected_value"),
        percentage_difference(col("metric_value"), expected).alias("pct_diff"),
        ((_log_metric() - col("level")) / stddev).alias("score"),
    )
    return scored_df.withColumn("is_alert", ~is_under(F.abs("score"), max_score))


def learned_drift_alerts(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    max_score: float = MAX_SCORE,
) -> DataFrame:
    """Fit trend and seasonality on the run history and flag anomalous runs."""
    observations = stage(build_observations(read_source_history(spark, source)))
    warehouse = Warehouse(spark, warehouse_root)
    train_drift_model(warehouse, observations)
    return score_runs(warehouse, observations, max_score)
