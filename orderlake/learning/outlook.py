"""Predict each customer's reorder propensity and spend over the next six months.

To prevent data leakage, both models train on earlier cutoffs whose six-month label windows end on or before the
scoring cutoff. Actual outcomes are returned alongside the predictions for evaluation.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    exp,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
)

from orderlake.functions.times import calendar_months_between
from orderlake.learning.registry import load_model, load_model_settings, save_model
from orderlake.plans.model import Model
from orderlake.sources.catalog import SourceLike
from orderlake.sources.schemas import MONEY_TOTAL
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Warehouse

REORDER_MODEL = "reorder_model"
SPEND_MODEL = "spend_model"

DEFAULT_CUTOFF = date(2023, 12, 31)
PERIOD_MONTHS = 6
_PERIOD_DAYS = PERIOD_MONTHS * 365.25 / 12
REORDER_PERIODS = 3
STEADY_ORDERS = 300
_PRIOR_SAMPLE_WEIGHT = 1e-6


def build_customer_snapshots(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time customer features and next-period actuals at the cutoff and each earlier period end.

    Orders are first aggregated by customer and period. Period 0 immediately follows the cutoff, and `periods_back`
    is the number of periods between a snapshot and the cutoff.
    """
    period = col("period")

    def period_start(index: Column) -> Column:
        return add_months(date_add(lit(cutoff), 1), index * PERIOD_MONTHS)

    approx_period = floor(
        calendar_months_between(period_start(lit(0)), col("orderdate")) / PERIOD_MONTHS
    ).cast("int")
    order_period = approx_period - (
        col("orderdate") < period_start(approx_period)
    ).cast("int")
    period_orders = (
        orders.dropna(subset="customer_key")
        .withColumn("period", order_period)
        .filter(period <= 0)
    )
    totals = period_orders.groupBy("customer_key", "period").agg(
        expr(
            "struct(count(*) AS orders, sum(totalprice) AS spend, min(orderdate) AS first, max(orderdate) AS last)"
        )
    )
    window = Window.partitionBy("customer_key").orderBy("period")
    active_df = totals.toDF("customer_key", "period", "own").withColumn(
        "next", lead("period", default=1).over(window)
    )
    gap_filled_df = active_df.select(
        "customer_key", "own", posexplode(sequence(period, col("next") - 1))
    )
    periods = gap_filled_df.selectExpr(
        "customer_key", "col AS period", "IF(pos = 0, own, NULL) AS own"
    )
    period_end = date_sub(period_start(period + 1), 1)
    span_fns = {
        "lifetime": lambda col_name: F.sum(col_name).over(window),
        "earlier": lambda col_name: lag(col_name).over(window),
        "past": col,
        "actual": lambda col_name: lead(col_name).over(window),
    }
    metric_cols = [
        coalesce(span_fn(f"own.{name}"), lit(0)).cast(data_type).alias(f"{span}_{name}")
        for span, span_fn in span_fns.items()
        for name, data_type in (("orders", "long"), ("spend", MONEY_TOTAL))
    ]
    return periods.select(
        "customer_key",
        (-1 - period).alias("periods_back"),
        datediff(period_end, F.max("own.last").over(window)).alias("recency_days"),
        datediff(period_end, F.min("own.first").over(window)).alias("tenure_days"),
        *metric_cols,
    ).filter("periods_back >= 0")


def _expected_orders_since_last() -> Column:
    """Return the expected number of orders since the customer's last order, given their historical order rate.

    The rate is capped at one order per week so that a few inactive days do not make frequent buyers look churned.
    """
    active_days = col("tenure_days") - col("recency_days") + _PERIOD_DAYS
    return col("recency_days") * least(col("lifetime_orders") / active_days, lit(1 / 7))


def _average_period_spend() -> Column:
    return (
        col("lifetime_spend").cast("double")
        * _PERIOD_DAYS
        / greatest("tenure_days", lit(_PERIOD_DAYS))
    )


def _reorder_features() -> list[Column]:
    counts = [
        "recency_days",
        "tenure_days",
        "lifetime_orders",
        "earlier_orders",
        "past_orders",
        _expected_orders_since_last(),
    ]
    return [log1p(count) for count in counts]


def _spend_features() -> list[Column]:
    recency_decay = exp(-_expected_orders_since_last() / 4)
    return [
        col("past_spend").cast("double"),
        col("earlier_spend").cast("double"),
        _average_period_spend() * recency_decay,
    ]


def _assemble_features(features: list[Column]) -> Column:
    return array_to_vector(array(*features)).alias("features")


def _build_training_snapshots(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build the snapshots whose label window ends by the cutoff, using only orders on or before the cutoff."""
    return build_customer_snapshots(
        orders.filter(col("orderdate") <= cutoff), cutoff
    ).filter("periods_back > 0")


def _build_scoring_snapshots(
    orders: DataFrame, cutoff: date, features: list[Column]
) -> DataFrame:
    return (
        build_customer_snapshots(orders, cutoff)
        .filter("periods_back = 0")
        .select("*", _assemble_features(features))
    )


def _build_training_examples(
    snapshots: DataFrame, features: list[Column], label: Column, weight: Column
) -> DataFrame:
    """Build and stage the weighted training set.

    Two synthetic rows, labelled 0 and 1, act as a weak prior that keeps the fit well defined when the history is
    too short or all labels are identical.
    """
    observed_df = snapshots.select(
        _assemble_features(features),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    labels = snapshots.sparkSession.range(2, numPartitions=1)
    prior_df = labels.select(
        _assemble_features([lit(0.0)] * len(features)), "id", lit(_PRIOR_SAMPLE_WEIGHT)
    )
    return stage(observed_df.union(prior_df))


def train_reorder_model(
    warehouse: Warehouse,
    orders: DataFrame,
    cutoff: date,
    training_periods: int | None = REORDER_PERIODS,
) -> None:
    snapshots = _build_training_snapshots(orders, cutoff)
    recent_df = (
        snapshots
        if training_periods is None
        else snapshots.filter(col("periods_back") <= training_periods)
    )
    examples = _build_training_examples(
        recent_df, _reorder_features(), col("actual_orders") > 0, lit(1.0)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
    )
    save_model(warehouse, REORDER_MODEL, estimator.fit(examples))


def score_reorders(warehouse: Warehouse, orders: DataFrame, cutoff: date) -> DataFrame:
    model = load_model(warehouse, REORDER_MODEL, LogisticRegressionModel)
    return model.transform(
        _build_scoring_snapshots(orders, cutoff, _reorder_features())
    ).select(
        "customer_key",
        "recency_days",
        (col("actual_orders") > 0).alias("reordered"),
        vector_to_array("probability")[1].alias("probability"),
    )


def train_spend_model(
    warehouse: Warehouse,
    orders: DataFrame,
    cutoff: date,
    steady_orders: int = STEADY_ORDERS,
) -> None:
    # Variance grows with spend. Downweight high-volume accounts so that a single one cannot dominate the fit.
    weight = 1 / (1 + col("earlier_orders") + col("past_orders"))
    examples = _build_training_examples(
        _build_training_snapshots(orders, cutoff),
        _spend_features(),
        col("actual_spend"),
        weight,
    )
    estimator = LinearRegression(weightCol="weight", regParam=0.001, solver="normal")
    save_model(
        warehouse, SPEND_MODEL, estimator.fit(examples), steady_orders=steady_orders
    )


def score_spend(warehouse: Warehouse, orders: DataFrame, cutoff: date) -> DataFrame:
    model = load_model(warehouse, SPEND_MODEL, LinearRegressionModel)
    # The model learns regression to the mean from typical accounts, but high-volume accounts have stable spend.
    # Blend in each account's last-period spend, with a weight that grows with its order count.
    blend_weight = col("past_orders") / (
        col("past_orders")
        + load_model_settings(warehouse, SPEND_MODEL)["steady_orders"]
    )
    forecast = blend_weight * col("past_spend") + (1 - blend_weight) * col("prediction")
    return model.transform(
        _build_scoring_snapshots(orders, cutoff, _spend_features())
    ).select(
        "customer_key",
        "past_spend",
        "actual_spend",
        greatest(forecast, lit(0.0)).alias("predicted_spend"),
    )


def reorder_propensity(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    training_periods: int | None = REORDER_PERIODS,
) -> DataFrame:
    """Train and save the six-month reorder propensity model, then score all customers at the cutoff.

    Features use the full order history. Labels come from the last `training_periods` six-month periods (all if None),
    because the share of churned customers grows over time and probabilities should be calibrated to recent data.
    """
    orders = Model(spark, source).fct_orders
    warehouse = Warehouse(spark, warehouse_root)
    train_reorder_model(warehouse, orders, cutoff, training_periods)
    return score_reorders(warehouse, orders, cutoff)


def customer_spend_forecast(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    steady_orders: int = STEADY_ORDERS,
) -> DataFrame:
    """Train the six-month spend model on all historical periods, then score all customers at the cutoff.

    `steady_orders` is the last-period order count at which the forecast gives equal weight to the model prediction
    and that period's spend. It is saved with the model.
    """
    orders = Model(spark, source).fct_orders
    warehouse = Warehouse(spark, warehouse_root)
    train_spend_model(warehouse, orders, cutoff, steady_orders)
    return score_spend(warehouse, orders, cutoff)
