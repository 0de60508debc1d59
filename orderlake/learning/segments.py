"""Customer segmentation for outreach, using k-means on the mart's four metrics."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from orderlake.functions.numbers import signed_log
from orderlake.learning.registry import load_model, save_model
from orderlake.plans.model import Model
from orderlake.plans.outreach import METRICS
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import Warehouse

SEGMENT_MODEL = "customer_segment_model"


def _with_features(customers: DataFrame) -> DataFrame:
    """Add the feature vector, log-transforming the metrics so that outliers do not form their own clusters."""
    return customers.withColumn(
        "logs", array_to_vector(array(*[signed_log(col(name)) for name in METRICS]))
    )


def train_segments(warehouse: Warehouse, customers: DataFrame, segments: int) -> None:
    """Fit and save the feature scaling and k-means pipeline."""
    scaler = StandardScaler(inputCol="logs", outputCol="scaled", withMean=True)
    # The default solver fails if there are fewer distinct customers than segments.
    kmeans = KMeans(
        featuresCol="scaled",
        predictionCol="segment",
        k=segments,
        tol=0.01,
        seed=1,
        solver="row",
    )
    save_model(
        warehouse,
        SEGMENT_MODEL,
        Pipeline(stages=[scaler, kmeans]).fit(_with_features(customers)),
    )


def assign_segments(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Assign customers, including those unseen in training, to the segment with the nearest saved centroid."""
    model = load_model(warehouse, SEGMENT_MODEL, PipelineModel)
    return model.transform(_with_features(customers)).select(
        *customers.columns, "segment"
    )


def customer_segments(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Train on the customers who have all four metrics, and return them with their assigned segment."""
    metrics = Model(spark, source, "orders", "lineitem").customer_metrics
    customers = stage(metrics.select("customer_key", *METRICS).dropna())
    if customers.isEmpty():
        return customers.withColumn("segment", lit(None).cast("int"))
    warehouse = Warehouse(spark, warehouse_root)
    train_segments(warehouse, customers, segments)
    return assign_segments(warehouse, customers)
