"""Customer segmentation by purchasing behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p

from keeplake.functions.risk import amount_paid, cancelled_share
from keeplake.jobs import job
from keeplake.models.learning import as_vector
from keeplake.operators.figures import mark_cancelled, aggregate_order_metrics
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables


def buyer_features(orders: DataFrame) -> DataFrame:
    """Compute the four clustering features from each buyer's full order history."""
    return aggregate_order_metrics(
        mark_cancelled(orders), also=[F.sum(amount_paid()).alias("spent")]
    ).select(
        "customer_id",
        "total_orders",
        "unique_products",
        "spent",
        cancelled_share().alias("cancelled_share"),
    )


def fit_segments(buyers: DataFrame, segments: int, seed: int = 0) -> PipelineModel:
    """Fit a scaling and k-means pipeline on the output of ``buyer_features``."""
    if buyers.isEmpty():
        raise ValueError("there are no buyers to group")
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=segments, predictionCol="segment", seed=seed, maxIter=50, tol=0.01
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(buyers))


def with_segment(buyers: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each ``buyer_features`` row to the ``segment`` with the nearest centroid."""
    return model.transform(_with_feature_vector(buyers)).select(
        *buyers.columns, "segment"
    )


def _with_feature_vector(buyers: DataFrame) -> DataFrame:
    """Add the feature vector, log-scaling volumes so outliers do not form their own clusters."""
    log_features = map(log1p, ("total_orders", "unique_products", "spent"))
    return buyers.withColumn(
        "point", as_vector([*log_features, col("cancelled_share")])
    )


@job
def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, output: str | None = None
) -> DataFrame:
    """Cluster buyers into behavioural segments and save the fitted pipeline."""
    buyers = materialize(buyer_features(tables.shop_orders(spark, data_dir)))
    model = fit_segments(buyers, segments)
    model.write().overwrite().save(f"{resolve_output_folder(spark, output)}/model")
    return with_segment(buyers, model)
