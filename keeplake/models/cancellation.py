"""Predict at order time whether an order will be cancelled."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    log1p,
    pmod,
    struct,
    unix_micros,
    when,
)

from keeplake.functions.risk import is_cancelled
from keeplake.functions.times import MINUTE, at, elapsed
from keeplake.functions.values import as_indicator, null_as_zero
from keeplake.jobs import job
from keeplake.models.learning import (
    TEST,
    TRAIN,
    evaluate_classifiers,
    fit_classifier,
    in_split,
    publish_metrics,
    with_probability,
)
from keeplake.operators.ordered import (
    max_before,
    min_before,
    with_window_columns,
    sum_before,
)
from keeplake.operators.skew import find_hot_keys, lookup_join
from keeplake.sinks.plain import overwrite_table
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables
from keeplake.timeline import LOG_START

# Pseudo-counts that smooth product and customer cancellation rates towards the overall rate.
_PRODUCT_PRIOR = 20
_CUSTOMER_PRIOR = 2

_FOLDS = 5


def with_history(orders: DataFrame) -> DataFrame:
    """Return each order with its label and aggregates of its customer's strictly earlier orders.

    Orders without a timestamp are dropped. Most customers need only a single window sort. To handle
    skew, orders for hot keys are pre-aggregated to one row per timestamp and scanned in blocks.
    """
    labelled = orders.dropna(subset="created_at").select(
        "order_id",
        "customer_id",
        "product",
        "created_at",
        is_cancelled().alias("is_cancelled"),
    )
    aggs = {
        "earlier_orders": (count("*"), sum_before),
        "earlier_cancelled": (count_if("is_cancelled"), sum_before),
        "first_time": (F.min("created_at"), min_before),
        "last": (
            F.max(struct("created_at", "order_id", "product", "is_cancelled")),
            max_before,
        ),
    }
    customer_window = Window.partitionBy("customer_id").orderBy(
        unix_micros("created_at")
    )
    preceding_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    window_cols = {name: agg.over(preceding_window) for name, (agg, _) in aggs.items()}
    hot_keys = find_hot_keys(labelled, "customer_id")
    if not hot_keys:
        return labelled.withColumns(window_cols)

    # A struct join key is null-safe, so rows with a null customer_id still match.
    skewed = labelled.filter(hot_keys.is_hot).withColumn(
        "instant", struct("customer_id", "created_at")
    )
    partial_agg = struct(*(agg.alias(name) for name, (agg, _) in aggs.items())).alias(
        "own"
    )
    partials = materialize(skewed.groupBy("instant").agg(partial_agg)).select(
        "*", "instant.*"
    )
    running = {
        name: agg_before(col("own")[name]) for name, (_, agg_before) in aggs.items()
    }
    history = with_window_columns(
        partials, ["customer_id"], ["created_at"], running
    ).select("instant", *aggs)
    joined = lookup_join(skewed, history, "instant").drop("instant")
    return (
        labelled.filter(~hot_keys.is_hot).withColumns(window_cols).unionByName(joined)
    )


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression and the per-product training counts used for target encoding.

    Counts are stored per customer fold. Training orders use out-of-fold counts so that an order's
    own label cannot leak into its product's cancellation rate.
    """

    classifier: LogisticRegressionModel
    products: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> CancellationModel:
        in_fold = [_customer_fold() == fold for fold in range(_FOLDS)]
        cancelled_in_fold = [condition & col("is_cancelled") for condition in in_fold]
        products = materialize(
            history.groupBy("product").agg(
                count("*").alias("product_orders"),
                count_if("is_cancelled").alias("product_cancelled"),
                array(*map(count_if, in_fold)).alias("fold_orders"),
                array(*map(count_if, cancelled_in_fold)).alias("fold_cancelled"),
            )
        )
        out_of_fold = _with_product_counts(history, products).withColumns(
            {
                f"product_{name}": col(f"product_{name}")
                - get(f"fold_{name}", _customer_fold())
                for name in ("orders", "cancelled")
            }
        )
        return cls(
            fit_classifier(out_of_fold, _features(), col("is_cancelled")), products
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CancellationModel:
        classifier = (
            LogisticRegressionModel.read().session(spark).load(f"{path}/classifier")
        )
        return cls(classifier, spark.read.parquet(f"{path}/products"))

    def save(self, path: str) -> None:
        self.classifier.write().overwrite().save(f"{path}/classifier")
        overwrite_table(self.products, f"{path}/products")

    def predict(self, history: DataFrame) -> DataFrame:
        """Add ``cancel_probability`` to the output of ``with_history``."""
        enriched = _with_product_counts(history, self.products)
        return with_probability(
            enriched, self.classifier, _features(), "cancel_probability"
        )


def _customer_fold() -> Column:
    return pmod(F.hash("customer_id"), lit(_FOLDS))


def _with_product_counts(history: DataFrame, products: DataFrame) -> DataFrame:
    overall_rate = products.agg(
        F.sum("product_cancelled") / F.sum("product_orders")
    ).first()[0]
    enriched = lookup_join(history, products, "product", "left")
    return enriched.withColumn("overall_share", lit(overall_rate).cast("double"))


def _features() -> list[Column]:
    def smoothed_rate(prefix: str, prior: int) -> Column:
        cancelled = null_as_zero(f"{prefix}_cancelled") + prior * col("overall_share")
        return cancelled / (null_as_zero(f"{prefix}_orders") + prior)

    customer_rate = smoothed_rate("earlier", _CUSTOMER_PRIOR)
    same_product = as_indicator(col("last.product") == col("product"))
    return [
        log(smoothed_rate("product", _PRODUCT_PRIOR)),
        customer_rate,
        log(customer_rate),
        as_indicator(col("earlier_orders") == 0),
        as_indicator("last.is_cancelled"),
        same_product,
        same_product * as_indicator("last.is_cancelled"),
        log1p(elapsed("last.created_at", "created_at", MINUTE)),
        log1p(elapsed("first_time", "created_at", MINUTE)),
    ]


@job
def order_cancel_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = LOG_START,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a cancellation model on orders before the cutoff, then score all orders."""
    output_dir = resolve_output_folder(spark, output)
    split = when(col("created_at") < at(cutoff), TRAIN).otherwise(TEST)
    history = materialize(with_history(tables.shop_orders(spark, data_dir)))
    history = history.withColumn("data_split", split)
    model = CancellationModel.fit(history.filter(in_split(TRAIN)))
    model.save(f"{output_dir}/model")

    scored = model.predict(history)
    product_rate = coalesce(
        scored.product_cancelled / scored.product_orders, "overall_share"
    )
    scorers = {"model": scored.cancel_probability, "product_share": product_rate}
    test_df = scored.filter(in_split(TEST))
    publish_metrics(
        evaluate_classifiers(test_df, scored.is_cancelled, scorers), output_dir
    )
    return scored.select("order_id", "data_split", "is_cancelled", "cancel_probability")
