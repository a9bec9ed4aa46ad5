"""Shared helpers for classifier training, scoring and evaluation."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    lower,
    trim,
    try_divide,
    when,
)

from keeplake.functions.values import as_indicator, explode_records
from keeplake.reporting import log_preview
from keeplake.schemas import MEMBERSHIP_LEVELS
from keeplake.sinks.plain import overwrite_table

TRAIN, TEST, OPEN = "train", "test", "open"

# Number of score bins used to compute the area under the ROC curve.
_SCORE_BINS = 10_000

# Log loss clips probabilities to at least this far from 0 and 1.
_PROBABILITY_EPSILON = 1e-15


def in_split(name: str) -> Column:
    return col("data_split") == name


def as_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into a vector, replacing nulls with 0."""
    return array_to_vector(array(*map(_as_double, features)))


def linear_score(
    model: LogisticRegressionModel | LinearRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the linear predictor as a column expression, to avoid building a vector per row."""
    weighted = map(
        operator.mul, map(_as_double, features), model.coefficients.toArray().tolist()
    )
    return sum(weighted, lit(model.intercept))


def membership_level_features() -> list[Column]:
    """One-hot encode the paid membership levels, ignoring case and surrounding spaces."""
    level = lower(trim("membership_level"))
    return [as_indicator(level == name) for name in MEMBERSHIP_LEVELS[1:]]


def fit_classifier(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a lightly regularised logistic regression for a boolean label on all rows of ``df``."""
    examples = df.select(as_vector(features), label.cast("double")).toDF(
        "features", "label"
    )
    if examples.isEmpty():
        raise ValueError("there are no training rows; choose a later cutoff")
    return LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(examples)


def with_probability(
    df: DataFrame,
    model: LogisticRegressionModel,
    features: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add the predicted probability as ``output_col``; ``features`` must match those in training."""
    return df.withColumn(output_col, 1 / (1 + exp(-linear_score(model, features))))


def evaluate_classifiers(
    df: DataFrame, label: Column, scorers: Mapping[str, Column]
) -> DataFrame:
    """Compute ROC AUC and log loss for each scorer's predicted probabilities.

    Scores are aggregated into a fixed number of bins to avoid sorting the input rows.
    """
    scores = explode_records(
        *({"scorer": n, "score": s.cast("double")} for n, s in scorers.items())
    )
    true_class_prob = when(col("label"), col("score")).otherwise(1 - col("score"))
    bins = (
        df.select(label.alias("label"), scores)
        .groupBy("scorer", floor(col("score") * _SCORE_BINS).alias("step"))
        .agg(
            count_if("label").alias("positives"),
            count_if(~col("label")).alias("negatives"),
            F.sum(-log(greatest(true_class_prob, lit(_PROBABILITY_EPSILON)))).alias(
                "loss"
            ),
        )
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("scorer").orderBy("step")
    )
    n_rows = F.sum("positives") + F.sum("negatives")
    return (
        bins.withColumn(
            "wins", col("positives") * (cumulative_negatives - col("negatives") / 2)
        )
        .groupBy("scorer")
        .agg(
            n_rows.alias("test_rows"),
            try_divide(
                try_divide(F.sum("wins"), F.sum("positives")), F.sum("negatives")
            ).alias("area_under_roc"),
            (F.sum("loss") / n_rows).alias("log_loss"),
        )
    )


def publish_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write the evaluation metrics alongside the model and log a preview."""
    log_preview(
        "model quality", overwrite_table(metrics, f"{output_dir}/quality"), limit=10
    )


def _as_double(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))
