"""Predict churn and campaign uplift from a customer's first-day activity."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, log1p, when

from keeplake.functions.risk import (
    STREAM_RULES,
    cancelled_share,
    experiment_group,
    is_treated,
)
from keeplake.functions.times import MINUTE, WEEK, at
from keeplake.functions.values import first_matching_label, as_indicator
from keeplake.jobs import job
from keeplake.models.learning import (
    OPEN,
    TEST,
    TRAIN,
    evaluate_classifiers,
    fit_classifier,
    in_split,
    membership_level_features,
    publish_metrics,
    with_probability,
)
from keeplake.operators.first_day import RETURN_HORIZON, aggregate_first_day_metrics
from keeplake.plans.retention.experiment import compare_return_rates
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables
from keeplake.timeline import LOG_END


def first_day_features(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's membership level, sign-up time and first-day metrics.

    Customers without a first-day order are excluded.
    """
    metrics = aggregate_first_day_metrics(customers, orders).drop(
        "avg_order_value", "total_spent"
    )
    profiles = customers.select("customer_id", "membership_level", "created_at")
    return profiles.join(metrics, "customer_id")


def churn_examples(customers: DataFrame, orders: DataFrame, now: datetime) -> DataFrame:
    """Return ``first_day_features`` with a ``churned`` label and a ``data_split`` by sign-up time.

    Customers still within the return horizon are in the open split and have a null label. The
    preceding week of sign-ups is held out for testing.
    """
    label_cutoff = now - RETURN_HORIZON
    signup = col("created_at")
    split = first_matching_label(
        {
            TRAIN: signup < at(label_cutoff - WEEK),
            TEST: signup < at(label_cutoff),
            OPEN: lit(True),
        }
    )
    return materialize(
        first_day_features(customers, orders)
        .withColumn("data_split", split)
        .withColumn("churned", when(~in_split(OPEN), ~col("returned")))
        .drop("returned")
    )


@dataclass(frozen=True)
class ChurnModel:
    """A logistic regression on customer attributes and first-day order metrics."""

    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame) -> ChurnModel:
        return cls(
            fit_classifier(
                examples.filter(in_split(TRAIN)), _features(), col("churned")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        return cls(LogisticRegressionModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        self.classifier.write().overwrite().save(path)

    def predict(self, features_df: DataFrame) -> DataFrame:
        return with_probability(
            features_df, self.classifier, _features(), "churn_probability"
        )

    def score(self, customers: DataFrame, orders: DataFrame) -> DataFrame:
        """Return ``first_day_features`` with each customer's ``churn_probability``."""
        return self.predict(first_day_features(customers, orders).drop("returned"))


def uplift(examples: DataFrame) -> tuple[LogisticRegressionModel, DataFrame]:
    """Estimate each at-risk customer's probability of returning with and without the campaign.

    Only at-risk customers in the treatment group received the campaign. A single regression is
    fitted on all training customers, and learns the treatment effect from interaction terms that
    apply only to that small exposed group.
    """

    def build_features(exposed: Column) -> list[Column]:
        modifiers = [
            lit(1),
            cancelled_share(),
            1 / col("total_orders"),
            *membership_level_features(),
        ]
        return [
            *_features(),
            *(as_indicator(exposed) * modifier for modifier in modifiers),
        ]

    at_risk = STREAM_RULES.at_risk_on_last_order()
    train_df = examples.filter(in_split(TRAIN))
    model = fit_classifier(
        train_df, build_features(at_risk & is_treated()), ~col("churned")
    )
    scored = examples.filter(at_risk)
    for output_col, exposed in (
        ("return_if_left", False),
        ("return_if_contacted", True),
    ):
        scored = with_probability(
            scored, model, build_features(lit(exposed)), output_col
        )
    treatment_effect = col("return_if_contacted") - col("return_if_left")
    return model, scored.select(
        "customer_id",
        experiment_group().alias("test_group"),
        "data_split",
        (~col("churned")).alias("returned"),
        "return_if_left",
        "return_if_contacted",
        treatment_effect.alias("uplift"),
        (treatment_effect > 0).alias("worth_contacting"),
    )


def _features() -> list[Column]:
    """Return the features, all bounded so that customers with thousands of orders aren't outliers."""
    return [
        cancelled_share(),
        as_indicator(cancelled_share() == 1),
        1 / col("total_orders"),
        1 / (1 + col("unique_products")),
        log1p(STREAM_RULES.span(MINUTE)),
        as_indicator(STREAM_RULES.at_risk_on_last_order()),
        *membership_level_features(),
    ]


@job
def churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a churn model, and evaluate it against the rule-based baseline."""
    output_dir = resolve_output_folder(spark, output)
    examples = churn_examples(*tables.read_shop_tables(spark, data_dir), now)
    model = ChurnModel.fit(examples)
    model.save(f"{output_dir}/model")

    scored = model.predict(examples)
    flagged = STREAM_RULES.at_risk_on_last_order()
    churned = as_indicator("churned")
    base_rate, flagged_rate, unflagged_rate = (
        examples.filter(in_split(TRAIN))
        .agg(avg(churned), avg(when(flagged, churned)), avg(when(~flagged, churned)))
        .first()
    )
    scorers = {
        "model": col("churn_probability"),
        "rules": coalesce(
            when(flagged, flagged_rate).otherwise(unflagged_rate), lit(base_rate)
        ),
        "constant": lit(base_rate),
    }
    test_df = scored.filter(in_split(TEST))
    publish_metrics(evaluate_classifiers(test_df, scored.churned, scorers), output_dir)
    return scored.select("customer_id", "data_split", "churned", "churn_probability")


@job
def campaign_uplift_model(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    output: str | None = None,
) -> DataFrame:
    """Estimate campaign uplift for at-risk customers, and evaluate it on a later holdout week."""
    output_dir = resolve_output_folder(spark, output)
    model, scored = uplift(
        churn_examples(*tables.read_shop_tables(spark, data_dir), now)
    )
    model.write().overwrite().save(f"{output_dir}/model")
    publish_metrics(
        compare_return_rates(scored.filter(in_split(TEST)), by=["worth_contacting"]),
        output_dir,
    )
    return scored
