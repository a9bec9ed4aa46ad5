"""Evaluate the models on held-out data, using independently implemented metrics."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import collect_list, sort_array, struct

from keeplake.expected import expected_sql
from keeplake.functions.times import DAY, HOUR, MINUTE
from keeplake.models.cancellation import (
    CancellationModel,
    order_cancel_model,
    with_history,
)
from keeplake.models.churn import ChurnModel, campaign_uplift_model, churn_model
from keeplake.models.offers import campaign_product_offers
from keeplake.models.segments import customer_segments, with_segment
from keeplake.models.spend import customer_spend_model, weekly_spend, with_forecast
from keeplake.operators.figures import filter_created_before, filter_recent
from keeplake.schemas import ORDERS
from keeplake.sources import tables
from keeplake.streaming.scoring import ModelScoring, stream_churn_scoring
from keeplake.timeline import LOG_END, LOG_START
from tests.awkward_shop import customer, order
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    frame,
    split_log,
    records,
    run_sql,
    utc,
    write_shop,
)

parametrize_shop_sizes = pytest.mark.parametrize("size", ["shop", "large_shop"])


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    """Run a model job once per data directory, caching its result and output directory."""

    @cache
    def fit(job, data_dir):
        output_dir = str(tmp_path_factory.mktemp(job.__name__))
        return job(spark, data_dir, output=output_dir), output_dir

    return fit


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(
        np.where(labels.astype(bool), probabilities, 1 - probabilities)
    ).mean()


@pytest.mark.parametrize(("size", "least_area"), [("shop", 0.55), ("large_shop", 0.62)])
def test_churn_model_meets_minimum_auc_on_holdout_week(
    request, fitted, size, least_area
):
    scored = fitted(churn_model, request.getfixturevalue(size))[0].toPandas()
    test = scored[scored.data_split == "test"]
    assert scored.churn_probability.between(0, 1).all()
    assert area_under_roc(test.churned, test.churn_probability) >= least_area


def test_churn_model_beats_constant_baseline_and_reports_correct_metrics(
    fitted, large_shop
):
    result_df, output_dir = fitted(churn_model, large_shop)
    splits = dict(list(result_df.toPandas().groupby("data_split")))
    labels = splits["test"].churned
    probabilities = splits["test"].churn_probability
    assert log_loss(labels, probabilities) < log_loss(
        labels, splits["train"].churned.mean()
    )

    metrics = pd.read_parquet(f"{output_dir}/quality").set_index("scorer")
    auc = area_under_roc(labels, probabilities)
    assert metrics.area_under_roc["rules"] < metrics.area_under_roc["model"]
    assert metrics.area_under_roc["model"] == pytest.approx(auc, abs=1e-3)
    assert metrics.log_loss["model"] == pytest.approx(log_loss(labels, probabilities))


def test_streaming_churn_scores_match_batch_scores(
    spark, fitted, shop, awkward_shop, log
):
    model_path = f"{fitted(churn_model, shop)[1]}/model"
    for batch in split_log(awkward_shop, parts=2, shuffled=True):
        log.send(batch)
        stream = ModelScoring(
            spark, f"{log.folder}-scores", model=model_path, now=LOG_END
        )
        stream_scores_df = stream.catch_up(log.source)

    assert_matches_reference_sql(stream_scores_df, stream_churn_scoring, awkward_shop)
    customers_df, orders_df = (
        table.read().select(e.columns) for e, table in stream.live.items()
    )
    batch_scores_df = ChurnModel.load(spark, model_path).score(
        filter_recent(customers_df, LOG_END), orders_df
    )
    assert_same_rows(stream_scores_df, batch_scores_df.select(stream_scores_df.columns))
    assert all(0 <= row["churn_probability"] <= 1 for row in records(stream_scores_df))


def test_uplift_model_recovers_known_treatment_effect(spark, tmp_path):
    # Synthetic data where every customer is at risk and the campaign affects only elite members.
    customers, orders = [], []
    for customer_id in range(800):
        level = "elite" if customer_id % 4 < 2 else "free"
        signup_time = utc("2025-02-10") if customer_id < 600 else utc("2025-02-17")
        customers.append(customer(customer_id, signup_time, membership_level=level))
        is_retained = customer_id % 5 == 0 or (
            customer_id % 2 == 1 and level == "elite"
        )
        for delay in (MINUTE, HOUR, 2 * DAY)[: 2 + is_retained]:
            orders.append(
                order(
                    len(orders),
                    customer_id,
                    signup_time + delay,
                    description="cancelled",
                )
            )
    data_dir = write_shop(tmp_path, shop_customers=customers, shop_orders=orders)

    scored = (
        campaign_uplift_model(spark, data_dir).where("data_split = 'test'").toPandas()
    )
    is_elite = scored.customer_id % 4 < 2
    assert len(scored) == 200
    assert scored.uplift[is_elite].min() > 0.6
    assert scored.uplift[~is_elite].abs().max() < 0.1


@parametrize_shop_sizes
def test_cancellation_model_beats_product_cancel_rate_baseline(request, fitted, size):
    data_dir = request.getfixturevalue(size)
    products = pd.read_parquet(
        f"{data_dir}/shop_orders.parquet", columns=["order_id", "product"]
    )
    scored = fitted(order_cancel_model, data_dir)[0].toPandas().merge(products)
    train, test = (scored[scored.data_split == name] for name in ("train", "test"))
    cancel_rates = train.groupby("product").is_cancelled.mean()
    baseline = test["product"].map(cancel_rates).fillna(train.is_cancelled.mean())

    assert scored.cancel_probability.between(0, 1).all()
    labels = test.is_cancelled
    assert area_under_roc(labels, test.cancel_probability) > area_under_roc(
        labels, baseline
    )


def test_saved_cancellation_model_reproduces_predictions_without_future_orders(
    spark, fitted, shop
):
    result_df, output_dir = fitted(order_cancel_model, shop)
    history_df = with_history(
        filter_created_before(tables.shop_orders(spark, shop), LOG_START + DAY)
    )
    rescored_df = CancellationModel.load(spark, f"{output_dir}/model").predict(
        history_df
    )
    columns = ("order_id", "cancel_probability")
    assert_same_rows(
        rescored_df.select(*columns),
        result_df.join(history_df, "order_id").select(*columns),
    )


def test_order_history_includes_only_strictly_earlier_orders(spark):
    timestamps = (LOG_START, LOG_START + HOUR, LOG_START + HOUR, LOG_START + DAY)
    orders = [
        order(order_id, 1, ts, description="cancelled")
        for order_id, ts in enumerate(timestamps)
    ]
    history_df = with_history(frame(spark, orders, ORDERS.schema)).orderBy("order_id")
    assert [row.earlier_cancelled for row in history_df.collect()] == [0, 1, 1, 3]


def test_order_history_is_correct_for_skewed_and_non_skewed_keys(spark, as_if_huge):
    customer_ids = [1] * 90 + [None] * 60 + [2] * 8
    orders = [
        order(
            n,
            customer_id,
            LOG_START + n // 3 * HOUR,
            description="cancelled" if n % 4 else "",
        )
        for n, customer_id in enumerate(customer_ids)
    ]
    history = with_history(frame(spark, orders, ORDERS.schema)).collect()
    assert sorted(row.order_id for row in history) == list(range(len(orders)))
    for row in history:
        prior_order_ids = [
            n
            for n in range(row.order_id // 3 * 3)
            if customer_ids[n] == row.customer_id
        ]
        assert row.earlier_orders == len(prior_order_ids)
        assert row.earlier_cancelled == sum(n % 4 > 0 for n in prior_order_ids)
        assert (row.last and row.last.order_id) == max(prior_order_ids, default=None)
        assert (row.first_time is None) == (not prior_order_ids)


@parametrize_shop_sizes
def test_spend_forecast_beats_last_week_and_mean_baselines(request, fitted, size):
    result_df, output_dir = fitted(customer_spend_model, request.getfixturevalue(size))
    log_spend = np.log1p(result_df.drop("customer_id").toPandas())
    mse = ((log_spend.predicted_spend - log_spend.next_week_spend) ** 2).mean(
        skipna=False
    )

    assert (log_spend.predicted_spend >= 0).all()
    assert mse < ((log_spend.last_week_spend - log_spend.next_week_spend) ** 2).mean()
    assert mse < log_spend.next_week_spend.var(ddof=0)
    assert pd.read_parquet(f"{output_dir}/quality").model_error[0] == pytest.approx(mse)


def test_saved_spend_model_reproduces_predictions_without_post_cutoff_data(
    spark, fitted, shop
):
    result_df, output_dir = fitted(customer_spend_model, shop)
    customers_df, orders_df = (
        filter_created_before(df, LOG_START)
        for df in tables.read_shop_tables(spark, shop)
    )
    model = LinearRegressionModel.load(f"{output_dir}/model")
    rescored_df = with_forecast(weekly_spend(customers_df, orders_df, LOG_START), model)
    columns = ("customer_id", "predicted_spend")
    assert_same_rows(rescored_df.select(*columns), result_df.select(*columns))


@pytest.mark.parametrize("size", ["tiny_shop", "shop", "large_shop"])
def test_segments_form_compact_clusters_and_match_saved_model(request, fitted, size):
    result_df, output_dir = fitted(customer_segments, request.getfixturevalue(size))
    customers = result_df.toPandas()
    features = np.log1p(customers[["total_orders", "unique_products", "spent"]])
    features["cancelled_share"] = customers.cancelled_share
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert distances[customers.index, customers.segment].sum() <= 0.4 * features.size
    saved_model = PipelineModel.load(f"{output_dir}/model")
    assert_same_rows(with_segment(result_df.drop("segment"), saved_model), result_df)


def get_early_and_later_purchases(data_dir):
    query = expected_sql(campaign_product_offers, "early_and_later_purchases")
    early_purchases = defaultdict(set)
    later_purchases = defaultdict(set)
    for row in run_sql(query, data_dir).to_pylist():
        (early_purchases if row["is_early"] else later_purchases)[
            row["customer_id"]
        ].add(row["product"])
    return early_purchases, later_purchases


def collect_offers_by_customer(offers_df):
    ranked_offers = sort_array(collect_list(struct("offer_rank", "product", "score")))
    return dict(offers_df.groupBy("customer_id").agg(ranked_offers).collect())


@pytest.mark.parametrize("size", ["awkward_shop", "shop"])
def test_offers_up_to_five_unpurchased_products_per_customer(request, fitted, size):
    data_dir = request.getfixturevalue(size)
    early_purchases, _ = get_early_and_later_purchases(data_dir)
    catalogue = set().union(*early_purchases.values())
    offers = collect_offers_by_customer(fitted(campaign_product_offers, data_dir)[0])

    assert set(offers) == {
        customer_id
        for customer_id, purchased in early_purchases.items()
        if purchased < catalogue
    }
    for customer_id, ranked_offers in offers.items():
        ranks, products, scores = zip(*ranked_offers)
        eligible = catalogue - early_purchases[customer_id]
        assert ranks == tuple(range(1, min(5, len(eligible)) + 1))
        assert len(eligible.intersection(products)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)


@parametrize_shop_sizes
def test_offer_hit_rate_beats_bestseller_baseline(request, fitted, size):
    data_dir = request.getfixturevalue(size)
    early_purchases, later_purchases = get_early_and_later_purchases(data_dir)
    buyer_counts = Counter(
        product for purchased in early_purchases.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    model_hits = baseline_hits = 0
    for customer_id, ranked_offers in collect_offers_by_customer(
        fitted(campaign_product_offers, data_dir)[0]
    ).items():
        baseline_offers = [
            product
            for product in bestsellers
            if product not in early_purchases[customer_id]
        ][:5]
        model_hits += any(
            offer.product in later_purchases[customer_id] for offer in ranked_offers
        )
        baseline_hits += any(
            product in later_purchases[customer_id] for product in baseline_offers
        )
    assert model_hits > baseline_hits
