"""Recommend products to offer in a retention message.

Customers are clustered by taste, and each is offered their cluster's most popular products that
they have not bought. Every step is linear in the number of purchases: no product or customer pairs
are generated, and no customer is scored against the whole catalogue.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from keeplake.functions.risk import is_cancelled
from keeplake.functions.values import explode_records
from keeplake.jobs import job
from keeplake.operators.figures import filter_created_before
from keeplake.operators.ordered import with_window_columns, sum_before
from keeplake.operators.skew import lookup_join
from keeplake.sinks.plain import overwrite_table
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables
from keeplake.timeline import LOG_START


def count_purchases(orders: DataFrame) -> DataFrame:
    """Count non-cancelled orders per customer and product, as ``times``."""
    valid_orders = orders.filter(~is_cancelled()).dropna(
        subset=["product", "created_at"]
    )
    return valid_orders.groupBy("customer_id", "product").agg(count("*").alias("times"))


def assign_taste_clusters(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each customer's cluster label (``taste``) and distinct product count (``own``).

    Runs one iteration of label propagation. Each customer is first labelled with their most popular
    product, each product takes the weighted most common label among its buyers, and each customer
    then takes the most common label among their purchases.
    """
    seed_labels = materialize(
        lookup_join(purchases, popularity, "product")
        .groupBy("customer_id")
        .agg(
            F.max(struct("buyers", "product")).product.alias("taste"),
            count("*").alias("own"),
        )
    )
    # Buyers of many products carry little signal about each one; single-product buyers carry none.
    weight = when(col("own") > 1, 1 / col("own")).otherwise(0.0).cast("decimal(12, 9)")
    votes = lookup_join(purchases, seed_labels, "customer_id").withColumn(
        "weight", weight
    )
    product_labels = materialize(_most_common_taste(votes, "product").drop("own"))
    votes = lookup_join(purchases, product_labels, "product").withColumn(
        "weight", col("times")
    )
    return _most_common_taste(votes, "customer_id")


def rank_products(
    purchases: DataFrame, clusters: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank products per cluster and globally, with a zero-based ``place`` within each ``chart``.

    A product's cluster score is 1 plus its weight in that cluster. Global scores are below 1.
    """
    # Decimal sums are order-independent, which keeps the ranking deterministic across runs.
    weight = (1 / sqrt("own")).cast("decimal(12, 9)")
    by_cluster = (
        lookup_join(purchases, clusters, "customer_id")
        .groupBy(struct("taste").alias("chart"), "product")
        .agg((1 + F.sum(weight)).cast("double").alias("score"))
    )
    overall = popularity.select(
        _global_ranking_key(), "product", col("buyers") / (1 + col("buyers"))
    )
    scored = materialize(by_cluster.union(overall)).withColumn("descent", -col("score"))
    return with_window_columns(
        scored, ["chart"], ["descent", "product"], {"place": sum_before(lit(1))}
    )


def generate_candidates(
    clusters: DataFrame, rankings: DataFrame, offers: int
) -> DataFrame:
    """Return each customer's top cluster products, adding global ones if there may be too few.

    The best unpurchased products are always within a ranking's top ``own + offers`` positions, so
    truncating there never drops a better candidate.
    """
    top_k = col("own") + offers
    lengths = rankings.groupBy(col("chart.taste").alias("taste")).agg(
        count("*").alias("length")
    )
    fallback_key = when(col("length") < top_k, _global_ranking_key())
    candidate_ranks = (
        lookup_join(clusters, materialize(lengths), "taste")
        .select(
            "*", explode_records({"chart": struct("taste")}, {"chart": fallback_key})
        )
        .dropna(subset="chart")
        .select(
            "customer_id", "chart", explode(sequence(lit(0), top_k - 1)).alias("place")
        )
    )
    return lookup_join(candidate_ranks, rankings, ["chart", "place"])


def recommend_products(purchases: DataFrame, offers: int) -> DataFrame:
    """Return up to ``offers`` unpurchased products per customer, ranked by descending score."""
    purchases = materialize(purchases)
    popularity = materialize(
        purchases.groupBy("product").agg(count("*").alias("buyers"))
    )
    clusters = materialize(assign_taste_clusters(purchases, popularity))
    rankings = materialize(rank_products(purchases, clusters, popularity))
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product")
    return (
        generate_candidates(clusters, rankings, offers)
        .select("customer_id", "product", "score")
        .unionByName(purchases, allowMissingColumns=True)
        # One shuffle serves the groupBy and window; a customer has at most three rows per product.
        .repartition("customer_id")
        .groupBy("customer_id", "product")
        .agg(F.max("score").alias("score"), F.max("times").alias("times"))
        .filter(col("times").isNull())
        .withColumn("offer_rank", row_number().over(rank_window))
        .select("customer_id", "offer_rank", "product", "score")
        .filter(col("offer_rank") <= offers)
    )


def _global_ranking_key() -> Column:
    """Return the global ranking's join key: a null wrapped in a struct so that it still matches."""
    return struct(lit(None).cast("string").alias("taste"))


def _most_common_taste(votes: DataFrame, group_col: str) -> DataFrame:
    return (
        votes.groupBy(group_col, "taste")
        .agg(F.sum("weight").alias("weight"), count("*").alias("own"))
        .groupBy(group_col)
        .agg(
            F.max(struct("weight", "taste")).taste.alias("taste"),
            F.sum("own").alias("own"),
        )
    )


@job
def campaign_product_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = LOG_START,
    offers: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Generate and save product offers for each customer from purchases before the cutoff."""
    purchases = count_purchases(
        filter_created_before(tables.shop_orders(spark, data_dir), cutoff)
    )
    return overwrite_table(
        recommend_products(purchases, offers),
        f"{resolve_output_folder(spark, output)}/offers",
    )
