"""Quality filtering by perplexity under a model of trusted text, with per-language thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    log10,
    octet_length,
    struct,
    when,
    xxhash64,
)

from keeplake.llm.corpus import select_documents_with_id
from keeplake.llm.kneser_ney import KneserNeyModel
from keeplake.operators.ordered import with_window_columns, sum_before
from keeplake.operators.skew import lookup_join
from keeplake.sinks.workspace import materialize

# Quantiles are exact for perplexities rounded up to a grid with this many steps per power of ten.
_STEPS_PER_DECADE = 1000


def sample_trusted_documents(
    documents: DataFrame, labels: DataFrame, max_bytes: int = 12 << 20
) -> DataFrame:
    """Sample up to ``max_bytes`` of full texts from documents whose ``quality`` labels are all 1.

    Texts are deduplicated and sampled in hash order, which preserves the language distribution.
    Null labels, ids and texts are ignored.
    """
    trusted_docs = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
        .filter("worst = 1")
    )
    texts = select_documents_with_id(documents).filter(col("text").isNotNull())
    texts = texts.withColumn("hash", xxhash64("text"))
    sizes = materialize(
        texts.select("doc_id", "hash", octet_length("text").alias("size"))
        .join(trusted_docs, "doc_id", "semi")
        .filter(col("size") <= max_bytes)
        .select(lit(0).alias("all"), "hash", "size")
        .distinct()
    )
    running_totals = with_window_columns(
        sizes, ["all"], ["hash"], {"before": sum_before("size")}
    )
    sampled_hashes = materialize(
        running_totals.filter(col("before") + col("size") <= max_bytes).select("hash")
    )
    return lookup_join(texts, sampled_hashes, "hash", "semi").select("text").distinct()


def assess_quality(
    documents: DataFrame, model: KneserNeyModel, kept_share: float = 0.9
) -> DataFrame:
    """Rank each document (``doc_id``, ``text``, ``lang``) by perplexity within its language.

    Returns one row per id with ``lang``, ``n_tokens``, ``perplexity``, the language's ``threshold``
    (its ``kept_share`` quantile), a ``kept`` flag, and the document's tercile within the language
    as ``tier``: head, middle or tail. Documents that tie at the threshold are all kept.

    Documents with a null language form their own group. A text that is null or has no words gets a
    perplexity, but is never kept, has no tier and does not affect thresholds. Rows with a null id
    are dropped; rows that share an id count as one document, with the language that sorts first.
    Other columns are ignored.
    """
    if not 0 < kept_share <= 1:
        raise ValueError("the share to keep must be over 0 and at most 1")
    languages = (
        select_documents_with_id(documents, "lang")
        .groupBy("doc_id")
        .agg(F.min("lang").alias("lang"))
    )
    # Round first so floating-point summation order cannot put identical texts in different buckets.
    bucket = ceil(F.round(log10("perplexity") * _STEPS_PER_DECADE, 6))
    scored = materialize(
        model.score(documents)
        .join(languages, "doc_id")
        .withColumn("step", when(col("n_tokens") > 1, bucket))
        .withColumn("language", struct("lang"))
    )

    # The window runs over a histogram, so it has one row per bucket regardless of document count.
    language_window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(language_window.orderBy("step")) / F.sum(
        "count"
    ).over(language_window)

    def quantile(probability: float, name: str) -> Column:
        return F.min(when(col("share") >= probability, col("step"))).alias(name)

    thresholds = (
        scored.filter(col("step").isNotNull())
        .groupBy("language", "step")
        .count()
        .withColumn("share", cumulative_share)
        .groupBy("language")
        .agg(
            quantile(1 / 3, "head"),
            quantile(2 / 3, "middle"),
            quantile(kept_share, "limit"),
        )
    )
    bucket = col("step")
    tier = when(bucket <= col("head"), "head").when(bucket <= col("middle"), "middle")
    return lookup_join(scored, materialize(thresholds), "language", "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        F.pow(lit(10.0), col("limit") / _STEPS_PER_DECADE).alias("threshold"),
        coalesce(bucket <= col("limit"), lit(False)).alias("kept"),
        tier.when(bucket.isNotNull(), "tail").alias("tier"),
    )
