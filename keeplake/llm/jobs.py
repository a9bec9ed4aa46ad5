"""Jobs that run the operators on tables in a data directory, configured by keyword arguments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from keeplake.llm.corpus import read_table
from keeplake.llm.decontamination import OverlapRule, contamination_report
from keeplake.llm.kneser_ney import KneserNeyModel
from keeplake.llm.language_id import LanguageModel
from keeplake.llm.mentions import BASE_KINDS
from keeplake.llm.near_duplicates import near_duplicate_groups
from keeplake.llm.odd_sketches import SimilarityConfig
from keeplake.llm.packing import pack_sequences
from keeplake.llm.partial_matching import partial_match_scores, unigram_scores
from keeplake.llm.personal_data import BootstrapConfig, personal_data_spans, with_spans
from keeplake.llm.quality import assess_quality, sample_trusted_documents
from keeplake.llm.repeated_passages import remove_repeated_passages
from keeplake.llm.similar_vectors import similar_vector_groups
from keeplake.llm.token_counts import token_lengths


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: SimilarityConfig = SimilarityConfig(shingle_words=2),
) -> DataFrame:
    """Cluster documents that share most of their word bigrams, including transitive matches."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), similarity)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = LanguageModel.fit(documents.filter(~col("held_out")))
    return model.identify(documents.select("doc_id", "held_out", "text")).drop("text")


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Remove all long duplicate passages and return a SHA-256 digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"), window)
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, *, min_cosine: float = 0.93
) -> DataFrame:
    """Cluster embeddings within each label by cosine similarity, including transitive matches."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"), min_cosine)


def personal_data_report(
    spark: SparkSession,
    data_dir: str,
    *,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Count each document's PII spans by base kind and list all detected spans."""
    documents = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_spans(
        documents, personal_data_spans(documents, settings=bootstrap)
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Report which benchmark items each document overlaps, and at which word positions."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return contamination_report(documents, benchmark, rule)


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 4
) -> DataFrame:
    """Score all documents with partial matching and unigram models, holding out one seventh."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    scores = unigram_scores(documents, ~held_out).join(
        partial_match_scores(documents, ~held_out, order), "doc_id"
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_symbols",
    )
    return scores.select("doc_id", held_out.alias("held_out"), *metric_columns)


def packed_sequences(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        token_lengths(read_table(spark, data_dir, "documents"), vocabulary)
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, kept_share: float = 0.9
) -> DataFrame:
    """Assess quality by perplexity under a trigram model trained on documents labelled good."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = KneserNeyModel.fit(sample_trusted_documents(documents, labels))
    return assess_quality(documents, model, kept_share)


JOBS = (
    near_duplicate_documents,
    document_languages,
    repeated_passage_removal,
    near_duplicate_embeddings,
    personal_data_report,
    benchmark_contamination,
    language_model_scores,
    packed_sequences,
    document_quality,
)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
