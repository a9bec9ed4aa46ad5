"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from keeplake.llm.corpus import read_table
from keeplake.llm.decontamination import drop_contaminated
from keeplake.llm.language_id import LanguageModel
from keeplake.llm.near_duplicates import drop_near_duplicates
from keeplake.llm.odd_sketches import SimilarityConfig
from keeplake.llm.packing import pack_sequences
from keeplake.llm.personal_data import without_personal_data
from keeplake.llm.token_counts import token_lengths
from keeplake.session import build_session
from keeplake.sinks.plain import write_parquet
from keeplake.sinks.workspace import resolve_output_folder, scratch_scope

MAX_UNKNOWN_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose unknown-language probability exceeds ``MAX_UNKNOWN_SHARE``."""
    prediction = LanguageModel.fit(docs).prediction(col("text"))
    return docs.filter(prediction["unknown"] <= MAX_UNKNOWN_SHARE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return without_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_sequences(token_lengths(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``output``.

    Returns the packing plan. The texts it references are stored in the ``pii`` table.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            write_parquet(result_df, f"{output_dir}/{name}", mode="errorifexists")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data, options.output)
