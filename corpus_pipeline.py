"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory with the labeled documents used to train the stage's model. Every stage except the last returns rows of
``docs`` with all columns unchanged, regardless of their names. Null text is treated as empty, and empty input
produces empty output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clicksieve.llm.corpus import read_documents, store
from clicksieve.llm.exact_duplicates import drop_exact_duplicates
from clicksieve.llm.jobs import (
    MIXTURE,
    TOXICITY_THRESHOLD,
    compute_mixture_rates,
    build_packing_plan,
    fit_toxicity_chain,
)
from clicksieve.llm.mixing import resample
from clicksieve.llm.near_duplicates import drop_near_duplicates
from clicksieve.llm.toxicity import drop_flagged

# Upsampling would undo the two deduplication stages, so reach the target weights with minimal downsampling instead.
MIXTURE_WITHOUT_UPSAMPLING = replace(MIXTURE, budget=None, max_rate=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Each row is classified on its text alone."""
    return drop_flagged(
        docs, fit_toxicity_chain(spark, sf_dir), ["toxic"], TOXICITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row per id and drop rows with a null id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Keep one row per id and drop rows with a null id."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample documents to match the target domain weights, sampling each id at most once."""
    return resample(
        docs, compute_mixture_rates(docs, sf_dir, MIXTURE_WITHOUT_UPSAMPLING)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into training sequences. Return one row per document chunk."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to shared storage as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
