"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. Results are written as Parquet to shared storage
and read back, so losing an executor recomputes part of one stage at most. Handling of nulls, ties,
duplicate rows and empty input is documented on the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import mixing
from skyledger.llm.exact_duplicates import drop_exact_duplicates
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.queries import (
    SOURCE_WEIGHTS,
    TRAINING_MIX,
    read_table,
    tokenize_documents,
)
from skyledger.operators.scratch import ScratchSpace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or inconsistent with their language."""
    return drop_low_quality(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; repeated documents keep their id."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark, "corpus_stages") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
