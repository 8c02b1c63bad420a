"""Queries that run the corpus operators with production settings on full tables in a folder."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import named_columns
from skyledger.llm import bpe, mixing, quality, warc
from skyledger.llm.columns import text_or_empty
from skyledger.llm.exact_duplicates import mark_exact_duplicates
from skyledger.llm.html_text import extract_text
from skyledger.llm.identifiers import PII_RULES
from skyledger.llm.language_model import score_texts
from skyledger.llm.near_duplicates import classify_near_duplicates
from skyledger.llm.personal_data import find_personal_data
from skyledger.operators.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_MIX = mixing.MixConfig(total_share=1.5, max_copies=2)
TOKENIZER_FILE = "word_bpe_49k.json"

_IS_HELD_OUT = "crc32(string(doc_id)) % 7 <=> 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> Path:
    """Return the path of the production tokenizer. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def tokenize_documents(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and the decoded text."""
    texts_df = documents.select("doc_id", "text")
    return bpe.encode_and_decode(texts_df, tokenizer_path(tokenizer_folder)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, normalize the archives, and read every record back by its offset."""
    scratch_folder = create_scratch_folder(spark, "web_archives")
    pages = read_table(spark, folder, "pages")
    archives_df = warc.write_archives(
        pages, scratch_folder / "streams", datetime.now(UTC)
    )
    normalized_df = warc.normalize_archives(archives_df, scratch_folder / "members")
    scratch_folder.discard("streams")
    return warc.describe_pages(warc.read_records(warc.read_index(normalized_df)))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the retained document's id."""
    documents = read_table(spark, folder, "documents")
    clusters_df = classify_near_duplicates(documents, keep=["doc_id"])
    return clusters_df.selectExpr("*", "doc_id <=> class_id AS kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "source"
    )
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.allocate_copies(documents, weights, TRAINING_MIX).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text and title of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "html")
    return extract_text(pages).select("page_id", "text", "title")


def _format_spans(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the pattern-based matches."""
    pii_df = find_personal_data(read_table(spark, folder, "documents"), keep=["doc_id"])
    count_exprs = {
        f"n_{rule.kind}": f"bigint(size(filter(spans, s -> s.kind = '{rule.kind}')))"
        for rule in PII_RULES
    }
    pattern_spans = _format_spans("filter(spans, s -> s.evidence IS NULL)")
    return pii_df.select(
        "doc_id",
        *named_columns(
            **count_exprs,
            base_sha256=f"sha2({pattern_spans}, 256)",
            spans=_format_spans("spans"),
        ),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", F.expr(_IS_HELD_OUT)
    )
    return score_texts(
        documents, learn_from=~F.col("held_out"), keep=["doc_id", "held_out"]
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, language profile distances and ``kept`` flag."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    results_df = quality.evaluate_quality(documents)
    return results_df.select(
        "doc_id", *quality.BASE_METRIC_COLUMNS, *quality.QUALITY_RESULT_COLUMNS
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the retained document."""
    documents = read_table(spark, folder, "documents")
    hashed_df = documents.withColumn("text_sha256", F.sha2(text_or_empty("text"), 256))
    marked_df = mark_exact_duplicates(hashed_df, keep=["doc_id", "text_sha256"])
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, folder, "documents")).drop("packed_ids")
