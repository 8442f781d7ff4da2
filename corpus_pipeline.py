"""Corpus pipeline: language filtering, line and near deduplication, decontamination, tokenization.

Each stage consumes the previous stage's output, and all but the last return documents. In every
stage, texts are never truncated, null ids sort first, and empty input produces empty output.
Extra columns, regardless of name, pass through the filter stages unchanged and are dropped during
tokenization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from shelfscout.llm.bpe import ByteLevelBpe
from shelfscout.llm.decontamination import drop_contaminated
from shelfscout.llm.language_id import filter_by_language_score, train_language_model
from shelfscout.llm.line_dedup import drop_duplicate_lines
from shelfscout.llm.near_dedup import drop_near_duplicates
from shelfscout.llm.pieces import resolve_tokenizer_path
from shelfscout.llm.queries import BYTE_VOCABULARY, read_table
from shelfscout.llm.workspace import Workspace, materialize

# Minimum fraction of its text that a document must retain after line deduplication.
MIN_RETAINED_TEXT_RATIO = 1 / 3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop low-confidence documents.

    Also drops texts that are null, empty, contain no letters or tie between two languages. Rows
    with a null ``lang`` are excluded from training. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that retain too little text.

    Those documents are duplicates that the next stage could not detect from the remaining text.
    The first occurrence of each line (by lowest id) is kept. Null and empty texts are kept, and
    duplicate rows count as one document.
    """
    deduped_df = drop_duplicate_lines(docs, min_left=MIN_RETAINED_TEXT_RATIO)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Duplicate rows collapse to one. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 hash of the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are encoded separately.
    """
    tokenizer = ByteLevelBpe(spark, resolve_tokenizer_path(BYTE_VOCABULARY))
    encoded_df = tokenizer.encode(docs, round_trip=True)
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in filter_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
