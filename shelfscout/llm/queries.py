"""Queries that run each corpus operator against a directory of Parquet tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfscout.llm import corpus
from shelfscout.llm.bpe import ByteLevelBpe
from shelfscout.llm.decontamination import detect_contamination
from shelfscout.llm.exact_dedup import find_exact_duplicates
from shelfscout.llm.language_id import identify_languages, train_language_model
from shelfscout.llm.license_scan import BASE_NOTICES, scan_licenses
from shelfscout.llm.line_dedup import deduplicate_lines
from shelfscout.llm.near_dedup import near_duplicates
from shelfscout.llm.pieces import resolve_tokenizer_path
from shelfscout.llm.secret_scan import BASE_PATTERNS, scan_secrets
from shelfscout.llm.substring_dedup import remove_repeated_substrings
from shelfscout.llm.token_files import read_token_files, write_token_files
from shelfscout.llm.warc import read_archive, write_archive
from shelfscout.llm.workspace import materialize
from shelfscout.scaling.scratch import new_scratch_path
from shelfscout.scaling.skew import lookup

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# DuckDB SQL equivalent of ``exact_dedup``.
EXACT_DEDUP_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM folded
WINDOW equal AS (PARTITION BY content)
"""

# DuckDB SQL equivalent of the ``license_scan`` columns determined by the three base notices.
BASE_NOTICES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS line
    FROM documents
), placed AS (
    SELECT line, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), labelled AS (
    SELECT line, place, CASE
        WHEN [word, lead(word) OVER text] = ['cc', 'by'] THEN 'cc-by'
        ELSE CASE concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text)
            WHEN 'general public license' THEN 'gpl'
            WHEN 'all rights reserved' THEN 'reserved' END END AS label
    FROM placed
    WINDOW text AS (PARTITION BY line ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN labelled USING (line)
GROUP BY line, doc_id
"""


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``, such as ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_exact_duplicates(_read_documents(spark, sf_dir), keep="largest")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated anywhere in the corpus and report per-document stats."""
    return remove_repeated_substrings(
        _read_documents(spark, sf_dir), min_length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    tokenizer = ByteLevelBpe(spark, resolve_tokenizer_path(BYTE_VOCABULARY))
    return tokenizer.encode(_read_documents(spark, sf_dir), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, and locate each document in the files."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, sf_dir),
        output_dir,
        resolve_tokenizer_path(WORD_VOCABULARY),
        end_id=1,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC, read them back, and resolve each revisit record to its original."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(read_table(spark, sf_dir, "pages"), archive_dir, datetime.now(UTC))
    records = materialize(
        read_archive(spark, archive_dir)
        .withColumn("size", length("payload").cast("bigint"))
        .drop("url", "payload")
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "size AS original_size"
    )
    keyed_records = records.withColumn(
        "original_id", coalesce("original_id", "record_id")
    )
    return lookup(keyed_records, responses, ["original_id"]).selectExpr(
        "page_id",
        "original_size AS payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', refers_to, NULL) AS refers_to",
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report credential counts and spans for each document without exposing the values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents that share at least 85% of their three-word shingles."""
    return near_duplicates(
        _read_documents(spark, sf_dir), shingle_words=3, threshold=0.85
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = (crc32(corpus.doc_id().cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line from each document."""
    return deduplicate_lines(_read_documents(spark, sf_dir))


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the benchmark items that have leaked into each document."""
    return detect_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the licences it mentions and classify its usage restrictions."""

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(flatten(findings["labels"]))), ",")

    base_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*BASE_NOTICES)
    )
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("bigint").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(col("findings")).alias("labels"),
        "score",
        "category",
        "licence",
    )
