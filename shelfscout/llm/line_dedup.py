"""Corpus-wide removal of exact and near-duplicate lines.

Each line gets a MinHash signature of its character shingles. LSH banding generates candidates,
exact Jaccard similarity verifies them, and union-find groups them into connected components. The
first line of each component is kept, ordered by document id and then by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    ltrim,
    make_valid_utf8,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfscout.llm import arrays, corpus, minhash
from shelfscout.llm.linking import (
    SHINGLES_PER_BLOCK,
    SimilarityConfig,
    find_cluster_representatives,
)
from shelfscout.llm.workspace import Workspace, materialize
from shelfscout.scaling.skew import keep_where

BLANK_CHARACTERS = " \t\r\f\v"

# Removing up to this many bytes from a short text counts as stripping boilerplate, e.g. a footer.
BOILERPLATE_BYTES = 250

SIGNATURE_SCHEMA = f"origin STRUCT<key: {corpus.KEY_TYPE}, line: INT>, digest BINARY, size BIGINT, bands BINARY"


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity and LSH settings for matching lines.

    Enough bands of ``band_rows`` bins are used to cap the false negative rate at ``miss_rate`` for
    a pair exactly at the threshold. With the defaults, the rate at similarity 0.9 is below 1e-6.
    """

    shingle_characters: int = 7
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 0.002
    block_shingles: int = SHINGLES_PER_BLOCK

    def comparable(self, line: str) -> str:
        """Lowercase a trimmed line and pad it so that it has at least one shingle."""
        return line.lower().ljust(self.shingle_characters, "\n")

    def shingles(self, line: str) -> set[str]:
        """Return the distinct shingles of length ``shingle_characters`` in a trimmed line."""
        return self._runs(self.comparable(line))

    def overlap(self, left: str, right: str) -> tuple[int, int]:
        """Return the intersection and union sizes of two trimmed lines' shingle sets.

        The common prefix and suffix, which make up most of a near duplicate, are shingled once.
        """
        left, right = self.comparable(left), self.comparable(right)
        margin = self.shingle_characters - 1
        left_codes = arrays.code_points(left)
        right_codes = arrays.code_points(right)
        prefix_len = arrays.common_prefix_length(left_codes, right_codes)
        suffix_len = arrays.common_prefix_length(
            left_codes[prefix_len:][::-1], right_codes[prefix_len:][::-1]
        )
        common = self._runs(left[:prefix_len])
        common |= self._runs(left[len(left) - suffix_len :])
        left_rest, right_rest = (
            self._runs(
                line[max(prefix_len - margin, 0) : len(line) - suffix_len + margin]
            )
            - common
            for line in (left, right)
        )
        n_shared = len(left_rest & right_rest)
        return (
            len(common) + n_shared,
            len(common) + len(left_rest) + len(right_rest) - n_shared,
        )

    def _runs(self, text: str) -> set[str]:
        width = self.shingle_characters
        return {text[start : start + width] for start in range(len(text) - width + 1)}


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(BLANK_CHARACTERS))


def _is_blank(line: Column) -> Column:
    # ltrim stops at the first non-blank character, whereas rtrim scans the whole line.
    return ltrim(line, lit(BLANK_CHARACTERS)) == ""


def _explode_non_blank_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the ``origin`` and trimmed ``text`` of each non-blank line."""
    for docs in arrays.split_batches_by_size(batches, "text", 1 << 22):
        doc_lines = pc.split_pattern(arrays.sanitize_utf8(docs["text"]), "\n")
        lines = pc.ascii_trim(doc_lines.flatten(), BLANK_CHARACTERS)
        non_blank_indices = np.flatnonzero(pc.binary_length(lines))
        doc_indices = doc_lines.value_parent_indices().to_numpy()[non_blank_indices]
        line_numbers = (
            non_blank_indices - doc_lines.offsets.to_numpy()[doc_indices]
        ).astype(np.int32)
        origins = pa.StructArray.from_arrays(
            [docs["key"].take(doc_indices), line_numbers], ["key", "line"]
        )
        yield pa.record_batch(
            {"origin": origins, "text": lines.take(non_blank_indices)}
        )


def _compute_signatures(
    matching: LineMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = matching.shingle_characters
    band_rows = matching.band_rows
    n_bands = minhash.required_band_count(
        matching.threshold, band_rows, matching.miss_rate
    )
    n_bins = n_bands * band_rows
    probe_table = minhash.build_probe_table(n_bins)
    for batch in arrays.split_batches_by_size(
        _explode_non_blank_lines(batches), "text", 1 << 17
    ):
        lines = list(map(matching.comparable, batch["text"].to_pylist()))
        lengths = np.array(list(map(len, lines)))
        hashes = arrays.rolling_hashes(arrays.code_points("".join(lines)), width)
        flat_indices = (hashes >> 32).view(np.int64)
        flat_indices *= n_bins
        flat_indices >>= 32
        flat_indices += np.repeat(np.arange(len(lines)) * n_bins, lengths)[
            : len(hashes)
        ]
        # Mask shingles that cross a line boundary so they never become a bin's minimum.
        hashes[np.cumsum(lengths[:-1])[:, None] - np.arange(1, width)] = (
            minhash.EMPTY_BIN
        )
        min_hashes = minhash.min_hash_per_bin(flat_indices, hashes, len(lines), n_bins)
        signatures = minhash.densify_signatures(
            min_hashes, minhash.EMPTY_BIN, probe_table
        )
        yield pa.record_batch(
            {
                "origin": batch["origin"],
                "digest": [xxhash.xxh3_128_digest(line.encode()) for line in lines],
                "size": lengths - width + 1,
                "bands": minhash.compute_band_keys(signatures, n_bands, band_rows),
            }
        )


def _find_first_occurrences(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return, per document ``key``, the line numbers of cluster representatives as ``firsts``."""
    similarity = SimilarityConfig(
        matching.shingles,
        corpus.threshold_to_fraction(matching.threshold),
        block_shingles=matching.block_shingles,
        overlap=matching.overlap,
    )
    texts = corpus.to_keyed_texts(docs)
    signatures = texts.mapInArrow(
        partial(_compute_signatures, matching), SIGNATURE_SCHEMA
    )

    def with_line_text(row: Column) -> Column:
        return row.withField(
            "text", _trim_line(make_valid_utf8(col("lines")[row.origin.line]))
        )

    def with_text(df: DataFrame) -> DataFrame:
        candidates_by_doc = df.groupBy("origin.key").agg(
            collect_list(struct("*")).alias("rows")
        )
        doc_lines = texts.join(candidates_by_doc, "key").withColumn(
            "lines", _split_lines(col("text"))
        )
        return doc_lines.select(inline(transform("rows", with_line_text)))

    with Workspace(docs.sparkSession) as workspace:
        return materialize(
            find_cluster_representatives(signatures, with_text, similarity, workspace)
            .filter("origin = leader")
            .groupBy("origin.key")
            .agg(collect_list("origin.line").alias("firsts"))
        )


def _rewrite_documents(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each ``row`` with its deduplicated ``text`` and non-blank and removed line counts."""
    lines = col("lines")
    blank_indices = transform(lines, lambda line, i: when(_is_blank(line), i))
    retained_indices = sort_array(concat("firsts", "blank"))
    n_lines = (size(lines) - size("blank")).cast("bigint")
    return (
        corpus.to_keyed_rows(docs)
        .join(_find_first_occurrences(docs, matching), "key", "left")
        .withColumn("firsts", coalesce("firsts", array()))
        .withColumn(
            "lines", _split_lines(coalesce(col("row.text").cast("string"), lit("")))
        )
        .withColumn("blank", array_compact(blank_indices))
        .select(
            "key.doc_id",
            "row",
            n_lines.alias("n_lines"),
            (n_lines - size("firsts")).alias("n_removed"),
            array_join(transform(retained_indices, lambda i: lines[i]), "\n").alias(
                "text"
            ),
        )
    )


def deduplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the deduplicated ``text`` for each row.

    Lines are split on line feeds, then trimmed and lowercased for comparison. Blank lines are
    neither counted nor removed. Duplicate input rows count as one document and get the same result.
    """
    return _rewrite_documents(docs, matching).drop("row")


def drop_duplicate_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    min_left: float = 0.0,
    boilerplate_bytes: int = BOILERPLATE_BYTES,
) -> DataFrame:
    """Rewrite each row's text as in ``deduplicate_lines``, dropping rows with every line removed.

    A row is also dropped if the fraction of bytes remaining is below ``min_left``, unless at most
    ``boilerplate_bytes`` were removed. A near-duplicate document is reduced to its few edited
    lines, which no longer match anything and are meaningless on their own.
    """
    text = when(col("n_removed") > 0, col("text")).otherwise(col("row.text"))
    bytes_before = "octet_length(row.text)"
    bytes_after = "octet_length(text)"
    is_stub = f"{bytes_after} < {min_left}D * {bytes_before} AND {bytes_before} - {bytes_after} > {boilerplate_bytes}"
    keep_condition = f"n_removed = 0 OR n_removed < n_lines AND NOT ({is_stub})"
    return (
        keep_where(_rewrite_documents(docs, matching), keep_condition)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
