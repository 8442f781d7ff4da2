"""Exact substring deduplication: remove long byte strings that occur more than once in the corpus.

A *window* is the first ``min_length`` bytes of a suffix. Identical windows are adjacent in a suffix
array, which is partitioned by content across Spark tasks:

1. A window's *anchor* (minimizer) is the minimum hash of its byte n-grams, so identical windows
   have the same anchor. Consecutive windows that share an anchor are grouped into a *segment*.
2. A segment whose anchor is unique in the corpus cannot have a duplicate and is filtered out.
3. The remaining segments are shuffled by anchor into blocks of bounded size. Each block's suffixes
   are sorted with the difference cover algorithm, and adjacent suffixes are compared byte by byte.
4. Skewed anchors that are too frequent for one block are salted across several. The distinct
   windows of those blocks are then grouped by a 128-bit digest to find cross-block duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfscout.llm import arrays
from shelfscout.llm.corpus import KEY_TYPE, to_keyed_texts
from shelfscout.llm.difference_cover import build_suffix_array
from shelfscout.llm.workspace import Workspace, materialize
from shelfscout.scaling.skew import lookup, top_n_per_group

# Target number of segments per salt bucket of an anchor, and target block size in bytes.
SEGMENTS_PER_SALT = 1024
BLOCK_BYTES = 1 << 16

# Scan texts in chunks of this many windows, so a position fits in the low bits of its hash.
_SCAN_WINDOWS = 1 << 16
_BATCH_BYTES = 1 << 22

# Periodic text can repeat one anchor indefinitely, so split segments after this many windows.
_MAX_SEGMENT_WINDOWS = 1024

SEGMENTS_SCHEMA = f"key {KEY_TYPE}, start INT, length INT, anchor BIGINT, uses INT"
SPANS_SCHEMA = f"key {KEY_TYPE}, start BIGINT, end BIGINT, digest BINARY"
RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def _segment_text(content: np.ndarray, window: int) -> Iterator[np.ndarray]:
    """Yield a text's segments as arrays with four rows: start, length, anchor and anchor count."""
    anchor_bytes = window // 3 + 1
    position_mask = np.uint64((1 << (_SCAN_WINDOWS + window).bit_length()) - 1)
    for offset in range(0, len(content) - window + 1, _SCAN_WINDOWS):
        chunk = content[offset : offset + _SCAN_WINDOWS + window - 1]
        hashes = arrays.rolling_hashes(chunk, anchor_bytes)
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = arrays.rolling_min(packed_hashes, window - anchor_bytes + 1)
        starts = arrays.run_starts(minimizers)
        anchors = hashes[minimizers[starts] & position_mask].view(np.int64)
        range_ids = starts // _MAX_SEGMENT_WINDOWS
        is_boundary = (anchors[1:] != anchors[:-1]) | (range_ids[1:] != range_ids[:-1])
        splits = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        bounds = np.append(starts, len(minimizers))[splits]
        lengths = bounds[1:] - bounds[:-1] + (window - 1)
        yield np.array(
            [
                bounds[:-1] + offset,
                lengths,
                anchors[splits[:-1]],
                splits[1:] - splits[:-1],
            ]
        )


def _segment_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "content", _BATCH_BYTES):
        data, offsets = arrays.byte_view(batch["content"])
        rows, chunks = [], []
        for row in range(len(batch)):
            for chunk in _segment_text(data[offsets[row] : offsets[row + 1]], window):
                rows.append(row)
                chunks.append(chunk)
        if chunks:
            starts, lengths, anchors, anchor_counts = np.concatenate(chunks, axis=1)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(
                        np.repeat(rows, [chunk.shape[1] for chunk in chunks])
                    ),
                    "start": starts.astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor": anchors,
                    "uses": anchor_counts.astype(np.int32),
                }
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments into blocks without splitting a bucket. Input must be sorted by bucket."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        bucket_starts = arrays.run_starts(buffer["bucket"].to_numpy())
        byte_offsets = arrays.byte_view(buffer["bytes"])[1][bucket_starts]
        block_starts = bucket_starts[arrays.run_starts(byte_offsets // BLOCK_BYTES)]
        yield from (
            buffer[start:end] for start, end in zip(block_starts, block_starts[1:])
        )
        buffer = buffer[block_starts[-1] :]
    if buffer is not None:
        yield buffer


def _spans_in_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return a block's duplicate spans, plus each distinct salted window with its digest."""
    encoded = block["bytes"].dictionary_encode()
    row_to_segment = encoded.indices.to_numpy()
    data, offsets = arrays.byte_view(encoded.dictionary)
    lengths = np.diff(offsets)
    _, segment_to_row, counts = np.unique(
        row_to_segment, return_index=True, return_counts=True
    )
    byte_to_segment = np.repeat(np.arange(len(lengths)), lengths)

    suffixes = build_suffix_array(data, window)
    suffixes = suffixes.compress(
        suffixes + window <= offsets[1:][byte_to_segment[suffixes]]
    )
    prefixes = sliding_window_view(data, window)[suffixes]
    equals_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
    is_dup = np.zeros(len(data) + 1, bool)
    is_dup[suffixes[1:][equals_next] + 1] = is_dup[suffixes[:-1][equals_next] + 1] = (
        True
    )
    dup_starts, dup_ends = np.flatnonzero(is_dup[1:] != is_dup[:-1]).reshape(-1, 2).T

    is_salted = block["salted"].to_numpy(zero_copy_only=False)[segment_to_row]
    needs_digest = np.append(True, ~equals_next) & is_salted[byte_to_segment[suffixes]]
    digests = [xxhash.xxh3_128_digest(prefix) for prefix in prefixes[needs_digest]]

    # Identical segments were suffix-sorted only once, so mark every copy as a full-length duplicate.
    dup_rows = np.flatnonzero(counts[row_to_segment] > 1)
    positions = np.concatenate([dup_starts, suffixes[needs_digest]])
    rows = np.concatenate([dup_rows, segment_to_row[byte_to_segment[positions]]])
    starts = block["start"].to_numpy()[rows].astype(np.int64)
    starts[len(dup_rows) :] += positions - offsets[byte_to_segment[positions]]
    sizes = [
        lengths[row_to_segment[dup_rows]],
        dup_ends - dup_starts + window - 1,
        [window] * len(digests),
    ]
    return pa.record_batch(
        {
            "key": block["key"].take(rows),
            "start": starts,
            "end": starts + np.concatenate(sizes).astype(np.int64),
            "digest": pa.array(
                [None] * (len(rows) - len(digests)) + digests, pa.binary()
            ),
        }
    )


def _find_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_batches = (
        _spans_in_block(block, window) for block in _rebatch_by_bucket(batches)
    )
    return map(pa.concat_batches, arrays.batch_by_weight(span_batches, len, 10_000))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent or overlapping spans and remove them from each text. Spans must be sorted."""
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in arrays.split_batches_by_size(batches, "content", _BATCH_BYTES):
        texts, removed_spans = batch["content"].to_pylist(), [[]] * len(batch)
        sizes = pa.array(map(len, texts), pa.int64())
        for row in np.flatnonzero(batch["spans"].is_valid()):
            starts, ends = (
                field.to_numpy() for field in batch["spans"][row].values.flatten()
            )
            ends = np.maximum.accumulate(ends)
            has_gap = starts[1:] > ends[:-1]
            starts, ends = (
                starts[np.append(True, has_gap)],
                ends[np.append(has_gap, True)],
            )
            removed_spans[row] = list(zip(starts.tolist(), ends.tolist()))
            texts[row] = b"".join(
                texts[row][a:b] for a, b in zip([0, *ends], [*starts, None])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "removed": pa.array(removed_spans, span_list_type),
                "kept": pa.array(texts, pa.binary()),
            }
        )


def _find_candidate_segments(
    segments_df: DataFrame, segments_per_salt: int
) -> DataFrame:
    """Assign a bucket to each segment with a non-unique anchor and collect them per ``key``.

    ``repeated`` flags documents that appear more than once in the input.
    """
    dup_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(F.sum("uses").alias("total"))
        .filter("total > 1")
    )
    n_salts = ceil(col("total") / segments_per_salt)
    bucket = xxhash64("anchor", pmod(xxhash64("key", "start"), n_salts))
    segment = struct(
        "start", "length", bucket.alias("bucket"), (n_salts > 1).alias("salted")
    )
    return (
        lookup(segments_df, dup_anchors_df, ["anchor"], "inner")
        .groupBy("key")
        .agg(collect_set(segment).alias("segments"), count("*").alias("found"))
        .selectExpr("key", "segments", "found > size(segments) AS repeated")
    )


def _attach_segment_bytes(candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Explode the ``_find_candidate_segments`` output to one row per segment, with its ``bytes``.

    Duplicate documents are capped at two copies: all copies hash to the same blocks, and two are
    enough to detect the duplication.
    """
    segments_expr = (
        "transform(segments, s -> named_struct('start', s.start, 'bucket', s.bucket,"
        " 'salted', s.salted, 'bytes', substring(content, s.start + 1, s.length)))"
    )
    joined_df = texts_df.join(candidates_df.filter("NOT repeated"), "key")
    if not (dup_docs_df := candidates_df.filter("repeated")).isEmpty():
        capped_df = top_n_per_group(
            texts_df.join(dup_docs_df, "key"), ["key"], ["key"], 2
        )
        joined_df = joined_df.union(capped_df.drop("place"))
    return joined_df.selectExpr("key", f"inline({segments_expr})")


def remove_repeated_substrings(
    docs_df: DataFrame,
    min_length: int = 200,
    segments_per_salt: int = SEGMENTS_PER_SALT,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may overlap or be in the same document, but never
    cross document boundaries. All occurrences are removed, including the first, and duplicate input
    rows count as repeats of each other.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the merged ``removed`` spans (byte
    offsets, end exclusive) and the ``kept`` bytes, which may be cut in the middle of a character.
    """
    if min_length < 2:
        raise ValueError("Repeats must be at least two bytes long.")
    texts_df = to_keyed_texts(docs_df).selectExpr(
        "key", "CAST(text AS BINARY) AS content"
    )
    with Workspace(docs_df.sparkSession) as workspace:
        segments_df = workspace.table(
            texts_df.mapInArrow(partial(_segment_batches, min_length), SEGMENTS_SCHEMA)
        )
        candidates_df = workspace.table(
            _find_candidate_segments(segments_df, segments_per_salt)
        )
        block_spans_df = workspace.table(
            _attach_segment_bytes(candidates_df, texts_df)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(partial(_find_duplicate_spans, min_length), SPANS_SCHEMA)
        )
        salted_windows_df = block_spans_df.filter("digest IS NOT NULL")
        dup_digests_df = salted_windows_df.groupBy("digest").count().filter("count > 1")
        spans_df = materialize(
            block_spans_df.filter("digest IS NULL")
            .union(lookup(salted_windows_df, dup_digests_df, ["digest"], "left_semi"))
            .groupBy("key")
            .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
        )
    return (
        texts_df.join(spans_df, "key", "left")
        .select("key.doc_id", "content", "spans")
        .mapInArrow(_remove_spans, RESULT_SCHEMA)
    )
