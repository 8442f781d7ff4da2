"""Near-duplicate document detection with HyperMinHash, verified on the full shingle sets.

LSH banding of the compressed registers generates candidates, a collision-corrected estimate prunes
those far below the threshold, and exact Jaccard similarity verifies the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscout.llm import arrays, corpus, hyperminhash, minhash
from shelfscout.llm.linking import (
    SHINGLES_PER_BLOCK,
    SimilarityConfig,
    find_cluster_representatives,
)
from shelfscout.llm.workspace import Workspace, materialize
from shelfscout.scaling.skew import first_per_group, lookup

# Probability that LSH misses a pair exactly at the threshold. It drops quickly above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6

# A candidate is verified unless its estimate is this many standard errors below the threshold.
PREFILTER_STANDARD_ERRORS = 6

SIGNATURE_SCHEMA = (
    f"origin {corpus.KEY_TYPE}, digest BINARY, size BIGINT, bands BINARY, sketch BINARY"
)


def word_shingles(width: int, text: str) -> set[bytes]:
    """Return the distinct shingles of ``width`` words; a shorter text is a single shingle.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    words = text.encode().lower().split()
    return set(map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words)))))))


def _choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Choose bands and rows to meet ``MAX_FALSE_NEGATIVE_RATE`` with the fewest false positives."""
    for rows in range(hyperminhash.BUCKETS // 16, 0, -1):
        bands = minhash.required_band_count(threshold, rows, MAX_FALSE_NEGATIVE_RATE)
        if bands * rows <= hyperminhash.BUCKETS:
            return bands, rows
    raise ValueError(f"The sketches are too small for a threshold of {threshold}.")


def _compute_signatures(
    width: int, bands: int, rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probe_table = minhash.build_probe_table(hyperminhash.BUCKETS)
    for batch in arrays.split_batches_by_size(batches, "text", 1 << 20):
        shingle_hashes = [
            np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64))
            for shingles in map(
                partial(word_shingles, width), batch["text"].to_pylist()
            )
        ]
        sketches = hyperminhash.compute_sketches(shingle_hashes)
        yield pa.record_batch(
            {
                "origin": batch["key"],
                "digest": list(map(xxhash.xxh3_128_digest, shingle_hashes)),
                "size": list(map(len, shingle_hashes)),
                "bands": minhash.compute_band_keys(
                    minhash.densify_signatures(sketches, 0, probe_table), bands, rows
                ),
                "sketch": [sketch.tobytes() for sketch in sketches],
            }
        )


def _passes_sketch_prefilter(
    threshold: float,
    sketch: np.ndarray,
    size: int,
    others: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    estimates = hyperminhash.estimate_jaccard(
        sketch.view(hyperminhash.REGISTER_DTYPE),
        size,
        others.view(hyperminhash.REGISTER_DTYPE),
        other_sizes,
    )
    standard_error = math.sqrt(
        max(threshold * (1 - threshold), 0.1) / hyperminhash.BUCKETS
    )
    return estimates >= threshold - PREFILTER_STANDARD_ERRORS * standard_error


def _assign_representatives(
    docs: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``size`` and cluster representative key (``leader``)."""
    similarity = SimilarityConfig(
        partial(word_shingles, width),
        corpus.threshold_to_fraction(threshold),
        partial(_passes_sketch_prefilter, threshold),
        block_shingles,
    )
    texts = corpus.to_keyed_texts(docs, readable=True)

    def with_text(rows: DataFrame) -> DataFrame:
        return rows.join(texts.withColumnRenamed("key", "origin"), "origin")

    with Workspace(docs.sparkSession) as workspace:
        compute_signatures = partial(
            _compute_signatures, width, *_choose_lsh_params(threshold)
        )
        signatures = workspace.table(
            texts.mapInArrow(compute_signatures, SIGNATURE_SCHEMA)
        )
        clusters = find_cluster_representatives(
            signatures.filter("size > 0"), with_text, similarity, workspace
        )
        return materialize(
            lookup(signatures, clusters.drop("origin"), ["digest"]).selectExpr(
                "origin AS key", "size", "nvl(leader, origin) AS leader"
            )
        )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Assign each row to a connected component, linking pairs with similarity >= ``threshold``.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``kept``. A text with no words matches nothing. Duplicate input rows get the
    same result.
    """
    return _assign_representatives(
        docs, shingle_words, threshold, block_shingles
    ).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, preserving all columns."""
    representatives = _assign_representatives(
        docs, shingle_words, threshold, SHINGLES_PER_BLOCK
    ).filter("key = leader")
    representative_rows = corpus.to_keyed_rows(docs).join(
        representatives, "key", "left_semi"
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    return first_per_group(representative_rows, ["key"], [tiebreaker]).select("row.*")
