"""Exact deduplication by sorting the corpus by content.

Normalised texts are range-partitioned on sampled keys, Spark's external sort makes equal texts
adjacent, and a single pass compares each full text with the previous one. The partition key
includes the id and a tie-breaker to avoid skew: a text with a billion copies is spread over as many
tasks as needed, even if all copies have the same id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    concat,
    desc,
    struct,
    substring,
    unhex,
    xxhash64,
)

from shelfscout.llm import corpus
from shelfscout.llm.workspace import materialize
from shelfscout.scaling.skew import lookup

# The sort key is this many leading bytes plus a hash of the full text. This keeps the partitioner's
# sample small for long texts, and stops texts with a common prefix from landing in one partition.
SORT_PREFIX_BYTES = 32

RUNS_SCHEMA = (
    "doc_id BIGINT, keep_id BIGINT, group_size BIGINT, text_sha256 STRING,"
    " leads BOOLEAN, at_edge BOOLEAN"
)


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""

    @arrow_udf("string")
    def lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return lower(text)


def _label_duplicate_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each sorted row with the first id and length of its run of duplicates in the batch.

    A run flagged ``at_edge`` may continue in another batch or partition.
    """
    for batch in filter(len, batches):
        content, sort_key = batch["content"], batch["splitter"]
        is_run_start = np.concatenate(
            [[True], pc.not_equal(content[1:], content[:-1])]
        ).astype(bool)
        run_starts, run_ids = np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1
        digests = [
            hashlib.sha256(content[start].as_buffer()).hexdigest()
            for start in run_starts
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "keep_id": batch["doc_id"].take(run_starts[run_ids]),
                "group_size": np.bincount(run_ids)[run_ids],
                "text_sha256": pa.array(digests).take(run_ids),
                "leads": is_run_start,
                "at_edge": pc.or_(
                    pc.equal(sort_key, sort_key[0]), pc.equal(sort_key, sort_key[-1])
                ),
            }
        )


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
) -> DataFrame:
    """Group documents by normalised text and report, for every row, which document to keep.

    Returns ``doc_id``, ``keep_id`` (the smallest or largest id in the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). Null and empty texts form one group.
    Identical input rows each count towards the group size and get the same result.
    """
    sort_order, keep_agg = {"smallest": (asc, F.min), "largest": (desc, F.max)}[keep]
    sort_key = concat(
        substring("content", 1, SORT_PREFIX_BYTES), unhex(F.hex(xxhash64("content")))
    )
    runs = materialize(
        docs.select(
            corpus.doc_id(), normalise(corpus.text()).cast("binary").alias("content")
        )
        .select("*", sort_key.alias("splitter"), corpus.tie_breaker())
        .repartitionByRange("splitter", sort_order("doc_id"), "tie_breaker")
        .sortWithinPartitions("splitter", "content", sort_order("doc_id"))
        .mapInArrow(_label_duplicate_runs, RUNS_SCHEMA)
    )

    merged_runs = (
        runs.filter("at_edge AND leads")
        .groupBy("text_sha256")
        .agg(
            keep_agg(struct("keep_id"))["keep_id"].alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
    )
    boundary_rows = lookup(
        runs.filter("at_edge").select("doc_id", "text_sha256"),
        merged_runs,
        ["text_sha256"],
    )
    return (
        runs.filter("NOT at_edge")
        .select(*boundary_rows.columns)
        .union(boundary_rows)
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )
