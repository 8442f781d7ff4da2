import hashlib
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscout.llm import queries
from shelfscout.llm.difference_cover import build_suffix_array
from shelfscout.llm.substring_dedup import remove_repeated_substrings
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_random_text,
)


def brute_force_substring_dedup(rows, min_length):
    """Yield the document ID, size in bytes, removed spans and retained bytes for each row."""
    contents = [(text or "").encode() for _, text in rows]

    def hash_windows(content):
        return (
            hash(content[i : i + min_length])
            for i in range(len(content) - min_length + 1)
        )

    hash_counts = Counter(
        window_hash for content in contents for window_hash in hash_windows(content)
    )
    for (doc_id, _), content in zip(rows, contents):
        keep_mask = bytearray(b"\1" * len(content))
        for start, window_hash in enumerate(hash_windows(content)):
            if hash_counts[window_hash] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(content), spans, bytes(compress(content, keep_mask))


def run_substring_dedup(docs_df, *args):
    result_rows = remove_repeated_substrings(docs_df, *args).collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result_rows
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(0, 2), max_size=90),
    st.integers(1, 100),
    st.sampled_from([1, 2**29]),
)
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth, scale):
    suffix_array = build_suffix_array(
        np.array(symbols, np.int64) * scale, depth
    ).tolist()
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols)))
    assert prefixes == sorted(prefixes)


def test_handles_min_length_overlaps_and_document_boundaries(spark, scattered):
    long_text = make_edge_case_documents()[-1][1]
    at_threshold, below_threshold, split_text = (
        make_random_text(seed, 80, "abcdefg") for seed in range(3)
    )
    rows = [
        *make_edge_case_documents(),
        (1, f"1{at_threshold[:200]}2"),
        (2, f"3{at_threshold[:200]}4"),
        (3, f"5{below_threshold[:199]}6"),
        (4, f"7{below_threshold[:199]}8"),
        (5, split_text[:150]),
        (6, split_text[150:300]),
        (7, split_text[:300]),
        (8, "x" * 200),
        (9, "y" * 201),
        (10, f"<{'pqr' * 70}>"),
        (11, long_text.encode()[65_300:65_900].decode(errors="ignore")),
    ]
    assert run_substring_dedup(documents(spark, rows)) == to_multiset(
        brute_force_substring_dedup(rows, 200)
    )


@pytest.mark.parametrize("width", [2, 12])
def test_finds_duplicates_across_blocks_of_salted_anchor(spark, scattered, width):
    rng = random.Random(width)

    def make_noise():
        return "".join(
            rng.choices("abcdefghijkl"[: 24 // width + 1], k=rng.randint(0, 9))
        )

    rows = [(i, f"{make_noise()}COMMON {make_noise()}") for i in range(10 * width)]
    assert run_substring_dedup(documents(spark, rows), width, 2) == to_multiset(
        brute_force_substring_dedup(rows, width)
    )


def test_sample_corpus_matches_brute_force(spark, corpus_folder, corpus_rows):
    expected = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_substring_dedup(
            corpus_rows, 200
        )
    )
    assert to_multiset(queries.substring_dedup(spark, corpus_folder)) == to_multiset(
        expected
    )


def test_empty_table(spark):
    assert not run_substring_dedup(documents(spark, []))
