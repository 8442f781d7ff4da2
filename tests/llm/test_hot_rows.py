"""Skew tests: copies of a heavily duplicated row must not be concentrated in one task."""

from collections import Counter

import pytest

from shelfscout.llm import linking, substring_dedup
from shelfscout.llm.line_dedup import deduplicate_lines
from shelfscout.llm.near_dedup import near_duplicates
from shelfscout.llm.pieces import resolve_tokenizer_path
from shelfscout.llm.queries import WORD_VOCABULARY
from shelfscout.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import to_multiset, documents, make_random_text

DUPLICATE_COUNT = 300
TEXT = make_random_text(1, 120)
ROWS = [
    *[(1, TEXT)] * DUPLICATE_COUNT,
    (2, f"{TEXT} end"),
    (3, make_random_text(2, 120)),
]


@pytest.mark.parametrize(
    ("operator", "stays"),
    [(near_duplicates, "kept"), (deduplicate_lines, "n_removed = 0")],
)
def test_hot_row_is_verified_once(spark, monkeypatch, operator, stays):
    spanning_links = linking.spanning_links

    def checked_spanning_links(labels, *args):
        if len(labels) > 2:
            raise AssertionError(f"A block holds {len(labels)} members.")
        return spanning_links(labels, *args)

    monkeypatch.setattr(linking, "spanning_links", checked_spanning_links)
    result = operator(documents(spark, ROWS)).selectExpr("doc_id", stays)
    assert to_multiset(result) == Counter(
        {(1, True): DUPLICATE_COUNT, (2, False): 1, (3, True): 1}
    )


def test_hot_row_segments_are_sorted_at_most_twice(spark, monkeypatch):
    spans_in_block = substring_dedup._spans_in_block

    def checked_spans_in_block(block, window):
        segment_counts = Counter(
            zip(block["key"].field("doc_id").to_pylist(), block["start"].to_pylist())
        )
        if max(segment_counts.values()) > 2:
            raise AssertionError(
                f"A block holds a segment {max(segment_counts.values())} times."
            )
        return spans_in_block(block, window)

    monkeypatch.setattr(substring_dedup, "_spans_in_block", checked_spans_in_block)
    result = substring_dedup.remove_repeated_substrings(documents(spark, ROWS), 200, 16)
    expected = Counter({(1, ""): DUPLICATE_COUNT, (2, " end"): 1, ROWS[-1]: 1})
    assert to_multiset(result.selectExpr("doc_id", "CAST(kept AS STRING)")) == expected


def test_hot_row_tokens_are_written_by_multiple_tasks(spark, scattered, tmp_path):
    docs = documents(spark, [(1, "same")] * DUPLICATE_COUNT)
    manifest = write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_VOCABULARY), end_id=1
    )
    assert len(to_multiset(manifest.select("file"))) > 1
    written = read_token_files(spark, str(tmp_path)).select("start", "n_tokens")
    assert to_multiset(written) == to_multiset(
        (2 * i, 2) for i in range(DUPLICATE_COUNT)
    )
