import hashlib

import duckdb
import pytest

from shelfscout.llm import queries
from shelfscout.llm.exact_dedup import find_exact_duplicates
from tests.llm.samples import (
    to_multiset,
    documents,
    id_order,
    make_edge_case_documents,
    make_random_text,
)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_finds_duplicates_across_batches_and_partitions(spark, scattered, keep, choose):
    prefix = make_random_text(1, 30)
    rows = [
        *make_edge_case_documents(),
        *((i, "Common TEXT" if i % 2 else "common text") for i in range(60)),
        *((100 + i, f"{prefix} {'Éée'[i % 3]}") for i in range(20)),
    ]
    normalized = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    expected = []
    for doc_id, content in normalized:
        group_ids = [
            other_id
            for other_id, other_content in normalized
            if other_content == content
        ]
        canonical_id = choose(group_ids, key=id_order)
        digest = hashlib.sha256(content).hexdigest()
        expected.append(
            (doc_id, canonical_id, len(group_ids), doc_id == canonical_id, digest)
        )
    assert to_multiset(
        find_exact_duplicates(documents(spark, rows), keep)
    ) == to_multiset(expected)


def test_sample_matches_reference_sql(spark, corpus_folder):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{corpus_folder}/documents.parquet'")
    expected = connection.sql(queries.EXACT_DEDUP_SQL).fetchall()
    assert to_multiset(queries.exact_dedup(spark, corpus_folder)) == to_multiset(
        expected
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
