from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from shelfscout.session import session_settings
from tests.llm.samples import Document


@pytest.fixture(scope="session")
def corpus_folder(pytestconfig: pytest.Config) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], pytestconfig.getoption("sample"))


@pytest.fixture(scope="session")
def corpus_rows(corpus_folder: str) -> list[Document]:
    table = pq.read_table(f"{corpus_folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def scattered(spark) -> Iterator[None]:
    """Configure Spark so that even small tables span multiple partitions and Arrow batches."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield
