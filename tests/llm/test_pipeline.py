import hashlib

from pyspark.sql.functions import expr, lit

import corpus_pipeline
from shelfscout.llm import queries
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    make_edge_case_documents,
    make_random_text,
)

QUESTION = make_random_text(1, 30)


def write_input_tables(spark, folder, rows):
    docs_df = documents(spark, rows).withColumns(
        {
            "lang": expr("IF(doc_id % 2 = 0, 'qaa', NULL)"),
            "n_chars": lit(None).cast("bigint"),
        }
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    body = make_random_text(2, 200)
    footer = make_random_text(3, 10)
    # With different line breaks, the body passes line dedup but is still a near-duplicate.
    rewrapped = "\n".join(" ".join(body.split()[i : i + 20]) for i in range(0, 200, 20))
    lines = [make_random_text(seed, 12) for seed in range(100, 120)]
    rows = [
        *make_edge_case_documents(),
        (1, f"{body}\n{footer}"),
        (2, f"{make_random_text(4, 50)}\n{footer}"),
        (3, "1234 5678 !!!"),
        (4, footer),
        (5, rewrapped),
        (6, f"{make_random_text(5, 90)} {QUESTION}"),
        (7, "\n".join(lines)),
        (8, "\n".join([*lines[:9], make_random_text(6, 12), *lines[10:]])),
        (9, f"{make_random_text(7, 3)}\n{footer}"),
    ]
    write_input_tables(spark, tmp_path, rows)
    docs_df = source_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == source_df.dtypes
        dropped_ids[name] = {
            i
            for (i,) in to_multiset(previous_df.select("doc_id"))
            - to_multiset(docs_df.select("doc_id"))
        }
    assert dropped_ids == {
        "language_id": {None, -5, -4, -3, 3, 9001},
        "line_dedup": {-1, 4, 8},
        "near_dedup": {5, 9002},
        "decontamination": {6},
    }
    retained_rows = docs_df.collect()
    assert (
        2,
        make_random_text(4, 50),
        *CONFLICTING_COLUMNS,
        "qaa",
        len(make_random_text(4, 50)),
    ) in retained_rows
    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    expected_digests = (
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in retained_rows
    )
    assert to_multiset(encoded_df) == to_multiset(expected_digests)


def test_all_stages_handle_invalid_utf8(spark, tmp_path):
    valid_rows = [
        (2, make_random_text(1, 40)),
        (4, make_random_text(1, 41)),
        (6, make_random_text(2, 40)),
    ]
    write_input_tables(spark, tmp_path / "sound", valid_rows)
    # The 0xFF byte deliberately makes each text invalid UTF-8.
    for table_name in ("documents", "benchmark"):
        valid_df = queries.read_table(spark, str(tmp_path / "sound"), table_name)
        corrupt_df = valid_df.withColumn("text", expr("text || string(X'FF')"))
        corrupt_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    expected_digest = hashlib.sha256(
        f"{make_random_text(2, 40)}\ufffd".encode()
    ).hexdigest()
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.select("doc_id", "decoded_sha256").collect() == [
        (6, expected_digest)
    ]
    assert queries.token_files(spark, str(tmp_path)).count() == 3


def test_empty_table(spark, tmp_path):
    write_input_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
