import base64
import hashlib
import io
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from shelfscout.llm import queries
from shelfscout.llm.seekable_zstd import SeekableReader
from shelfscout.llm.warc import read_archive, write_archive
from shelfscout.llm.warc_records import format_record, parse_record
from tests.llm.samples import to_multiset, make_random_text

CAPTURED_AT = datetime(2024, 1, 31, 12)

# Synthetic pages, including one that attempts WARC header injection through its URL and body.
PAGES = [
    *(
        (i, f"https://shop.example/{i}", f"<p>{make_random_text(i % 9, 40)}</p>")
        for i in range(30)
    ),
    (40, None, None),
    (41, "", ""),
    (None, "https://shop.example/none", ""),
    (
        42,
        "https://é.example/ a\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n😀\r\n\r\n",
    ),
    *[(43, "https://shop.example/twice", "twice")] * 2,
    (44, "https://shop.example/long", make_random_text(1, 100_000)),
]


def make_pages_table(rows):
    ids, urls, html = zip(*rows) if rows else ((), (), ())
    columns = {"url": urls, "html": html, "payload": urls, "record_id": urls}
    string_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return pa.table({"page_id": pa.array(ids, pa.int64()), **string_columns})


def expected_round_trip(rows):
    for page_id, _, html in set(rows):
        payload = (html or "").encode()
        original_id = max(
            i for i, _, other in rows if (other or "") == (html or "") and i is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_round_trip(spark, scattered, tmp_path, rows):
    pq.write_table(make_pages_table(rows), tmp_path / "pages.parquet")
    assert to_multiset(queries.warc_round_trip(spark, str(tmp_path))) == to_multiset(
        expected_round_trip(rows)
    )


def test_round_trip_on_sample_corpus(spark, corpus_folder):
    table = pq.read_table(
        f"{corpus_folder}/pages.parquet", columns=["page_id", "url", "html"]
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert to_multiset(queries.warc_round_trip(spark, corpus_folder)) == to_multiset(
        expected_round_trip(rows)
    )


def test_bundles_are_valid_zstandard_and_seekable_by_frame(spark, tmp_path):
    pages_df = spark.createDataFrame(make_pages_table(PAGES))
    index_df = write_archive(
        pages_df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=1, frame_bytes=2000
    )
    entries = index_df.orderBy("frame", "offset").collect()
    (bundle,) = (tmp_path / "data").iterdir()
    stream = io.BufferedReader(
        zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
    )
    records = [parse_record(stream.read(entry.length)) for entry in entries]
    assert stream.read() == b""
    assert [record.record_id for record in records] == [
        entry.record_id for entry in entries
    ]
    assert {r.record_type for r in records if r.page_id in (None, 40, 41)} == {
        "response"
    }

    # Corrupt the first frame; a record in the last frame must still be readable.
    bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    last_entry_df = index_df.filter(index_df.record_id == entries[-1].record_id)
    assert to_multiset(
        read_archive(spark, str(tmp_path), last_entry_df)
    ) == to_multiset(records[-1:])
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(bundle.read_bytes()[:-1]))


def test_modified_payload_fails_digest_check():
    record = format_record(
        "urn:uuid:1", 1, None, b"hello", None, "2024-01-31T12:00:00Z"
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"hello", b"jello"))
