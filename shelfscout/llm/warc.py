"""Read and write WARC archives as seekable Zstandard files.

An archive folder contains ``data``, with one ``.warc.zst`` file per task, and the Parquet table
``index``, which maps each record id to its file, frame and offset within the frame. Fetching a
record only reads the file's seek table and one frame.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_replace, sha2, struct, to_json

from shelfscout.llm import arrays
from shelfscout.llm.seekable_zstd import SeekableReader, SeekableWriter
from shelfscout.llm.shared_files import make_attempt_file_name, create_file, open_file
from shelfscout.llm.warc_records import Record, format_record, parse_record
from shelfscout.llm.workspace import Workspace, materialize
from shelfscout.scaling.skew import lookup, without_copies
from shelfscout.session import get_shuffle_partitions
from shelfscout.sources.files import AtomicFolder

FRAME_BYTES = 1 << 20

INDEX_SCHEMA = "record_id STRING, page_id BIGINT, file STRING, frame BIGINT, offset BIGINT, length BIGINT"
RECORDS_SCHEMA = (
    "record_id STRING, record_type STRING, page_id BIGINT, url STRING, payload_digest STRING,"
    " payload BINARY, original_id STRING"
)


def _make_record_id(*cols: str) -> Column:
    """Build a deterministic UUID (version 8) from ``cols``, so ids are stable across retries."""
    digest = sha2(to_json(struct(*cols)), 256)
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _plan_records(
    pages_df: DataFrame, min_revisit_bytes: int, workspace: Workspace
) -> DataFrame:
    """Deduplicate pages and assign each a ``record_id``, plus an ``original_id`` for revisits."""
    records_df = (
        pages_df.selectExpr(
            "CAST(page_id AS BIGINT) AS page_id",
            "CAST(url AS STRING) AS url",
            "CAST(nvl(html, '') AS BINARY) AS payload",
        )
        .withColumn("content", sha2("payload", 256))
        .withColumn("record_id", _make_record_id("page_id", "url", "content"))
    )
    candidates_df = workspace.table(
        records_df.filter(F.length("payload") >= min_revisit_bytes).drop(
            "url", "payload"
        )
    )
    originals_df = candidates_df.groupBy("content").agg(
        F.max(struct("page_id", "record_id"))["record_id"].alias("original_id"),
        count("*").alias("copies"),
    )
    revisits_df = (
        lookup(candidates_df, originals_df.filter("copies > 1"), ["content"], "inner")
        .filter("record_id != original_id")
        .select("record_id", "original_id")
        .distinct()
    )
    return (
        without_copies(records_df, ["record_id"])
        .join(revisits_df, "record_id", "left")
        .select("record_id", "page_id", "url", "payload", "original_id")
    )


def _write_warc_file(
    folder: str, date: str, frame_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = make_attempt_file_name(".warc.zst")
    with create_file(f"{folder}/data/{file_name}") as file:
        writer = SeekableWriter(file, frame_bytes)
        for batch in chain([first_batch], batches):
            records = (format_record(*row, date) for row in arrays.rows_of([batch]))
            locations = [
                (file_name, *writer.append(record), len(record)) for record in records
            ]
            yield pa.record_batch(
                [batch["record_id"], batch["page_id"], *map(list, zip(*locations))],
                ["record_id", "page_id", "file", "frame", "offset", "length"],
            )
        writer.finish()


def write_archive(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Write one WARC record per distinct (``page_id``, ``url``, ``html``) and return the index.

    ``folder`` must not already contain an index. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the highest id (nulls sort lowest) is written as a response
    record and the rest as revisit records that reference it.

    Null html is treated as empty, a null or empty URL becomes "about:blank", and duplicate rows are
    archived once. Pages are never truncated, other columns are ignored, and empty input produces an
    empty archive.
    """
    folder = AtomicFolder(pages_df.sparkSession, folder).uri
    captured_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write_partition = partial(
        _write_warc_file, folder, f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}", frame_bytes
    )
    with Workspace(pages_df.sparkSession) as workspace:
        index_df = _plan_records(pages_df, min_revisit_bytes, workspace).mapInArrow(
            write_partition, INDEX_SCHEMA
        )
        return materialize(index_df, f"{folder}/index")


def _read_records_at(folder: str, locations: Iterator[tuple]) -> Iterator[Record]:
    for file_name, file_locations in groupby(locations, itemgetter(0)):
        with open_file(f"{folder}/data/{file_name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_locations in groupby(file_locations, itemgetter(1)):
                frame = reader.frame(frame_index)
                for *_, offset, length in frame_locations:
                    yield parse_record(frame[offset : offset + length])


def _read_record_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    field_types = dict.fromkeys(Record._fields, pa.string())
    schema = pa.schema(field_types | {"page_id": pa.int64(), "payload": pa.binary()})
    records = _read_records_at(folder, arrays.rows_of(batches))
    for batch in arrays.batch_by_weight(
        records, lambda r: len(r.payload or r.record_id), 4 << 20
    ):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=schema)


def read_archive(
    spark: SparkSession, folder: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read an archive, optionally filtered to the ``record_id`` values in ``record_ids_df``.

    The output columns match ``warc_records.Record``. Frames are distributed across tasks, and only
    frames that contain a requested record are read.
    """
    folder = AtomicFolder(spark, folder).uri
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    if record_ids_df is not None:
        index_df = index_df.join(
            record_ids_df.select("record_id"), "record_id", "left_semi"
        )
    return (
        index_df.select("file", "frame", "offset", "length")
        .repartition(get_shuffle_partitions(spark), "file", "frame")
        .sortWithinPartitions("file", "frame", "offset")
        .mapInArrow(partial(_read_record_batches, folder), RECORDS_SCHEMA)
    )
