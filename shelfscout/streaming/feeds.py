"""File-based streaming sources for tables with a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.sources.files import AtomicFolder, make_staging_name
from shelfscout.sources.schemas import FEED_SCHEMAS, get_schema_ddl
from shelfscout.sources.tables import conform_to_schema, create_single_row_df
from shelfscout.sources.warehouse import Warehouse

_INITIAL_BATCH_NAME = "start"


@dataclass(frozen=True)
class Feed:
    """A directory of Parquet files for ``table``. ``max_files`` limits the files per micro-batch."""

    spark: SparkSession
    folder: str
    table: str
    max_files: int | None = None

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame with the table's declared schema."""
        AtomicFolder(self.spark, self.folder).make()
        options = {"maxFilesPerTrigger": self.max_files} if self.max_files else {}
        reader = self.spark.readStream.schema(get_schema_ddl(self.table)).options(
            **options
        )
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def deliver(self, rows: DataFrame) -> None:
        """Append rows to the feed."""
        rows.write.mode("append").parquet(self.folder)


def get_change_feed(warehouse: Warehouse, table: str) -> Feed:
    """Return the feed of ``products`` inserts or ``product_metrics`` scores written by any job.

    The first call backfills rows from the table's initial load that are missing from the feed.
    """
    spark = warehouse.spark
    folder = warehouse.feed_folder(table)
    schema = FEED_SCHEMAS[table]
    folder.make()
    warehouse.release_news()
    if not folder.exists(_INITIAL_BATCH_NAME):
        feed_rows = spark.read.schema(get_schema_ddl(schema)).parquet(
            folder.uri, recursiveFileLookup=True
        )
        missing_rows = warehouse.table(table).join(
            feed_rows.select("id").distinct(), "id", "left_anti"
        )
        conform_to_schema(missing_rows, schema).write.parquet(
            f"{folder.uri}/{(staging_name := make_staging_name())}"
        )
        folder.release(staging_name, _INITIAL_BATCH_NAME)
    return Feed(spark, folder.uri, schema)


def create_clock_tick(spark: SparkSession, complete_until: datetime) -> DataFrame:
    """Create a ``clock_ticks`` row marking all data before ``complete_until`` as delivered."""
    return create_single_row_df(
        spark, complete_until=timestamp_ntz_literal(complete_until)
    )


def split_into_batches(
    rows: DataFrame, column: str, num_batches: int
) -> list[DataFrame]:
    """Split stored rows into similarly sized, consecutive ranges of a numeric or time column.

    Rows where ``column`` is null go into the first batch.
    """
    quantiles = [i / num_batches for i in range(num_batches)]
    (lower_bounds,) = rows.agg(
        percentile_approx(column, quantiles, 100).cast("array<string>")
    ).first()
    if lower_bounds is None:
        return [rows, *[rows.limit(0)] * (num_batches - 1)]
    batches, remaining = [], rows
    for bound in lower_bounds[1:]:
        batches.append(remaining.filter(f"{column} < '{bound}' OR {column} IS NULL"))
        remaining = rows.filter(f"{column} >= '{bound}'")
    return [*batches, remaining]


def replay(
    start_query: Callable[..., StreamingQuery],
    batches_by_feed: Mapping[Feed, Sequence[DataFrame | None]],
) -> None:
    """Backfill a streaming job: append each feed's next batch, if any, process it, and repeat.

    ``start_query`` takes one stream per feed and starts the job without a trigger interval. Each
    run resumes from the job's checkpoint, as it would after a real restart.
    """
    streams = [feed.stream() for feed in batches_by_feed]
    for batches in zip(*batches_by_feed.values(), strict=True):
        for feed, rows in zip(batches_by_feed, batches, strict=True):
            if rows is not None:
                feed.deliver(rows)
        start_query(*streams).awaitTermination()
