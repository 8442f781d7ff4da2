"""Distributed, resumable batch inference.

Model calls are slow, costly and non-deterministic, so prompts are deduplicated and each result is
committed before it is read. Subsequent Spark actions and restarts then see the same responses.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, time
from time import sleep

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc, expr, lit, sha2, unhex

from shelfscout.functions.times import timestamp_ntz_literal, utc_now
from shelfscout.inference import models
from shelfscout.inference.models import Model
from shelfscout.inference.prompts import render_prompts
from shelfscout.scaling.ordering import add_global_row_number
from shelfscout.scaling.scratch import checkpoint_df, materialize_to_scratch
from shelfscout.scaling.skew import first_per_group, keep_where, lookup, without_copies
from shelfscout.scaling.skipping import KeySet
from shelfscout.session import get_shuffle_partitions
from shelfscout.sources.tables import conform_to_schema
from shelfscout.sources.warehouse import Append, Warehouse

# Pickle the model classes by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(models)

RESPONSE_CACHE_TABLE = "model_answers"
RESPONSE_LOG_TABLE = "model_replies"

# Returns the response log (see ``operators.opinions``) for the given products and tasks.
ResponseSource = Callable[[DataFrame, Sequence[str]], DataFrame]


def _prompt_key(model: Model, occasion: str) -> Column:
    cache_namespace = lit(repr((model.name, model.sampling, occasion)))
    return unhex(sha2(concat_ws("\0", cache_namespace, "system_text", "prompt"), 256))


def _call_model(prompts_df: DataFrame, model: Model) -> DataFrame:
    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = model.answer_all(
                batch["system_text"].to_pylist(), batch["prompt"].to_pylist()
            )
            yield pa.record_batch(
                {
                    "prompt_key": batch["prompt_key"],
                    "response": pa.array(
                        [response for response, _ in results], pa.string()
                    ),
                    "error_text": pa.array(
                        [error for _, error in results], pa.string()
                    ),
                }
            )

    return prompts_df.mapInArrow(
        infer_batches, "prompt_key BINARY, response STRING, error_text STRING"
    )


def _key_range_filters(num_ranges: int) -> Iterator[Column]:
    """Yield predicates that split the uniformly distributed prompt keys into equal ranges."""
    key = col("prompt_key")
    lower_bounds = [
        lit((2**64 * i // num_ranges).to_bytes(8)) for i in range(num_ranges)
    ]
    for start, end in zip(lower_bounds, [*lower_bounds[1:], None], strict=True):
        yield key >= start if end is None else (key >= start) & (key < end)


def _run_inference_attempt(
    warehouse: Warehouse,
    prompts_df: DataFrame,
    num_calls: int,
    model: Model,
    occasion: str,
    attempt: int,
) -> None:
    """Call the model once per prompt and commit the results in chunks."""
    num_partitions = get_shuffle_partitions(warehouse.spark)
    metadata_cols = {"occasion": lit(occasion), "attempt": lit(attempt)}
    for in_range in _key_range_filters(
        max(1, math.ceil(num_calls / (num_partitions * model.calls_per_commit)))
    ):
        chunk_df = prompts_df.filter(in_range).repartition(num_partitions, "prompt_key")
        responses_df = _call_model(chunk_df, model.at_attempt(attempt))
        warehouse.commit(
            Append(RESPONSE_CACHE_TABLE, responses_df.withColumns(metadata_cols))
        )


def _read_cached_responses(warehouse: Warehouse, occasion: str) -> DataFrame:
    """Read cached results for ``occasion``. Parquet statistics let the scan skip other files."""
    return (
        warehouse.table(RESPONSE_CACHE_TABLE)
        .filter(col("occasion") == occasion)
        .drop("occasion")
    )


def _get_pending_prompts(
    warehouse: Warehouse, prompts_df: DataFrame, occasion: str, max_attempts: int
) -> DataFrame:
    """Return prompts that have not succeeded and have attempts left; ``made`` counts those used."""
    if not warehouse.has(RESPONSE_CACHE_TABLE):
        return prompts_df.withColumn("made", lit(0))
    attempts_used = expr(
        f"max(IF(error_text IS NULL, {max_attempts}, attempt)) AS made"
    )
    attempts_df = (
        _read_cached_responses(warehouse, occasion)
        .groupBy("prompt_key")
        .agg(attempts_used)
    )
    joined_df = prompts_df.join(attempts_df, "prompt_key", "left").fillna({"made": 0})
    return joined_df.filter(col("made") < max_attempts)


def batch_inference_with_attempts(
    warehouse: Warehouse, prompts_df: DataFrame, model: Model, occasion: str = ""
) -> DataFrame:
    """Run inference like ``batch_inference``, but return one row per input row and ``attempt``.

    Attempts run in rounds. Each round retries only the prompts that failed in the previous one and
    is committed before the next starts, so a restarted job resumes where it stopped.
    """
    keyed_df = prompts_df.withColumn("prompt_key", _prompt_key(model, occasion))
    deduped_df = without_copies(
        keyed_df.select("prompt_key", "system_text", "prompt"), ["prompt_key"]
    )
    # Sorted files enable data skipping for each commit's key range. The deduplication sort is
    # reused for this, so each task buffers its prompts only once.
    unsorted_df = _get_pending_prompts(warehouse, deduped_df, occasion, model.attempts)
    pending_df = materialize_to_scratch(unsorted_df.sortWithinPartitions("prompt_key"))
    unattempted_df = pending_df.filter("made = 0")
    _run_inference_attempt(
        warehouse, unattempted_df, unattempted_df.count(), model, occasion, attempt=1
    )
    for prev_attempt in range(1, model.attempts):
        failed_df = _read_cached_responses(warehouse, occasion).filter(
            f"attempt = {prev_attempt} AND error_text IS NOT NULL"
        )
        retryable_df = pending_df.filter(f"made <= {prev_attempt}").join(
            failed_df, "prompt_key", "left_semi"
        )
        retry_batch_df = materialize_to_scratch(
            retryable_df.sortWithinPartitions("prompt_key")
        )
        if num_calls := retry_batch_df.count():
            sleep(model.pause * 2 ** (prev_attempt - 1))
            _run_inference_attempt(
                warehouse, retry_batch_df, num_calls, model, occasion, prev_attempt + 1
            )
    return lookup(
        keyed_df, _read_cached_responses(warehouse, occasion), ["prompt_key"]
    ).drop("prompt_key")


def batch_inference(
    warehouse: Warehouse, prompts_df: DataFrame, model: Model, occasion: str = ""
) -> DataFrame:
    """Add ``response`` and ``error_text`` to rows that have a ``system_text`` and a ``prompt``.

    Only prompts with no cached result for this model and ``occasion`` are sent. ``occasion`` scopes
    the cache: a new value, such as the analysis date, reruns every prompt. Failures are isolated
    per prompt and are returned as the result once the model's ``attempts`` are exhausted.
    """
    is_final_attempt = f"attempt = {model.attempts} OR attempt < {model.attempts} AND error_text IS NULL"
    return keep_where(
        batch_inference_with_attempts(warehouse, prompts_df, model, occasion),
        is_final_attempt,
    ).drop("attempt")


def no_replies(products: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Return an empty log for runs without a model: neutral model scores and no recommendations."""
    return conform_to_schema(products.sparkSession.range(0), RESPONSE_LOG_TABLE).limit(
        0
    )


@dataclass(frozen=True)
class LoggedResponseSource:
    """Response source that replays logged responses instead of calling a model."""

    log: DataFrame

    def __call__(self, products: DataFrame, tasks: Sequence[str]) -> DataFrame:
        return self.log


def build_log_append(warehouse: Warehouse, replies: DataFrame, now: datetime) -> Append:
    """Build an append to ``model_replies``, assigning ids by product, task and any ``attempt``."""
    order_cols = [
        name for name in ("product_id", "task", "attempt") if name in replies.columns
    ]
    first_id = warehouse.next_id({RESPONSE_LOG_TABLE: "reply_id"})
    timestamped_df = replies.select(
        *order_cols,
        "response",
        "error_text",
        timestamp_ntz_literal(now).alias("replied_at"),
    )
    entries_df = add_global_row_number(
        timestamped_df, order_cols, "reply_id", start=first_id
    )
    return Append(RESPONSE_LOG_TABLE, conform_to_schema(entries_df, RESPONSE_LOG_TABLE))


def _log_responses(warehouse: Warehouse, replies: DataFrame, now: datetime) -> None:
    """Append responses to ``model_replies``, skipping any that match their latest entry today."""
    unlogged_df = replies
    if warehouse.has(RESPONSE_LOG_TABLE):
        midnight = datetime.combine(now.date(), time.min)
        recent_df = warehouse.table(RESPONSE_LOG_TABLE).filter(
            col("replied_at") >= timestamp_ntz_literal(midnight)
        )
        matching_df = KeySet(replies, "product_id").rows_of(recent_df, "product_id")
        latest_df = first_per_group(
            matching_df, ["product_id", "task"], [desc("reply_id")]
        )
        unlogged_df = lookup(replies, latest_df, replies.columns, "left_anti")
    warehouse.commit(build_log_append(warehouse, unlogged_df, now))


def live_response_source(
    warehouse: Warehouse,
    model: Model,
    clock: Callable[[], datetime] = utc_now,
    recommendation_model: Model | None = None,
) -> ResponseSource:
    """Build a source that calls a model, caches responses daily and logs them to ``model_replies``.

    If provided, ``recommendation_model`` handles recommendation requests.
    """

    def fetch_responses(products: DataFrame, tasks: Sequence[str]) -> DataFrame:
        now = clock()
        selected_model = (
            recommendation_model
            if recommendation_model and "recommendation" in tasks
            else model
        )
        prompts_df = render_prompts(products, tasks)
        results_df = batch_inference(
            warehouse, prompts_df, selected_model, occasion=str(now.date())
        )
        responses_df = checkpoint_df(
            results_df.select("product_id", "task", "response", "error_text")
        )
        _log_responses(warehouse, responses_df, now)
        return responses_df.withColumn("reply_id", lit(0).cast("bigint"))

    return fetch_responses
