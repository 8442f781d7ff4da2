"""Inference for a naive Bayes model that may be too large to broadcast.

A common token occurs in nearly every category, so joining it to its titles would effectively cross
join products and categories. The weights of such tokens are broadcast instead, up to a fixed limit,
and only the short weight lists of other tokens are joined. A task then sums each title's scores.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    log2,
    struct,
    when,
)

from shelfscout.scaling.ordering import add_global_row_number
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import keep_where, lookup
from shelfscout.session import get_shuffle_partitions

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A token is common if it occurs in more categories than this and its weights fit in the broadcast.
MIN_JOIN_CATEGORY_LIMIT = 4
MAX_BROADCAST_WEIGHTS = 2_000_000

# Probabilities are rounded, because their last digits depend on the order in which tasks finish.
DECIMALS = 6

_WEIGHTS_PER_BATCH = 1 << 19
_WEIGHT_FIELDS = ("number", "evidence", "prior", "per_word")


def _choose_join_category_limit(category_counts: DataFrame) -> int:
    """Return the smallest power-of-two category limit above which all tokens fit the broadcast."""
    histogram = category_counts.groupBy(ceil(log2("reach"))).sum("reach").collect()
    limit = MIN_JOIN_CATEGORY_LIMIT
    while (
        sum(count for bucket, count in histogram if 2**bucket > limit)
        > MAX_BROADCAST_WEIGHTS
    ):
        limit *= 2
    return limit


def _argmax_categories(
    title_indices: np.ndarray, weights: pa.StructArray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each title's top-scoring category id and its probability; ties go to the lowest id."""
    category_ids, evidence, prior, per_word = (
        field.to_numpy() for field in weights.flatten()
    )
    _, first_indices, pair_ids = np.unique(
        title_indices * (category_ids.max() + 1) + category_ids, True, True
    )
    title_indices = title_indices[first_indices]
    category_ids = category_ids[first_indices]
    baseline = (
        prior[first_indices] + word_counts[title_indices] * per_word[first_indices]
    )
    scores = (baseline + np.bincount(pair_ids, evidence)).round(DECIMALS)
    starts = np.searchsorted(title_indices, np.arange(len(word_counts)))
    shifted_scores = scores - np.maximum.reduceat(scores, starts)[title_indices]
    best_ids = np.minimum.reduceat(
        np.where(shifted_scores == 0, category_ids, category_ids.max()), starts
    )
    return best_ids, (1 / np.add.reduceat(np.exp(shifted_scores), starts)).round(
        DECIMALS
    )


def _classify_batches(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_to_id, weight_lists = common.value
    for batch in filter(len, batches):
        token_ids = [
            token_to_id[token] for token in batch["common"].flatten().to_pylist()
        ]
        token_ids = np.array(token_ids, int)
        row_indices = batch["common"].value_parent_indices().to_numpy()
        weight_counts = np.bincount(
            row_indices, weight_lists.value_lengths().to_numpy()[token_ids], len(batch)
        )
        starts = np.unique(
            weight_counts.cumsum() // _WEIGHTS_PER_BATCH, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            titles = batch[start:end]
            token_slice = slice(*np.searchsorted(row_indices, [start, end]))
            common_weights = weight_lists.take(token_ids[token_slice])
            joined_weights = titles["weights"]
            title_indices = np.concatenate(
                [
                    row_indices[token_slice].repeat(common_weights.value_lengths())
                    - start,
                    np.arange(len(titles)).repeat(joined_weights.value_lengths()),
                ]
            )
            weight_arrays = [
                common_weights.flatten(),
                joined_weights.flatten().cast(weight_lists.type.value_type),
            ]
            best_ids, confidence = _argmax_categories(
                title_indices,
                pa.concat_arrays(weight_arrays),
                titles["words"].to_numpy(),
            )
            yield pa.record_batch(
                {
                    "product_id": titles["product_id"],
                    "number": best_ids,
                    "confidence": confidence,
                }
            )


def _broadcast_weights(weights: DataFrame) -> Broadcast:
    """Broadcast a ``token``-to-id mapping and an array of weight lists indexed by that id."""
    table = weights.select("token", *_WEIGHT_FIELDS).toArrow().sort_by("token")
    tokens = table["token"].combine_chunks().dictionary_encode()
    offsets = np.searchsorted(
        tokens.indices.to_numpy(), np.arange(len(tokens.dictionary) + 1)
    )
    entries = pa.StructArray.from_arrays(
        [table[name].combine_chunks() for name in _WEIGHT_FIELDS], _WEIGHT_FIELDS
    )
    token_to_id = {
        token: index for index, token in enumerate(tokens.dictionary.to_pylist())
    }
    weight_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
    return weights.sparkSession.sparkContext.broadcast((token_to_id, weight_lists))


def predict_categories(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict a ``category`` and ``confidence`` for each ``product_id`` from its ``tokens``.

    ``model`` holds the ``evidence`` of each ``token`` for a ``category``, with that category's
    ``prior`` and ``per_word`` penalty. Every title has the empty token, which word counts exclude.
    """
    categories = add_global_row_number(
        model.select("category").distinct(), ["category"], "number"
    )
    category_counts = model.groupBy("token").agg(F.count("*").alias("reach"))
    weights = checkpoint_df(
        lookup(lookup(model, categories, ["category"]), category_counts, ["token"])
    )
    is_common = col("reach") > _choose_join_category_limit(category_counts)
    weight_lists = weights.groupBy("token").agg(
        collect_list(when(~is_common, struct(*_WEIGHT_FIELDS))).alias("weights")
    )
    tokens = examples.selectExpr("product_id", "explode(tokens) AS token")
    # Drop out-of-vocabulary tokens: they carry no signal and must not penalise large categories.
    titles = (
        keep_where(lookup(tokens, weight_lists, ["token"]), "weights IS NOT NULL")
        .repartition(get_shuffle_partitions(model.sparkSession), "product_id")
        .groupBy("product_id")
        .agg(
            expr("count(*) - 1 AS words"),
            expr("collect_list(IF(size(weights) = 0, token, NULL)) AS common"),
            flatten(collect_list("weights")).alias("weights"),
        )
    )
    predictions = titles.mapInArrow(
        partial(_classify_batches, _broadcast_weights(weights.filter(is_common))),
        "product_id BIGINT, number BIGINT, confidence DOUBLE",
    )
    return lookup(predictions, categories, ["number"]).select(
        "product_id", "category", "confidence"
    )
