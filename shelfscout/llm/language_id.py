"""Language identification by multinomial naive Bayes over hashed character n-grams.

Tasks count the n-grams of all labelled texts, and Spark sums the partial counts. The model is a
matrix of languages by hash buckets, so its size does not depend on the corpus. It is broadcast in
slices of bounded size. If the languages do not fit in one slice, each slice requires a separate
pass over the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    col,
    collect_list,
    exp,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from shelfscout.llm import arrays, corpus
from shelfscout.llm.workspace import Workspace, materialize
from shelfscout.scaling.skew import keep_where, lookup

UNDETERMINED = "und"

# Prior odds that a text is in none of the languages the model was trained on.
UNKNOWN_LANGUAGE_ODDS = 0.01

# Maximum matrix cells held at once by a task or the driver. A slice has at least one language.
SLICE_CELLS = 1 << 23

_CHUNK_CHARACTERS = 1 << 16
_BATCH_NGRAMS = 1 << 18
_DOCUMENT_COUNT_BUCKET = -1


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of lowercased, space-padded text, hashed into ``2 ** bits`` buckets."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    bits: int = 17

    @property
    def slice_languages(self) -> int:
        """The number of languages per matrix slice."""
        return max(SLICE_CELLS >> self.bits, 1)

    def of(self, text: str) -> Iterator[np.ndarray]:
        """Yield n-gram bucket indices in bounded chunks, or nothing if the text has no letters."""
        if not any(map(str.isalpha, text)):
            return
        padded = f" {text.lower()} "
        for start in range(0, len(padded), _CHUNK_CHARACTERS):
            chunk = arrays.code_points(
                padded[start : start + _CHUNK_CHARACTERS + max(self.orders)]
            )
            hashes = [
                arrays.rolling_hashes(chunk, n)[:_CHUNK_CHARACTERS] for n in self.orders
            ]
            for order, order_hashes in zip(self.orders, hashes):
                # Salt by n-gram order, otherwise 'abc' and 'abbc' would always share a bucket.
                order_hashes ^= order * arrays.GOLDEN_GAMMA % (1 << 64)
            if len(buckets := np.concatenate(hashes) >> (64 - self.bits)):
                yield buckets.view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted languages, log priors, and counts ``n`` by ``lang`` and ``bucket``."""

    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    counts: DataFrame
    smoothing: float

    def slices(self) -> list[slice]:
        """Return the ranges of languages scored together. An empty model still has one slice."""
        step = self.features.slice_languages
        return [
            slice(start, start + step)
            for start in range(0, len(self.languages) or 1, step)
        ]

    def log_likelihoods(self, lang_slice: slice) -> np.ndarray:
        """Return the log probability of each bucket for the languages in ``lang_slice``."""
        languages = self.languages[lang_slice]
        slice_counts = self.counts.filter(
            col("lang").isin(*languages) & (col("bucket") != _DOCUMENT_COUNT_BUCKET)
        )
        counts_table = slice_counts.toArrow()
        row_indices = pc.index_in(
            counts_table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        matrix = np.full(
            (len(languages), 1 << self.features.bits), float(self.smoothing)
        )
        matrix[row_indices, counts_table["bucket"].to_numpy()] += counts_table[
            "n"
        ].to_numpy()
        matrix /= matrix.sum(axis=1, keepdims=True)
        return np.log(matrix, out=matrix).astype(np.float32)


def _count_ngrams(
    features: NgramFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language and bucket, and document counts per language."""
    counts, doc_counts = {}, Counter()

    def flush_counts(lang: str) -> pa.RecordBatch:
        used_buckets = np.flatnonzero(bucket_counts := counts.pop(lang))
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(used_buckets) + 1),
                "bucket": np.append(used_buckets, _DOCUMENT_COUNT_BUCKET),
                "n": np.append(bucket_counts[used_buckets], doc_counts.pop(lang)),
            }
        )

    for lang, text in arrays.rows_of(batches):
        for chunk_index, buckets in enumerate(features.of(text)):
            if lang not in counts:
                if len(counts) == features.slice_languages:
                    yield flush_counts(min(counts, key=doc_counts.get))
                counts[lang] = np.zeros(1 << features.bits, np.int64)
            doc_counts[lang] += chunk_index == 0
            np.add.at(counts[lang], buckets, 1)
    yield from map(flush_counts, list(counts))


def train_language_model(
    docs: DataFrame, features: NgramFeatures = NgramFeatures(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of each row with a non-null ``lang``, for any number of languages.

    Duplicate rows are counted each time, and texts with no letters are ignored.
    """
    lang = make_valid_utf8(col("lang").cast("string")).alias("lang")
    counts = materialize(
        docs.filter("lang IS NOT NULL")
        .select(lang, corpus.sanitized_text())
        .mapInArrow(
            partial(_count_ngrams, features), "lang STRING, bucket BIGINT, n BIGINT"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    class_sizes = (
        counts.filter(col("bucket") == _DOCUMENT_COUNT_BUCKET).toArrow().sort_by("lang")
    )
    languages = tuple(class_sizes["lang"].to_pylist())
    doc_counts = class_sizes["n"].to_numpy()
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(features, languages, log_priors, counts, smoothing)


def _compute_log_scores(
    texts: Iterable[str], rows: int, features: NgramFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse n-gram count matrix times ``weights``, and the n-gram count of each row."""
    scores = np.zeros((len(weights), rows))
    n_grams = np.zeros(rows, np.int64)
    chunks = (
        (row, buckets)
        for row, text in enumerate(texts)
        for buckets in features.of(text)
    )
    for batch in arrays.batch_by_weight(
        chunks, lambda chunk: len(chunk[1]), _BATCH_NGRAMS
    ):
        row_indices, buckets = map(list, zip(*batch))
        sizes = list(map(len, buckets))
        columns = np.concatenate(buckets)
        offsets = arrays.lengths_to_offsets(sizes)[:-1]
        np.add.at(n_grams, row_indices, sizes)
        for lang_scores, lang_weights in zip(scores, weights):
            np.add.at(
                lang_scores,
                row_indices,
                np.add.reduceat(lang_weights[columns], offsets, dtype=np.float64),
            )
    return scores.T, n_grams


def _score_model_slice(
    model: LanguageModel, lang_slice: slice, matrix: Broadcast, text: Column
) -> Column:
    """Return a slice's ``top`` log score, its language, and the log ``total`` probability."""
    features = model.features
    languages = model.languages[lang_slice]
    log_priors = model.log_priors[lang_slice]

    @arrow_udf("top DOUBLE, place BIGINT, lang STRING, total DOUBLE, n_grams BIGINT")
    def score_texts(texts: pa.Array) -> pa.Array:
        strings = (value.as_py() or "" for value in texts)
        scores, n_grams = _compute_log_scores(
            strings, len(texts), features, matrix.value
        )
        scores = scores + log_priors if languages else np.zeros((len(texts), 1))
        best = scores.argmax(axis=1)
        fields = {
            "top": scores.max(axis=1),
            # Negate the index so that taking the maximum breaks ties in favour of the first language.
            "place": -best - lang_slice.start,
            "lang": pa.array(languages or [UNDETERMINED]).take(best),
            "total": np.logaddexp.reduce(scores, axis=1),
            "n_grams": n_grams,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return score_texts(text)


def _with_slice_scores(
    docs: DataFrame, model: LanguageModel, kept: Column
) -> DataFrame:
    """Select the ``kept`` column and a ``verdicts`` array of per-slice scores for each text."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    text = corpus.sanitized_text()
    if len(slices := model.slices()) == 1:
        slice_score = _score_model_slice(
            model, slices[0], broadcast(model.log_likelihoods(slices[0])), text
        )
        return docs.select(kept, array(slice_score).alias("verdicts"))

    digest = unhex(sha2(text, 256)).alias("digest")
    slice_results = []
    with Workspace(docs.sparkSession) as work:
        texts = work.table(docs.select(text).distinct())
        for lang_slice in slices:
            matrix = broadcast(model.log_likelihoods(lang_slice))
            slice_score = _score_model_slice(model, lang_slice, matrix, col("text"))
            slice_results.append(
                work.table(texts.select(digest, slice_score.alias("verdict")))
            )
            matrix.destroy()
        by_text = reduce(DataFrame.union, slice_results).groupBy("digest")
        slice_scores = materialize(
            by_text.agg(collect_list("verdict").alias("verdicts"))
        )
    return lookup(docs.select(kept, digest), slice_scores, ["digest"]).drop("digest")


def _with_predicted_language(
    docs: DataFrame, model: LanguageModel, kept: Column
) -> DataFrame:
    """Select the ``kept`` column and add ``lang_pred``, ``score`` and ``has_letter``."""
    best = col("best")
    unknown_log_score = (
        np.log(UNKNOWN_LANGUAGE_ODDS).item()
        - best.n_grams * np.log(1 << model.features.bits).item()
    )
    normaliser = aggregate(
        sort_array("verdicts"),
        exp(unknown_log_score - best.top),
        lambda acc, slice_score: acc + exp(slice_score.total - best.top),
    )
    is_determined = (best.n_grams > 0) & lit(bool(model.languages))
    scored = _with_slice_scores(docs, model, kept).withColumn(
        "best", array_max("verdicts")
    )
    return scored.withColumns(
        {
            "lang_pred": when(is_determined, best.lang).otherwise(UNDETERMINED),
            "score": when(is_determined, 1 / normaliser).otherwise(0.0),
            "has_letter": best.n_grams > 0,
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score``, using only the text.

    The posterior includes an unknown-language class with a uniform distribution over buckets. It is
    never predicted, but lowers the score of texts that resemble none of the trained languages. This
    requires a few thousand training words per language; with fewer, smoothing makes every language
    nearly as uniform as the unknown class.

    Ties are broken alphabetically. The result is undetermined, with a score of 0, if the text is
    null or has no letters, or if the model has no languages.
    """
    return _with_predicted_language(docs, model, corpus.doc_id()).select(
        "doc_id", "lang_pred", "score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.8
) -> DataFrame:
    """Keep the rows whose predicted language scores at least ``min_score``.

    The default rejects isolated words that match several languages, and texts that match none, such
    as those in another script. A model with no languages rejects only texts with no letters.
    """
    scored = _with_predicted_language(docs, model, struct("*").alias("row"))
    threshold = min_score if model.languages else 0
    return keep_where(scored, f"has_letter AND score >= {threshold}D").select("row.*")
