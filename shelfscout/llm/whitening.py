"""PCA whitening of embeddings: project onto the top principal components and scale to unit variance.

Tasks centre their vectors before multiplying, and their moments are merged by tree aggregation
(Chan, Golub and LeVeque, 1979), so a mean far from zero causes no loss of precision. The driver
collects a single dimensions x dimensions matrix regardless of the number of vectors; ``spectrum``
computes its eigendecomposition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, length, mode, size

from shelfscout.llm.spectrum import compute_top_eigenpairs
from shelfscout.session import get_shuffle_partitions

# Number of partial results that each task merges during tree aggregation.
FAN_IN = 64

_MOMENTS_SCHEMA = "count BIGINT, mean BINARY, scatter BINARY"


@dataclass(frozen=True)
class Moments:
    """Count, mean and scatter matrix (summed outer products of deviations) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        """Compute the moments of the rows of a matrix."""
        # Shift by the first vector so that constant dimensions have exactly zero deviation.
        shifted = vectors - vectors[0]
        centred = shifted - (shifted_mean := shifted.mean(axis=0))
        return cls(len(vectors), vectors[0] + shifted_mean, centred.T @ centred)

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of vectors."""
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (normalised by ``count``)."""
        return self.scatter / max(self.count, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` of ``count`` vectors and their top principal ``components`` as unit-norm rows."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, moments: Moments, components: int) -> WhiteningModel:
        """Build a model from moments, keeping at most ``components`` principal components."""
        variances, eigenvectors = compute_top_eigenpairs(moments.covariance, components)
        return cls(
            moments.count,
            moments.mean,
            eigenvectors,
            variances,
            moments.covariance.trace(),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def _filter_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask and a matrix of the vectors with exactly ``dimensions`` elements, all finite."""
    valid_mask = np.array(pc.list_value_length(vectors).fill_null(-1)) == dimensions
    values = vectors.filter(valid_mask).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(valid_mask.sum(), dimensions)
    valid_mask[valid_mask] = finite_mask = np.isfinite(matrix).all(axis=1)
    return valid_mask, matrix[finite_mask]


def _serialize_moments(partials: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
    """Merge a task's moments into a single-row Arrow batch; yield nothing for empty input."""
    partials = iter(partials)
    if first := next(partials, None):
        total = reduce(Moments.merged, partials, first)
        row = [[total.count], [total.mean.tobytes()], [total.scatter.tobytes()]]
        yield pa.record_batch(row, ["count", "mean", "scatter"])


def _deserialize_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        for count, *buffers in zip(*batch.columns):
            mean, scatter = (np.frombuffer(buffer.as_py()) for buffer in buffers)
            yield Moments(count.as_py(), mean, scatter.reshape(len(mean), len(mean)))


def _tree_merge_moments(partials: DataFrame) -> DataFrame:
    """Tree-aggregate partial moments into a single row, or no rows for empty input."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_moments(_deserialize_moments(batches))

    num_partitions = max(get_shuffle_partitions(partials.sparkSession), 2)
    while num_partitions > 1:
        num_partitions = -(-num_partitions // FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_partition, _MOMENTS_SCHEMA
        )
    return partials


def _aggregate_moments(rows: DataFrame, vector: Column, dimensions: int) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (_filter_valid_vectors(batch[0], dimensions)[1] for batch in batches)
        return _serialize_moments(map(Moments.of, filter(len, matrices)))

    return _tree_merge_moments(
        rows.select(vector.alias("vector")).mapInArrow(
            aggregate_partition, _MOMENTS_SCHEMA
        )
    )


def _collect_moments(moments_df: DataFrame, dimensions: int) -> Moments:
    empty_moments = Moments(0, np.zeros(dimensions), np.zeros((dimensions, dimensions)))
    return next(_deserialize_moments(moments_df.toArrow().to_batches()), empty_moments)


def compute_moments(rows: DataFrame, vector: Column, dimensions: int) -> Moments:
    """Compute the moments of the vectors with exactly ``dimensions`` elements, all finite."""
    return _collect_moments(_aggregate_moments(rows, vector, dimensions), dimensions)


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite numbers."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < np.inf).eqNullSafe(True)


def infer_dimensions(rows: DataFrame, column: str) -> int:
    """Return the most common length of non-empty finite vectors (largest on ties), or 0 if none."""
    lengths = rows.filter(is_finite(col(column))).select(size(column).alias("length"))
    (mode_length,) = (
        lengths.filter("length > 0").agg(-mode(-col("length"), True)).first()
    )
    return mode_length or 0


def fit_whitening(
    rows: DataFrame,
    column: str = "embedding",
    components: int = 16,
    dimensions: int | None = None,
) -> WhiteningModel:
    """Fit a whitening model on the vectors in ``column``, without deduplicating them.

    Vectors are skipped if they are null, contain a null or non-finite element, or have a length
    other than ``dimensions``, which defaults to the most common length. Other columns are ignored.
    Zero-variance directions cannot be scaled, so the model may have fewer components than requested:
    none for a single vector or an empty table. Components with equal variance are still orthogonal.
    """
    dimensions = infer_dimensions(rows, column) if dimensions is None else dimensions
    return WhiteningModel.of(compute_moments(rows, col(column), dimensions), components)


def save_moments(
    rows: DataFrame, path: str, dimensions: int, column: str = "embedding"
) -> None:
    """Write the sufficient statistics for fitting one batch of vectors to a new Parquet table.

    The table has one row, or none if no vector is valid under the rules of ``fit_whitening``.
    """
    _aggregate_moments(rows, col(column), dimensions).write.parquet(path)


def fit_from_saved_moments(
    spark: SparkSession, paths: Sequence[str], components: int = 16
) -> WhiteningModel:
    """Fit a model from saved moments, equivalent to ``fit_whitening`` on the union of the batches.

    Adding a batch takes one pass over only its own vectors; to drop an old batch, omit its path.
    """
    partials = spark.read.schema(_MOMENTS_SCHEMA).parquet(*paths)
    if partials.select(length("mean")).distinct().count() > 1:
        raise ValueError("The deliveries have vectors of different lengths.")
    return WhiteningModel.of(
        _collect_moments(_tree_merge_moments(partials), 0), components
    )


def whiten_vector(spark: SparkSession, model: WhiteningModel, vector: Column) -> Column:
    """Project a vector onto the scaled components; return null for vectors a fit would skip."""
    projection = model.components.T / np.sqrt(model.variances)
    broadcast_params = spark.sparkContext.broadcast((model.mean, projection))

    @arrow_udf("ARRAY<DOUBLE>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, matrix = broadcast_params.value
        valid_mask, valid_vectors = _filter_valid_vectors(vectors, len(mean))
        offsets = np.append(0, valid_mask.cumsum() * matrix.shape[1]).astype(np.int32)
        coordinates = ((valid_vectors - mean) @ matrix).ravel()
        return pa.ListArray.from_arrays(
            offsets, coordinates, mask=pa.array(~valid_mask)
        )

    return project(vector)


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Apply ``whiten_vector`` to ``column``, preserving duplicate rows and all other columns."""
    return rows.withColumn(column, whiten_vector(rows.sparkSession, model, col(column)))


def compute_whitening_error(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training vectors this is only rounding error; on other vectors it measures drift.
    """
    num_components = len(model.variances)
    moments = compute_moments(
        rows, whiten_vector(rows.sparkSession, model, col(column)), num_components
    )
    return float(np.abs(moments.covariance - np.eye(num_components)).max(initial=0.0))
