"""Row numbers, lag/lead and running totals over groups that may be too large for one task.

A standard window sends each group to a single task. This module splits skewed groups into slices
of consecutive rows. Windows run per slice, and one summary row per slice propagates boundary
values and subtotals between slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import lookup, top_n_per_group
from shelfscout.session import get_shuffle_partitions

# Slices are hash-partitioned, so they must be smaller than a shuffle partition to balance the load.
SLICES_PER_PARTITION = 8

# Rows sampled per slice of input. A group with at least this many samples is considered skewed.
SAMPLES_PER_SLICE = 20

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def top(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based row number in ``place``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def _sort_with_monotonic_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Sort rows globally and add a monotonically increasing, non-consecutive id.

    Spark samples the range boundaries, so the result is checkpointed to keep them fixed.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    return checkpoint_df(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Sort rows globally and add consecutive row numbers in the bigint column ``output_col``.

    Only one count per partition is collected. If ``num_partitions`` is omitted, Spark chooses it.
    """
    sorted_df = _sort_with_monotonic_id(df, order_by, output_col, num_partitions)
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, partition_offset + col(output_col) % (1 << _ROW_BITS)
    )


def nulls_last(column: str) -> Column:
    """Build a nulls-last sort key for ``column``, for use with ``slice_skewed_groups``."""
    return struct(isnull(column).alias("missing"), column)


def slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``_order`` and, in skewed groups, ``_slice`` for use by ``add_group_window_columns``.

    ``order_by`` is ascending with nulls first and must be unique within a group. If ``keys`` is
    empty, all rows form one group. ``df`` is read several times, so pass a scan or a checkpoint.
    Regardless of input size, there are only a few skewed groups and slices per shuffle partition.
    Skew is detected by sampling, which affects how work is distributed but never the result.
    """
    spark = df.sparkSession
    keyed_df = df.withColumn("_order", struct(*order_by))
    slice_size = (
        df.count() // (SLICES_PER_PARTITION * get_shuffle_partitions(spark)) + 1
    )

    def assign_slices(skewed_df: DataFrame) -> DataFrame:
        sorted_df = _sort_with_monotonic_id(skewed_df, [*keys, "_order"], "_slice")
        return sorted_df.withColumn("_slice", expr(f"_slice DIV {slice_size}"))

    if not keys:
        return assign_slices(keyed_df)
    sample_df = df.select(*keys).sample(
        min(1.0, SAMPLES_PER_SLICE / slice_size), seed=0
    )
    frequent_keys = (
        sample_df.groupBy(*keys)
        .count()
        .filter(f"count >= {SAMPLES_PER_SLICE}")
        .drop("count")
    )
    collected_keys = frequent_keys.toArrow()
    unsliced_df = keyed_df.withColumn("_slice", lit(None).cast("bigint"))
    if collected_keys.num_rows == 0:
        return unsliced_df
    hot_keys = broadcast(spark.createDataFrame(collected_keys, frequent_keys.schema))
    skewed_df = assign_slices(lookup(keyed_df, hot_keys, keys, "left_semi"))
    return lookup(unsliced_df, hot_keys, keys, "left_anti").union(skewed_df)


def add_group_window_columns(
    sliced_df: DataFrame,
    keys: Sequence[str],
    neighbours: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add group-level window columns to the output of ``slice_skewed_groups``.

    The new columns are ``position`` (1-based) and ``group_size``; the structs ``previous`` and
    ``following``, which hold the lag and lead of the ``neighbours`` columns and are null at group
    boundaries; and one running sum, including the current row, per entry in ``totals``. Spark
    prunes any that are unused.
    """
    sum_exprs = {"position": lit(1), **(totals or {})}
    neighbour_struct = struct(*neighbours or ["_order"])

    slice_summaries = (
        sliced_df.filter("_slice IS NOT NULL")
        .groupBy(*keys, "_slice")
        .agg(
            min_by(neighbour_struct, "_order").alias("_first"),
            max_by(neighbour_struct, "_order").alias("_last"),
            *(F.sum(value).alias(name) for name, value in sum_exprs.items()),
        )
    )
    group_window = Window.partitionBy(*keys)
    cross_slice_window = group_window.orderBy("_slice")
    preceding_slices_window = cross_slice_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_struct = struct(
        lag("_last").over(cross_slice_window).alias("previous"),
        lead("_first").over(cross_slice_window).alias("following"),
        F.sum("position").over(group_window).alias("group_size"),
        *(F.sum(name).over(preceding_slices_window).alias(name) for name in sum_exprs),
    )
    carry_df = slice_summaries.select(*keys, "_slice", carry_struct.alias("_carry"))

    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_slice_window = slice_window.orderBy("_order")
    running_window = ordered_slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed_df = sliced_df.withColumns(
        {
            "previous": lag(neighbour_struct).over(ordered_slice_window),
            "following": lead(neighbour_struct).over(ordered_slice_window),
            "group_size": count("*").over(slice_window),
            **{
                name: F.sum(value).over(running_window)
                for name, value in sum_exprs.items()
            },
        }
    )
    return (
        lookup(windowed_df, broadcast(carry_df), [*keys, "_slice"])
        .withColumns(
            {
                "previous": expr("coalesce(previous, _carry.previous)"),
                "following": expr("coalesce(following, _carry.following)"),
                "group_size": expr("coalesce(_carry.group_size, group_size)"),
                **{
                    name: expr(f"nvl({name}, 0) + nvl(_carry.{name}, 0)")
                    for name in sum_exprs
                },
            }
        )
        .drop("_carry")
    )


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of a numeric column for groups of any size, ignoring nulls."""
    value_counts = checkpoint_df(
        df.dropna(subset=[column]).groupBy(*keys, column).count()
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("_all"))
    sliced_df = slice_skewed_groups(value_counts, keys, [column])
    cumulative_counts = add_group_window_columns(
        sliced_df, keys, totals={"_upto": col("count")}
    )
    return (
        lookup(cumulative_counts, group_sizes, keys)
        .filter("2 * _upto >= _all AND 2 * (_upto - count) <= _all")
        .groupBy(*keys)
        .agg(avg(column).alias("median"))
    )


def _with_running_k_smallest(
    df: DataFrame, window: WindowSpec, value_col: str, k: int
) -> DataFrame:
    """Add ``least``, an ascending array of the ``k`` smallest values up to each row.

    Each pass computes a running minimum and forwards the larger compared value to the next pass.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    rank_cols = [f"_place_{rank}" for rank in range(k)]
    df = df.withColumn("_contender", col(value_col))
    for rank_col in rank_cols:
        df = df.withColumn(
            "_holder", F.min("_contender").over(preceding_window)
        ).withColumns(
            {
                rank_col: expr("least(_holder, _contender)"),
                "_contender": expr(
                    "CASE WHEN _holder > _contender THEN _holder"
                    " WHEN _holder < _contender THEN _contender END"
                ),
            }
        )
    k_smallest = array_compact(array(*rank_cols))
    return df.withColumn("least", k_smallest).drop("_holder", "_contender", *rank_cols)


def add_running_k_smallest(
    sliced_df: DataFrame, keys: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Add ``least``, the running ``k`` smallest values, to the output of ``slice_skewed_groups``.

    Values must be distinct within a group. Rows with a null value get a result but do not
    contribute to it.
    """
    slice_key = [*keys, "_slice"]
    skewed_df = sliced_df.filter("_slice IS NOT NULL").select(*slice_key, value_col)
    smallest_per_slice = top_n_per_group(
        skewed_df, slice_key, [asc_nulls_last(value_col)], k
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice", "place")
    carry_df = (
        _with_running_k_smallest(smallest_per_slice, cross_slice_window, value_col, k)
        .withColumn("_inherited", lag("least").over(cross_slice_window))
        .filter("place = 1")
        .select(*slice_key, explode("_inherited").alias(value_col))
    )
    # Values from earlier slices have a null ``_order``, so they sort before the slice's own rows.
    seeded_df = sliced_df.unionByName(carry_df, allowMissingColumns=True)
    ordered_slice_window = Window.partitionBy(*slice_key).orderBy("_order")
    return _with_running_k_smallest(
        seeded_df, ordered_slice_window, value_col, k
    ).filter("_order IS NOT NULL")
