"""Skew-safe row numbering, running sums and percentiles that never send a large group to a single task.

Each operator splits sorted rows into ranges of bounded size, processes the ranges independently, and then
propagates one summary row per range to subsequent ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.limits import SLICE_ROWS, Limit
from lurelens.operators.lookup import SizedTable
from lurelens.operators.relational import join_summary, is_tiny
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import create_local_df

UNSLICED = ("0 AS slice", "false AS sliced")


def partition_by_range(
    df: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Materialize the rows in sorted range partitions of roughly equal size.

    Adds ``band``, the partition id, and ``ordinal``, a unique, non-consecutive id that increases in sort order.
    Spark chooses the partition count if ``num_partitions`` is omitted.
    """
    if num_partitions is None:
        sorted_df = df.orderBy(*order)
    else:
        sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
            *order
        )
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS band",
            "monotonically_increasing_id() AS ordinal",
        )
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers, starting at 1."""
    partitioned_df = partition_by_range(df, order)
    partition_stats = (
        partitioned_df.groupBy("band").agg(F.count("*"), F.min("ordinal")).collect()
    )
    offsets, preceding_rows = [], 0
    for partition_id, row_count, first_ordinal in sorted(partition_stats):
        offsets.append((partition_id, preceding_rows + 1 - first_ordinal))
        preceding_rows += row_count
    joined_df = partitioned_df.join(
        F.broadcast(
            create_local_df(df.sparkSession, offsets, "band int, _shift bigint")
        ),
        "band",
    )
    return joined_df.withColumn(output_col, F.expr("ordinal + _shift")).drop(
        "band", "ordinal", "_shift"
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: Limit = SLICE_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Return the unshuffled rows of groups within the limit, and the rows of skewed groups (``None`` if absent).

    Skewed groups are split into consecutive slices within the limit, numbered from 0 per group in ``slice``.
    """
    max_rows = limit.of(df)
    skewed_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("group_rows"))
        .filter(f"group_rows > {max_rows}")
    )
    skewed_keys = SizedTable.of(skewed_keys)
    if not skewed_keys.length:
        return df, None

    flagged_df = join_summary(df, skewed_keys.for_join, keys)
    partitioned_df = partition_by_range(
        flagged_df.filter("group_rows IS NOT NULL").select(*df.columns), [*keys, *order]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = SizedTable.of(
        partitioned_df.groupBy(*keys, "band")
        .agg(
            F.min("ordinal").alias("first_ordinal"),
            F.ceil(F.count("*") / max_rows).alias("slices"),
        )
        .withColumn(
            "first_slice", F.coalesce(F.sum("slices").over(preceding_window), F.lit(0))
        )
    )
    sliced_df = partitioned_df.join(slice_offsets.for_join, [*keys, "band"])
    sliced_df = sliced_df.selectExpr(
        *df.columns,
        f"int(first_slice + (ordinal - first_ordinal) div {max_rows}) AS slice",
    )
    return flagged_df.filter("group_rows IS NULL").select(*df.columns), sliced_df


def slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``slice`` number and a ``sliced`` flag marking skewed groups. All other groups get slice 0."""
    regular_df, skewed_df = split_skewed_groups(df, keys, order)
    regular_df = regular_df.selectExpr("*", *UNSLICED)
    return (
        regular_df
        if skewed_df is None
        else regular_df.union(skewed_df.withColumn("sliced", F.lit(True)))
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add per-group running sums that include the current row. ``sum_cols`` maps output names to input columns."""

    def running_sum_exprs(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(column).over(window) for name, column in sum_cols.items()}

    regular_df, skewed_df = split_skewed_groups(df, keys, order)
    regular_sums = regular_df.withColumns(running_sum_exprs(*keys))
    if skewed_df is None:
        return regular_sums
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = skewed_df.groupBy(*keys, "slice").agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    prefix_sums = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in sum_cols
        )
    )
    slice_offsets = totals.select(*keys, "slice", prefix_sums.alias("carried"))
    slice_sums = skewed_df.withColumns(running_sum_exprs(*keys, "slice")).join(
        slice_offsets, [*keys, "slice"]
    )
    return regular_sums.union(
        slice_sums.selectExpr(
            *df.columns, *(f"{name} + carried.{name}" for name in sum_cols)
        )
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the per-group running sum of ``value_col``, including the current row."""
    return running_sums(df, keys, order, {output_col: value_col})


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    """Return each group's linearly interpolated percentile as ``threshold``.

    Spark's built-in ``percentile`` holds a whole group in one task's memory, so it is only used when all
    groups are small. Otherwise, a cumulative count locates the two values to interpolate between.
    """
    non_null_df = df.select(*keys, value_col).filter(f"{value_col} IS NOT NULL")
    group_sizes = non_null_df.groupBy(*keys).agg(F.count("*").alias("size"))
    if group_sizes.filter(f"size > {SLICE_ROWS.of(df)}").isEmpty():
        return non_null_df.groupBy(*keys).agg(
            F.percentile(value_col, quantile).alias("threshold")
        )

    counts = materialize(
        non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("equal"))
    )
    positions = counts.groupBy(*keys).agg(
        F.expr(f"{quantile}D * (sum(equal) - 1) AS position")
    )
    ranked_df = join_summary(
        running_sum(counts, keys, [value_col], "equal", "reached"),
        materialize(positions),
        keys,
    )
    bounds = ranked_df.groupBy(*keys).agg(
        F.expr(f"min({value_col}) FILTER (WHERE reached > floor(position)) AS below"),
        F.expr(f"min({value_col}) FILTER (WHERE reached > ceil(position)) AS above"),
        F.expr("min(position - floor(position)) AS part"),
    )
    return bounds.selectExpr(*keys, "below + (above - below) * part AS threshold")


def with_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    """Add the ``exact_percentile`` of each row's group as ``threshold``. Rows with a null key get a null threshold."""
    if keys and is_tiny(df):
        keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        threshold = F.percentile(value_col, quantile).over(Window.partitionBy(*keys))
        return df.withColumn("threshold", F.when(keys_not_null, threshold))
    thresholds = SizedTable.of(exact_percentile(df, keys, value_col, quantile))
    return join_summary(df, thresholds.for_join, keys).select(*df.columns, "threshold")
