"""Join, ranking and partitioning helpers shared by the other operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.limits import BROADCAST_ROWS, LIST_REQUESTS, TASK_BYTES, TINY_BYTES
from lurelens.operators.lookup import salted_join
from lurelens.sources.scratch import materialize_with_count

# The sizeInBytes that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column through a generator so that Catalyst does not inline it into downstream filters."""
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the broadcast limit.

    Assumes narrow, numeric rows. Use a ``SizedTable`` for rows containing strings.
    """
    return F.broadcast(df) if row_count <= BROADCAST_ROWS.of(df) else df


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join a summary that has one row per key, or at most one row if there are no keys."""
    if keys:
        return df.join(summary, list(keys), "left")
    scalar_subquery = summary.select(F.struct(*summary.columns)).scalar()
    return (
        df.withColumn("_summary", scalar_subquery)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def cross_join_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``items``, such as the days or columns of a report.

    The items are counted and collected into arrays of bounded length, each of which is joined to every row.
    """
    items, item_count = materialize_with_count(items)
    num_buckets = item_count // LIST_REQUESTS.of(df) + 1
    items_agg = F.collect_list(F.struct(*items.columns)).alias("_items")
    if num_buckets == 1:
        return df.withColumn("_items", items.agg(items_agg).scalar()).select(
            *df.columns, F.inline("_items")
        )
    buckets = items.groupBy(
        F.pmod(F.xxhash64(*items.columns), F.lit(num_buckets)).alias("_list")
    ).agg(items_agg)
    replicated_df = df.withColumn(
        "_list", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return salted_join(replicated_df, buckets, ["_list"], spread_by=df.columns).select(
        *df.columns, F.inline("_items")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a skewed group costs no more than a small one.
    """
    if not keys:
        df = df.orderBy(*order).limit(top_n)
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(f"{rank_col} <= {top_n}")


def collect_in_order(order: Column | str, value: Column) -> Column:
    """Collect values into an array sorted by ``order``. Use only for groups known to be small."""
    return F.sort_array(F.collect_list(F.struct(order, value.alias("item"))))["item"]


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized table across all cores before expensive per-row work.

    Tables that already have at least one partition per core are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def _source_bytes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each source table of ``df`` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]


def is_tiny(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are known to total less than ``TINY_BYTES``."""
    return sum(_source_bytes(df)) < TINY_BYTES.of(df)


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny materialized table to one partition so that Spark can group and sort it without extra stages."""
    return df.coalesce(1) if is_tiny(df) else df


def join_locally_if_tiny(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames, using a single task to avoid a broadcast job if both are tiny."""
    if is_tiny(left) and is_tiny(right):
        left = left.coalesce(1)
        right = right.coalesce(1).hint("shuffle_hash")
    return left.join(right, list(keys), how)


def _estimate_task_count(df: DataFrame) -> int:
    return sum(
        size for size in _source_bytes(df) if size < _UNKNOWN_BYTES
    ) // TASK_BYTES.of(df)


def choose_bucket_count(grouped_df: DataFrame) -> int:
    """Return the bucket count for storing an aggregate by its grouping keys, or 0 if it is too small to benefit.

    The count is a divisor or multiple of the shuffle partition count, so that no task writes a file to every bucket.
    """
    spark = grouped_df.sparkSession
    if not (num_tasks := _estimate_task_count(grouped_df)):
        return 0
    min_buckets = max(num_tasks, spark.sparkContext.defaultParallelism)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    divisors = (
        count
        for count in range(min_buckets, shuffle_partitions)
        if shuffle_partitions % count == 0
    )
    num_buckets = next(
        divisors, shuffle_partitions * math.ceil(min_buckets / shuffle_partitions)
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before expensive work that adaptive query execution would coalesce into too few tasks.

    Small inputs get one to three tasks per core. For large inputs, the task count scales with source size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(
            parallelism,
            min(shuffle_partitions, 3 * parallelism),
            _estimate_task_count(df),
        ),
        *keys,
    )
