"""Joins for skewed data, where one key, such as a heavily duplicated vector, may cover a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from lurelens.limits import BROADCAST_BYTES, BROADCAST_ROWS, SALT_ROWS, SLICE_ROWS
from lurelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_HOT_KEYS_PER_PARTITION = 4

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8


def _null_key_predicate(keys: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in keys)


def _row_bytes(schema: StructType) -> Column:
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    names = [
        field.name
        for field in schema
        if isinstance(field.dataType, variable_length_types)
    ]
    length_exprs = (f"coalesce(octet_length(string(`{name}`)), 0)" for name in names)
    return F.expr(" + ".join([f"{8 * len(schema)}L", *length_exprs]))


class SizedTable(NamedTuple):
    """A materialized table with size statistics.

    ``length`` is the row count, ``size`` the estimated total bytes and ``widest`` the estimated bytes of the largest
    row. ``measures`` holds the values of any additional aggregates.
    """

    rows: DataFrame
    length: int
    size: int
    widest: int
    measures: list

    @classmethod
    def of(cls, df: DataFrame, *measures: Column) -> SizedTable:
        size_aggs = (
            F.count("*"),
            F.sum(_row_bytes(df.schema)),
            F.max(_row_bytes(df.schema)),
        )
        materialized, num_rows, num_bytes, max_row_bytes, *metrics = (
            materialize_with_metrics(df, *size_aggs, *measures)
        )
        return cls(materialized, num_rows, num_bytes or 0, max_row_bytes or 0, metrics)

    @property
    def is_small(self) -> bool:
        return self.length <= BROADCAST_ROWS.of(
            self.rows
        ) and self.size <= BROADCAST_BYTES.of(self.rows)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast limits."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def look_up(
    df: DataFrame, lookup: DataFrame, join_key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key. Supports inner, left, semi and anti joins.

    A lookup table within the row and byte limits is broadcast. For a larger one, only the entries for the hottest
    keys are broadcast. Rows with those keys, or with null or oversized keys that cannot match, avoid the shuffle.
    All other rows use a shuffle join.
    """
    keys = [join_key] if isinstance(join_key, str) else list(join_key)
    lookup = SizedTable.of(lookup)
    if lookup.is_small:
        return df.join(lookup.for_join, keys, how)

    max_hot_keys = min(BROADCAST_ROWS.of(df), BROADCAST_BYTES.of(df) // lookup.widest)
    is_unmatchable = F.expr(_null_key_predicate(keys)) | (
        _row_bytes(df.select(*keys).schema) > lookup.widest
    )
    key_counts = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_uses"))
        .filter(f"_uses > {SLICE_ROWS.of(df)}")
    )
    hot_keys = F.broadcast(
        materialize(
            key_counts.filter(~is_unmatchable)
            .orderBy(F.desc("_uses"))
            .limit(max_hot_keys)
        )
    )
    flagged = df.join(hot_keys, keys, "left")
    skip_shuffle = F.isnotnull("_uses") | is_unmatchable
    unshuffled = flagged.filter(skip_shuffle).join(
        F.broadcast(lookup.rows.join(hot_keys, keys, "left_semi")), keys, how
    )
    return (
        flagged.filter(~skip_shuffle)
        .join(lookup.rows, keys, how)
        .union(unshuffled)
        .drop("_uses")
    )


def prefilter_by_key_hash(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may be in ``lookup``, without shuffling ``df``.

    Broadcasts a size-bounded bitmap with one bit per key hash, like a single-hash Bloom filter. No matching row is
    dropped, but false positives are possible, so an exact join must follow.
    """
    word_mask = (1 << max(BROADCAST_ROWS.of(df).bit_length() - 1, 0)) - 1
    key_hash = f"xxhash64({', '.join(keys)})"
    word = F.expr(f"shiftright({key_hash}, 6) & {word_mask}")
    bit = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap = F.broadcast(
        lookup.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    )
    return df.join(
        bitmap, (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0)
    ).drop("_word", "_bits")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join to a table whose rows are too wide to broadcast. ``df`` is scanned twice.

    Rows with hot keys are salted by a hash of ``spread_by``, and the matching ``lookup`` rows are replicated for each
    salt. Only the list of hot keys is broadcast; any other key fills at most a quarter of a task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = SALT_ROWS.of(df)
    salts = F.least(
        F.ceil(F.count("*") / rows_per_salt),
        F.lit(_SALTS_PER_PARTITION * num_partitions),
    ).alias("salts")
    skewed = (
        df.groupBy(*keys).agg(salts, F.count("*").alias("uses")).filter("salts > 1")
    )
    hot_keys, num_hot = materialize_with_count(
        skewed.orderBy(F.desc("uses")).limit(_HOT_KEYS_PER_PARTITION * num_partitions)
    )
    if not num_hot:
        return df.join(lookup, list(keys), how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(hot_keys.drop("uses")), list(keys), "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    num_salts = F.coalesce("salts", F.lit(1))
    row_hash = F.xxhash64(*spread_by)
    salted = add_salt(
        df,
        F.when(F.expr(_null_key_predicate(keys)), row_hash).otherwise(
            F.pmod(row_hash, num_salts)
        ),
    )
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
