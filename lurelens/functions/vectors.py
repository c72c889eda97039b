"""Vector column expressions. A vector is a struct of ascending ``indices`` and their ``weights``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_TYPE = "struct<indices:array<int>,weights:array<double>>"


def sparse_vector(indices: Column, weights: Column) -> Column:
    return F.struct(indices.alias("indices"), weights.alias("weights"))


def dense_vector(weights: Column) -> Column:
    return sparse_vector(F.sequence(F.lit(0), F.size(weights) - 1), weights)


def explode_vector(vector_col: str = "vector") -> Column:
    """Generate one ``(idx, weight)`` row per entry of the named vector column."""
    return F.inline(
        F.arrays_zip(f"{vector_col}.indices", f"{vector_col}.weights")
    ).alias("idx", "weight")


def to_dense_array(width: int, vector_col: str = "vector") -> Column:
    """Convert the named vector column to a dense array of length ``width``, filling missing entries with zero."""
    weight = f"coalesce(get({vector_col}.weights, int(array_position({vector_col}.indices, i)) - 1), 0)"
    return F.expr(f"transform(sequence(0, {width - 1}), i -> {weight})")


def squared_distance(vector_col: str, centroid_col: str) -> Column:
    """Compute the squared Euclidean distance from a vector to a centroid.

    The centroid is a struct of dense ``weights`` and their squared norm, ``square``. Only the vector's stored entries
    are visited, and the result is exactly 0 when the two are equal.
    """

    def build_sum(term: str) -> str:
        return f"aggregate(zip_with({vector_col}.indices, {vector_col}.weights, (i, x) -> {term}), 0D, (a, b) -> a + b)"

    weight = f"{centroid_col}.weights[i]"
    remaining_squared_norm = (
        f"greatest({centroid_col}.square - {build_sum(f'{weight} * {weight}')}, 0)"
    )
    return F.expr(f"{build_sum(f'pow(x - {weight}, 2)')} + {remaining_squared_norm}")


def sum_of_squares(values: Column) -> Column:
    return F.aggregate(
        values.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )


def l2_norm(values: Column) -> Column:
    return F.sqrt(sum_of_squares(values))


def l2_normalize(values: Column) -> Column:
    """Scale an array to unit L2 norm. The array must not be all zeros."""
    values = values.cast("array<double>")
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda acc: F.transform(values, lambda x: F.try_divide(x, F.sqrt(acc))),
    )


def is_valid_embedding(embedding: Column, dimensions: int) -> Column:
    """Check for exactly ``dimensions`` finite, non-null values that are not all zero. The result is never null."""
    norm = l2_norm(embedding)
    return F.coalesce(
        (F.size(embedding) == dimensions) & (norm > 0) & (norm < float("inf")),
        F.lit(False),
    )


def hash_to_uniform(key: Column | str, seed: int = 0) -> Column:
    """Hash the key and seed to a deterministic pseudo-random number in (0, 1]."""
    return (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(2**50)) + 1) / 2**50


def fingerprint(*cols: Column) -> Column:
    """Compute a 128-bit digest of the columns, used as a grouping and join key for identical vectors."""
    hashes = (F.xxhash64(F.lit(seed), *cols) for seed in (1, 2))
    return F.concat(*[F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes])
