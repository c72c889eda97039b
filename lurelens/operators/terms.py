"""Tokenise window slices into a ``terms`` array with one element per occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelens.functions.text import path_segments, words
from lurelens.operators.lookup import SizedTable
from lurelens.operators.relational import with_column_evaluated_once
from lurelens.operators.windows import WINDOW_KEY, has_sliced_windows


def with_path_terms(slices: DataFrame) -> DataFrame:
    """Add the path segments and their bigrams as ``terms``, including bigrams that span two requests.

    Each slice is tokenised independently. The bigram that spans two slices of a skewed window is rebuilt from
    the last segment of one slice and the first segment of the next.
    """
    bigrams_sql = "transform(slice(segments, 2, size(segments)), (segment, i) -> concat(segments[i], ' ', segment))"
    segmented = with_column_evaluated_once(slices, "segments", path_segments("paths"))
    tokenised = segmented.selectExpr(
        "* EXCEPT (segments)", f"concat(segments, {bigrams_sql}) AS terms"
    )
    if not has_sliced_windows(slices):
        return tokenised
    previous_segment = F.lag("closing").over(
        Window.partitionBy(*WINDOW_KEY).orderBy("slice")
    )
    boundary_bigrams = SizedTable.of(
        segmented.filter("sliced AND size(segments) > 0")
        .selectExpr(
            *WINDOW_KEY,
            "slice",
            "segments[0] AS opening",
            "element_at(segments, -1) AS closing",
        )
        .select(
            *WINDOW_KEY,
            "slice",
            F.concat(previous_segment, F.lit(" "), "opening").alias("seam"),
        )
    )
    skewed_slices = tokenised.filter("sliced").join(
        boundary_bigrams.for_join, [*WINDOW_KEY, "slice"], "left"
    )
    skewed_slices = skewed_slices.selectExpr(
        *slices.columns, "concat(terms, array_compact(array(seam))) AS terms"
    )
    return tokenised.filter("NOT sliced").union(skewed_slices)


def with_request_words(slices: DataFrame) -> DataFrame:
    """Add the words of the raw request lines as ``terms``."""
    return slices.withColumn("terms", words(F.array_join("request_lines", " ")))


TOKENISERS = {"path terms": with_path_terms, "request words": with_request_words}


def count_terms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute term frequencies (``tf``) in long format, with one row per key and ``term``."""
    occurrences = df.select(*keys, F.explode_outer("terms").alias("term")).filter(
        "term IS NOT NULL"
    )
    return occurrences.groupBy(*keys, "term").agg(F.count("*").alias("tf"))
