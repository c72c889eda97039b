"""Vector deduplication. Scanner traffic is repetitive, so distances are computed once per distinct vector."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.operators.metrics import COSINE, Metric
from lurelens.operators.windows import WINDOW_ORDER
from lurelens.sources.scratch import materialize_with_count


@dataclass(frozen=True)
class Points:
    """A materialized table of vectors, each with a unique ``id`` and a ``fingerprint``, and their distance metric."""

    rows: DataFrame
    width: int
    known_count: int | None = None
    metric: Metric = COSINE

    @cached_property
    def count(self) -> int:
        return self.rows.count() if self.known_count is None else self.known_count


def deduplicate_vectors(
    vectors: DataFrame,
    width: int,
    carry: Sequence[str] = (),
    extra_keys: Sequence[str] = (),
    metric: Metric = COSINE,
) -> Points:
    """Deduplicate windows into points by vector and ``extra_keys``, counting occurrences in ``copies``.

    Each point keeps the key and ``carry`` columns of its earliest window. Ids increase in window order,
    so ties between points are broken by the smaller id.
    """
    earliest_window = F.min(F.struct(*WINDOW_ORDER, *carry, "vector")).alias("earliest")
    deduplicated_df = vectors.groupBy("fingerprint", *extra_keys).agg(
        F.count("*").alias("copies"), earliest_window
    )
    deduplicated_df = deduplicated_df.select(
        "fingerprint", *extra_keys, "copies", "earliest.*"
    )
    indexed_df = deduplicated_df.orderBy(*WINDOW_ORDER).selectExpr(
        "monotonically_increasing_id() AS id", "*"
    )
    points_df, point_count = materialize_with_count(indexed_df)
    return Points(points_df, width, point_count, metric)
