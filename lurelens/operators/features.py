"""Window feature vectors: L2-normalised TF-IDF of a window's terms, followed by its standardised counters."""

from __future__ import annotations

import json
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.vectors import (
    fingerprint,
    sparse_vector,
    l2_normalize,
    explode_vector,
)
from lurelens.operators.relational import join_summary, top_n_per_group
from lurelens.operators.terms import TOKENISERS
from lurelens.operators.windows import (
    COUNTER_COLUMNS,
    WINDOW_KEY,
    has_sliced_windows,
    without_lists,
)
from lurelens.session import run_concurrently
from lurelens.sources.tables import create_local_df

OnMissing = Literal["raise", "zero"]


class FeatureConfig(NamedTuple):
    """A model's ordered numeric columns, tokeniser name and vocabulary limits."""

    columns: Sequence[str]
    tokeniser: str
    max_terms: int
    min_windows: int


SCORING_FEATURES = FeatureConfig(
    COUNTER_COLUMNS, tokeniser="path terms", max_terms=500, min_windows=2
)
MINUTE_FEATURES = SCORING_FEATURES._replace(
    columns=[
        name
        for name in COUNTER_COLUMNS
        if name not in ("status_200", "status_500", "ratio_5xx")
    ]
)
KMEANS_FEATURES = FeatureConfig(
    [
        "request_count",
        "unique_requests",
        "unique_status_codes",
        "status_401",
        "status_403",
        "status_429",
        "avg_response_size",
    ],
    tokeniser="request words",
    max_terms=100,
    min_windows=1,
)


class VocabularyTerm(NamedTuple):
    term: str
    idx: int
    df: int
    total_tf: int
    idf: float


class ScalerParams(NamedTuple):
    feature: str
    feature_no: int
    mean: float
    scale: float


def with_idf(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the smoothed inverse document frequency, computed from each term's document frequency (``df``)."""
    with_doc_count = join_summary(terms, documents.selectExpr("count(*) AS documents"))
    return with_doc_count.withColumn(
        "idf", F.expr("ln((1 + documents) / (1 + df)) + 1")
    ).drop("documents")


def fit_vocabulary(slices: DataFrame, config: FeatureConfig) -> DataFrame:
    """Return the most frequent terms as ``VocabularyTerm`` rows, indexed in code point order.

    Counts are partially aggregated by term before the shuffle. Only sliced windows keep their window key, so that
    each counts once in ``df``.
    """
    sliced_window_key = F.when(F.col("sliced"), F.struct(*WINDOW_KEY)).alias("flood")
    term_counts = (
        TOKENISERS[config.tokeniser](slices)
        .select(sliced_window_key, "terms", F.array_distinct("terms").alias("once"))
        .selectExpr("flood", "size(once) AS variety", "concat(once, terms) AS both")
        .selectExpr("flood", "variety", "posexplode_outer(both) AS (place, term)")
        .groupBy("term", "flood")
        .agg(
            F.expr("count_if(place < variety) AS holders"),
            F.expr("count_if(place >= variety) AS tf"),
        )
        .groupBy("term")
        .agg(
            F.expr("sum(if(flood IS NULL, holders, 1)) AS df"),
            F.sum("tf").alias("total_tf"),
        )
        .filter(f"term IS NOT NULL AND df >= {config.min_windows}")
    )
    top_terms = top_n_per_group(
        term_counts, [], [F.desc("total_tf"), "term"], config.max_terms, "term_rank"
    )
    indexed_terms = top_terms.selectExpr(
        "term", "row_number() OVER (ORDER BY term) - 1 AS idx", "df", "total_tf"
    )
    return with_idf(indexed_terms, without_lists(slices))


def align_features(
    windows: DataFrame, columns: Sequence[str], on_missing: OnMissing = "raise"
) -> Column:
    """Assemble the numeric columns into one array in model order, replacing nulls with 0.

    Depending on ``on_missing``, a missing column either raises or is filled with 0 with a warning.
    """
    missing = [name for name in columns if name not in windows.columns]
    if missing and on_missing == "raise":
        raise ValueError(
            f"the windows lack numeric model columns: {', '.join(missing)}"
        )
    if missing:
        warnings.warn(
            f"using 0 for missing numeric model columns: {', '.join(missing)}",
            stacklevel=2,
        )
    value_exprs = [
        "0" if name in missing else f"coalesce(`{name}`, 0)" for name in columns
    ]
    return F.expr(f"CAST(array({', '.join(value_exprs)}) AS array<double>)")


def fit_scaler(windows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mean and population standard deviation as ``ScalerParams`` rows.

    A constant column has scale 1.
    """
    values = windows.select(
        F.posexplode(align_features(windows, columns)).alias("feature_no", "value")
    )
    stats = values.groupBy("feature_no").agg(
        F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
        F.expr("if(min(value) = max(value), 1, stddev_pop(value)) AS scale"),
    )
    return stats.select(F.get(F.lit(list(columns)), "feature_no").alias("feature"), "*")


def standardize(features_col: str, scaler: Sequence[ScalerParams]) -> Column:
    """Compute z-scores for an array column of aligned numeric features."""
    z_scores = [
        f"({features_col}[{params.feature_no}] - ({params.mean!r}D)) / {params.scale!r}D"
        for params in scaler
    ]
    return F.expr(f"CAST(array({', '.join(z_scores)}) AS array<double>)")


def _sum_slice_term_counts(slice_counts: DataFrame) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("idx", "tf")))
    return (
        slice_counts.select(*WINDOW_KEY, explode_vector("counts"))
        .groupBy(*WINDOW_KEY, "idx")
        .agg(F.sum("weight").alias("tf"))
        .groupBy(*WINDOW_KEY)
        .agg(sparse_vector(entries["idx"], entries["tf"]).alias("counts"))
    )


def tfidf(
    slices: DataFrame, tokeniser: str, vocabulary: Sequence[VocabularyTerm]
) -> DataFrame:
    """Return one row per window with ``text_indices`` and L2-normalised TF-IDF ``text_weights``.

    Both are empty if the window has no vocabulary terms. Terms are counted within each row; only the counts of
    sliced windows are shuffled and summed.
    """
    vectorizer = CountVectorizerModel.from_vocabulary(
        [entry.term for entry in vocabulary] or [""], "terms", "counts"
    )
    counts = F.unwrap_udt("counts")

    def count_terms(df: DataFrame) -> DataFrame:
        df = vectorizer.transform(TOKENISERS[tokeniser](df)).drop("terms")
        return df.withColumn(
            "counts", sparse_vector(counts["indices"], counts["values"])
        )

    windows = without_lists(count_terms(slices.filter("NOT sliced")))
    if has_sliced_windows(slices):
        sliced_windows = slices.filter("sliced")
        windows = windows.unionByName(
            without_lists(sliced_windows).join(
                _sum_slice_term_counts(count_terms(sliced_windows)), WINDOW_KEY, "left"
            )
        )

    idf_sql = f"from_json('{json.dumps([entry.idf for entry in vocabulary])}', 'array<double>')"
    weights_sql = (
        f"zip_with(counts.indices, counts.weights, (idx, tf) -> tf * {idf_sql}[idx])"
    )
    weighted = windows.selectExpr(
        "* EXCEPT (counts)",
        "coalesce(counts.indices, array()) AS text_indices",
        f"coalesce({weights_sql}, array()) AS raw",
    )
    return weighted.withColumn("text_weights", l2_normalize(F.col("raw"))).drop("raw")


@dataclass(frozen=True)
class FeatureSpace:
    """A fitted vocabulary and scaler. ``FeatureConfig`` bounds their size regardless of traffic volume."""

    tokeniser: str
    vocabulary: tuple[VocabularyTerm, ...]
    scaler: tuple[ScalerParams, ...]

    @classmethod
    def fit(cls, slices: DataFrame, config: FeatureConfig) -> FeatureSpace:
        vocabulary = fit_vocabulary(slices, config)
        scaler = fit_scaler(without_lists(slices), config.columns)
        term_rows, scaler_rows = run_concurrently(
            slices.sparkSession, [vocabulary.collect, scaler.collect]
        )
        return cls(
            config.tokeniser,
            tuple(
                sorted(
                    (VocabularyTerm(*row) for row in term_rows),
                    key=lambda entry: entry.idx,
                )
            ),
            tuple(
                sorted(
                    (ScalerParams(*row) for row in scaler_rows),
                    key=lambda params: params.feature_no,
                )
            ),
        )

    @property
    def columns(self) -> list[str]:
        return [params.feature for params in self.scaler]

    @property
    def width(self) -> int:
        return len(self.vocabulary) + len(self.scaler)

    def transform(
        self, slices: DataFrame, on_missing: OnMissing = "raise"
    ) -> DataFrame:
        """Return one row per window with its ``vector`` and ``fingerprint``, or no rows if fitted on empty input."""
        counters = align_features(slices, self.columns, on_missing)
        numeric_indices = F.sequence(F.lit(len(self.vocabulary)), F.lit(self.width - 1))
        vector = sparse_vector(
            F.concat("text_indices", numeric_indices),
            F.concat("text_weights", standardize("counters", self.scaler)),
        )
        fingerprint_expr = fingerprint(
            F.col("text_indices"), F.col("text_weights"), F.col("counters")
        )
        vectors = (
            tfidf(slices, self.tokeniser, self.vocabulary)
            .withColumn("counters", counters)
            .withColumns({"vector": vector, "fingerprint": fingerprint_expr})
            .drop("text_indices", "text_weights", "counters")
        )
        return vectors if self.scaler else vectors.limit(0)

    def name_entries(self, entries: DataFrame) -> DataFrame:
        """Add the ``block`` (text or numeric) and ``feature`` name for each ``idx``."""
        feature_names = [(entry.idx, "text", entry.term) for entry in self.vocabulary]
        feature_names += [
            (len(self.vocabulary) + params.feature_no, "numeric", params.feature)
            for params in self.scaler
        ]
        feature_lookup = create_local_df(
            entries.sparkSession, feature_names, "idx int, block string, feature string"
        )
        return entries.join(F.broadcast(feature_lookup), "idx")

    def long_form(self, vectors: DataFrame) -> DataFrame:
        """Explode the vectors to long format, with one row per window and named vector entry."""
        entries = self.name_entries(vectors.select(*WINDOW_KEY, explode_vector()))
        return entries.select(*WINDOW_KEY, "idx", "block", "feature", "weight")
