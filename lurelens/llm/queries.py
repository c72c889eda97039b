"""Predefined corpus jobs over a directory of ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.decontamination import find_benchmark_items
from lurelens.llm.jaccard_join import similarity_classes
from lurelens.llm.language_model import NgramModel
from lurelens.llm.lexical_search import Bm25, rank_documents
from lurelens.llm.licences import Notice, common_notices, scan_licences
from lurelens.llm.line_dedup import remove_repeated_lines
from lurelens.llm.mixing import MixtureLevel, MixtureConfig, mix_documents
from lurelens.llm.permutation_index import PermutationIndex
from lurelens.llm.personal_data import STRICT_KINDS, default_model, find_personal_data
from lurelens.llm.sharding import assign_shards
from lurelens.llm.shingle_sets import LinkRule
from lurelens.llm.toxicity import ToxicityModel, fit_toxicity
from lurelens.llm.words import word_count

SHARDS = 24

# Per-record overhead in a shard file, in bytes, on top of the text.
RECORD_OVERHEAD = 8

# Phrases that explicitly name a licence.
LICENCE_PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

# Sources by domain. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "curated": ("src1", "src2", "src3", "src4"),
    "forums": ("src5", "src6", "src7", "src8", "src9"),
}

# Target training mixture weights by domain, and by language within each domain.
DOMAIN_WEIGHTS = {"web": 0.55, "curated": 0.25, "forums": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_tree() -> list[MixtureLevel]:
    """Return the domain, language and source mixture levels. Sources are weighted equally regardless of size."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return [
        MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel(F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(F.col("source")),
    ]


def _concat_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Whether the checksum of a row's id puts it into the given fold; a row without an id is in none."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity classifier, holding out the labels of 20% of the documents for testing."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data as ``kind:start:end``, with counts and a digest of the validated spans."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    detections = find_personal_data(
        read_table(spark, data_dir, "documents"), default_model()
    )
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.validated)
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in STRICT_KINDS
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector id, with the Euclidean distance as ``score``."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"), LinkRule(shingle_words=4, percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction at a 0.5 threshold, and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model fit on 6/7 of the corpus and exact unigrams."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = NgramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences from explicit mentions (the ``base`` columns) and common licence notices."""
    scanned = scan_licences(
        read_table(spark, data_dir, "documents"), [*LICENCE_PHRASES, *common_notices()]
    )
    scanned = scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["notice"] < len(LICENCE_PHRASES)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _concat_distinct(F.col("base.label")).alias("base_labels"),
        _concat_distinct(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture matching the corpus word count in at most two epochs, with one row per document occurrence."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    with_token_counts = docs.withColumn("n_tokens", word_count())
    mixture = mix_documents(
        with_token_counts, MixtureConfig(source_tree(), max_epochs=2), F.col("n_tokens")
    )
    level_exprs = ("leaf[0] AS domain", "leaf[1] AS lang", "leaf[2] AS source")
    return mixture.selectExpr(
        "document.doc_id",
        *level_exprs,
        "epoch",
        "document.n_tokens",
        "budget AS leaf_budget",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit of an earlier line, returning every document with its removed line numbers."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest passage similarity."""
    matches = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(transform(matches, found -> string(found.item_id)), ',') AS items",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its record size and checksum.

    Shards are balanced by ``rows``. Changing the shard count reassigns all rows, so ``grown_shard`` is always null.
    """
    records = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"bigint(coalesce(octet_length(text), 0)) + {RECORD_OVERHEAD} AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    sharded = assign_shards(records, SHARDS)
    return sharded.selectExpr(
        *records.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, as candidates to review for paraphrased leaks."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items, k=50, model=Bm25(k1_tenths=20, b_percent=50))
