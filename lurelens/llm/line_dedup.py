"""Line deduplication in pure Spark SQL: removes lines within edit distance 1 of an earlier line.

A line's deletion neighbourhood contains every way to delete at most one character, each represented as the prefix and
suffix around the gap. Two lines are within one edit if and only if they share such a variant. All lines with the same
variant are within one edit of each other, so each is joined only to the earliest, which avoids enumerating all pairs.

A line of n characters has 2n + 1 variants, nearly all unique to that line. Variants are therefore generated from
coarse to fine: a variant with a wide gap represents all variants whose gap lies inside it, and is expanded only if
another line shares it. This pruning causes no false negatives, regardless of line length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.llm.documents import pack_documents, unpack_documents
from lurelens.operators.lookup import look_up
from lurelens.operators.relational import broadcast_if_small, with_column_evaluated_once
from lurelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_result,
)

# Lengths are rounded down to a multiple of this, so that lines of similar length are split at the same offsets.
_WIDTH_STEP = 8

# Number of gaps to split a whole line into, and number of narrower gaps to split a shared gap into.
_INITIAL_SPLITS = 2
_REFINEMENT_SPLITS = 8

# Gaps up to this width are expanded into single-character deletions.
_FINE_WIDTH = 16


def _document_key() -> Column:
    """Build the key that identifies and orders documents."""
    is_null_id = F.col("doc_id").isNull()
    doc_id = F.coalesce("doc_id", F.lit(0))
    return F.struct(
        is_null_id.alias("unnamed"),
        doc_id.alias("number"),
        F.xxhash64("text").alias("content"),
    )


def _length_buckets(length: Column) -> Column:
    """Return the length's bucket, plus the previous one at a boundary, so lengths that differ by 1 share a bucket."""
    bucket = length - length % _WIDTH_STEP
    return F.when(bucket == length, F.array(bucket, bucket - _WIDTH_STEP)).otherwise(
        F.array(bucket)
    )


def _split_gap(
    context: Column, gap: Column, width: Column, num_splits: int
) -> list[Column]:
    """Split a gap into narrower gaps, hashing the prefix and suffix around each into its ``context``.

    The prefix is measured from the start and the suffix from the end, both based on the shared ``width``, so lines of
    different lengths have the same context around the gap that contains their edit.
    """

    def build_variant(index: int) -> Column:
        prefix_len = F.floor(width / num_splits * index)
        suffix_len = width - F.floor(width / num_splits * (index + 1))
        return F.struct(
            F.xxhash64(
                context,
                width,
                F.lit(index),
                F.left(gap, prefix_len),
                F.right(gap, suffix_len),
            ).alias("context"),
            F.substring(
                gap, prefix_len + 1, F.length(gap) - prefix_len - suffix_len
            ).alias("gap"),
            (width - prefix_len - suffix_len).cast("int").alias("width"),
        )

    return [build_variant(index) for index in range(num_splits)]


def _coarse_variants(line: Column, width: Column) -> list[Column]:
    return _split_gap(F.lit(0), line, width, _INITIAL_SPLITS)


def _filter_shared_variants(variants: DataFrame, key: str) -> DataFrame:
    """Keep the variants whose key occurs in more than one line."""
    return look_up(
        variants, variants.groupBy(key).count().filter("count > 1").select(key), key
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the ``place``, ``digest`` and coarsest ``contexts`` of each non-blank line, without its text."""
    line = F.col("line")
    lines = docs.select(_document_key().alias("origin"), "text")
    lines = lines.select(
        "origin", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    contexts = F.transform(
        _length_buckets(F.col("length")),
        lambda width: F.array(
            *(variant["context"] for variant in _coarse_variants(line, width))
        ),
    )
    return (
        lines.filter(line.rlike(r"\S"))
        .withColumn("length", F.length(line))
        .select(
            F.struct("origin", "number").alias("place"),
            F.unhex(F.md5(line)).alias("digest"),
            F.flatten(contexts).alias("contexts"),
        )
    )


def _collect_line_numbers(positions: DataFrame) -> DataFrame:
    return positions.groupBy("place.origin").agg(
        F.sort_array(F.collect_set("place.number")).alias("numbers")
    )


def _with_lines(docs: DataFrame, line_numbers: DataFrame, how: str) -> DataFrame:
    """Join documents to their selected line ``numbers`` and split their text into ``lines``."""
    joined = pack_documents(docs, _document_key().alias("origin")).join(
        line_numbers, "origin", how
    )
    return with_column_evaluated_once(joined, "lines", F.split("document.text", "\n"))


def _refine_variants(variants: DataFrame) -> DataFrame:
    """Split shared variants until no gap is wider than ``_FINE_WIDTH``, and return those that are still shared."""
    context = F.col("context")
    gap = F.col("gap")
    width = F.col("width")
    refined = F.when(
        width > _FINE_WIDTH,
        F.array(*_split_gap(context, gap, width, _REFINEMENT_SPLITS)),
    )
    while True:
        variants, max_width = materialize_with_metrics(variants, F.max(width))
        variants = _filter_shared_variants(variants, "context")
        if (max_width or 0) <= _FINE_WIDTH:
            return variants
        variants = variants.select(
            "place", F.inline(refined.otherwise(F.array(F.struct(context, gap, width))))
        )


def _find_near_duplicate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the first ``place`` of each distinct line that is one edit away from an earlier line."""
    coarse_contexts = distinct_lines.select(
        "place", F.explode("contexts").alias("context")
    )
    candidates, num_candidates = materialize_with_count(
        _filter_shared_variants(coarse_contexts, "context").select("place")
    )
    line_numbers = broadcast_if_small(_collect_line_numbers(candidates), num_candidates)
    lines = _with_lines(
        docs.select("doc_id", "text"), line_numbers, "inner"
    ).selectExpr(
        "inline(transform(numbers, number -> struct(struct(origin, number) AS place, lines[number] AS line)))"
    )
    lines = lines.withColumn("width", F.explode(_length_buckets(F.length("line"))))
    gaps = _refine_variants(
        lines.select(
            "place", F.inline(F.array(*_coarse_variants(F.col("line"), F.col("width"))))
        )
    )

    # Step 2i splits before character i without deleting anything; step 2i + 1 deletes character i.
    deletions = gaps.selectExpr(
        "*", "explode(sequence(0, 2 * length(gap))) AS step"
    ).selectExpr(
        "struct(place, gap) AS own",
        "xxhash64(context, step div 2, left(gap, step div 2), substring(gap, (step + 1) div 2 + 1)) AS variant",
    )
    shared_variants = materialize(_filter_shared_variants(deletions, "variant"))
    candidate_pairs = look_up(
        shared_variants,
        shared_variants.groupBy("variant").agg(F.min("own").alias("earliest")),
        "variant",
    )
    verified_pairs = candidate_pairs.filter(
        "earliest.place < own.place AND levenshtein(earliest.gap, own.gap) <= 1"
    )
    return verified_pairs.select("own.place").distinct()


def _find_duplicate_positions(docs: DataFrame) -> DataFrame:
    occurrences = materialize(_explode_lines(docs))
    distinct_lines = materialize(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("contexts").alias("contexts"),
        )
    )
    first_occurrences = distinct_lines.filter("copies > 1").selectExpr(
        "digest", "place AS first_place"
    )
    exact_duplicates = (
        look_up(occurrences, first_occurrences, "digest")
        .filter("place > first_place")
        .select("place")
    )
    return exact_duplicates.union(_find_near_duplicate_lines(docs, distinct_lines))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove lines that are within one insertion, deletion or substitution of any earlier line in the corpus.

    Rewrites ``text`` and adds or replaces ``removed_lines``, which lists the 0-based numbers of the removed lines.
    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by a hash of the document text, then by
    line number. Blank lines are always kept, null and empty texts are unchanged, and a document that loses every line
    is kept with empty text. Rows with the same id and text are treated as one document and get the same result.
    """
    duplicate_positions = materialize_result(
        docs.sparkSession, lambda: _find_duplicate_positions(docs)
    )
    # Most documents in a corpus contain boilerplate, so their duplicate line numbers are not broadcast.
    annotated_docs = _with_lines(
        docs, _collect_line_numbers(duplicate_positions), "left"
    )
    annotated_docs = annotated_docs.withColumn(
        "numbers", F.expr("coalesce(numbers, array())")
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, array_size(lines) - 1), numbers), number -> lines[number])"
    )
    return unpack_documents(
        annotated_docs,
        text=F.array_join(retained_lines, "\n"),
        removed_lines=F.col("numbers"),
    )
