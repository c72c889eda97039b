"""Join texts to the literals they contain, without a cross join.

Each literal is indexed by its *anchor*: the n-gram it shares with the fewest other literals. Texts are split into
n-grams and equi-joined on the anchor, so only the resulting candidate pairs need a substring check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.operators.lookup import SizedTable, look_up, salted_join
from lurelens.operators.relational import with_column_evaluated_once, coalesce_if_tiny
from lurelens.sources.scratch import materialize

_ANCHOR_LENGTH = 6


def _extract_ngrams(column: str, min_length: int) -> Column:
    return F.regexp_extract_all(
        column, F.lit(f"(?s)(?=(.{{{min_length},{_ANCHOR_LENGTH}}}))"), 1
    )


def _with_rarest_anchor(literals: DataFrame) -> DataFrame:
    is_short = F.length("literal") < _ANCHOR_LENGTH
    candidates = F.when(is_short, F.array("literal")).otherwise(
        F.array_distinct(_extract_ngrams("literal", _ANCHOR_LENGTH))
    )
    candidates = (
        coalesce_if_tiny(literals)
        .withColumn("anchor", F.explode(candidates))
        .filter("contains(literal, anchor)")
    )
    with_frequency = candidates.withColumn(
        "sharers", F.count("*").over(Window.partitionBy("anchor"))
    )
    return with_frequency.groupBy(*literals.columns).agg(
        F.min(F.struct("sharers", "anchor"))["anchor"].alias("anchor")
    )


def join_on_substring(df: DataFrame, text: Column, literals: DataFrame) -> DataFrame:
    """Join each row to every distinct ``literals`` row whose ``literal`` occurs in ``text``. ``df`` is read once."""
    anchor_index = SizedTable.of(
        _with_rarest_anchor(literals), F.collect_set(F.length("anchor"))
    )
    (anchor_lengths,) = anchor_index.measures
    anchors = F.transform(
        _extract_ngrams("_text", 0),
        lambda ngram: F.array(
            *(F.left(ngram, F.lit(n)) for n in anchor_lengths or [1])
        ),
    )
    texts = with_column_evaluated_once(
        df if anchor_index.is_small else materialize(df), "_text", text
    )
    text_ngrams = texts.withColumn(
        "anchor", F.explode(F.array_distinct(F.flatten(anchors)))
    )
    if anchor_index.is_small:
        candidate_pairs = text_ngrams.join(anchor_index.for_join, "anchor")
    else:
        text_ngrams = materialize(
            look_up(
                text_ngrams,
                anchor_index.rows.select("anchor").distinct(),
                "anchor",
                "left_semi",
            )
        )
        candidate_pairs = salted_join(
            text_ngrams, anchor_index.rows, ["anchor"], spread_by=["_text"]
        )
    return candidate_pairs.filter("contains(_text, literal)").select(
        *df.columns, *literals.columns
    )
