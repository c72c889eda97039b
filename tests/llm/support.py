"""Helpers for the corpus tests. All texts here are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.sources.tables import create_local_df
from tests.support import data_dir

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document content number position band ordinal leaf identity epoch budget n_tokens origin lines numbers place "
    "digest chunk family part vertex keep_one matches found score scores spans turn toxic salt uses count"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of doc_id, text and any extra fields, plus columns that collide with internal names."""
    df = create_local_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def apply_word_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return rows covering null, empty, blank and very long texts, a null ID, an ID with two texts, and a duplicate row."""
    long_text = generate_text(Random(99), 30_000)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, long_text),
        (904, f"{long_text} more"),
        (905, "x" * 200_000),
        (None, "a row without any id at all"),
        (906, "one id that has two different texts"),
        (906, "Größe ÉTÉ 日本語 😀 \x00 end"),
        (907, "a row that was delivered twice"),
        (907, "a row that was delivered twice"),
    ]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_ASCII))


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_test_table(name: str, scale: str = "sf0.01") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")
