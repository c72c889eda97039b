"""Long texts are processed in overlapping chunks: results match unchunked processing and memory stays bounded.

All texts here, including the personal data in them, are synthetic.
"""

from __future__ import annotations

import tracemalloc
from collections import Counter
from functools import cache, partial
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurelens.llm import batches
from lurelens.llm.decontamination import BenchmarkSlice, MatchRule
from lurelens.llm.jaccard_join import similarity_classes
from lurelens.llm.language_model import (
    _LOOKUP_DTYPE,
    BROADCAST_MODEL_BYTES,
    NgramModel,
    Smoothing,
    _Ngrams,
)
from lurelens.llm.licences import _NoticeIndex, _NoticeTemplate, common_notices
from lurelens.llm.shingle_sets import (
    LinkRule,
    _build_shingle_incidence,
    _split_texts,
    _reassemble_texts,
)
from lurelens.llm.span_crf import SpanModel
from lurelens.llm.span_examples import generate_synthetic_examples
from lurelens.llm.stretches import SliceTokenizer
from lurelens.llm.toxicity import ToxicityModel, TrainingConfig
from lurelens.llm.words import ALPHANUMERIC, TokenizedTexts, fold
from lurelens.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_sorted_tuples

FILLER_WORDS = "the Straße of a zorg, river; stone\n 東京 ÉCOLE and".split(" ")
ITEMS = [
    " ".join(f"item{item_id}word{pos}" for pos in range(8 + 9 * item_id))
    for item_id in range(4)
]


def generate_filler_text(num_words: int, seed: int) -> str:
    return " ".join(Random(seed).choices(FILLER_WORDS, k=num_words))


@cache
def mixed_texts() -> pa.Array:
    """Return long texts with benchmark items, licence notices and personal data, mixed with short and edge-case texts."""
    passages = [
        *ITEMS,
        *(notice.text for notice in common_notices()),
        *(text for text, _ in generate_synthetic_examples()[:60]),
    ]
    passages += [
        *(generate_filler_text(seed, seed) for seed in range(30)),
        "x" * 900,
        " " * 900,
    ]
    first, second = (
        " ".join(Random(seed).sample(passages, len(passages))) for seed in range(2)
    )
    return pa.array(
        [
            None,
            first,
            "",
            ITEMS[0],
            f"{second} {first}",
            "y" * 2000,
            "two" + " " * 2000 + "words",
            "end",
        ]
    )


def toxicity():
    texts = pa.array([generate_filler_text(20, seed) for seed in range(40)])
    labels = np.array(["zorg" in text[:30] for text in texts.to_pylist()], int)
    return ToxicityModel.train(texts, labels, TrainingConfig(steps=20)).scores


def licences():
    templates = [_NoticeTemplate.of(notice) for notice in common_notices()]
    idf = pd.Series(
        1.0, np.unique(np.concatenate([template.words for template in templates]))
    )
    return partial(_NoticeIndex(common_notices(), templates, idf).scan, min_score=0.5)


def decontamination():
    item_ids, shingles = TokenizedTexts.folded(pa.array(ITEMS)).shingles(3)
    weights = pa.MapArray.from_arrays(
        np.searchsorted(item_ids, range(5)),
        shingles.view(np.int64),
        np.ones(len(item_ids)),
    )
    return BenchmarkSlice(
        pa.table({"item_id": range(4), "text": ITEMS, "weights": weights}), MatchRule()
    ).search


def language_model():
    def fake_lookup(keys: np.ndarray) -> np.ndarray:
        return np.rec.fromarrays([keys % 11, keys % 7], _LOOKUP_DTYPE)

    return partial(
        Smoothing(order=3, weight=0.3, tokens=1000, vocabulary=50).scores,
        shards=3,
        answer=fake_lookup,
    )


def personal_data():
    model = SpanModel.train(generate_synthetic_examples()[:600], epochs=2)

    def predict_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [span._asdict() for span in spans]
                for spans in model.spans(texts.fill_null("").to_pylist())
            ]
        )

    return predict_spans


@pytest.fixture(
    scope="module",
    params=[toxicity, licences, decontamination, language_model, personal_data],
)
def kernel(request):
    return request.param()


def up_to_rounding(value: object) -> object:
    if isinstance(value, dict):
        return {key: up_to_rounding(item) for key, item in value.items()}
    if isinstance(value, list):
        return list(map(up_to_rounding, value))
    return pytest.approx(value) if isinstance(value, float) else value


@pytest.mark.parametrize("size", [61, 300, 977])
def test_chunked_results_match_unchunked(kernel, size, monkeypatch):
    expected = kernel(mixed_texts()).to_pylist()
    monkeypatch.setattr(batches, "PIECE_BYTES", size)
    assert expected[1] and kernel(mixed_texts()).to_pylist() == up_to_rounding(expected)


def test_peak_memory_grows_slowly_with_text_length(kernel, monkeypatch):
    def measure_peak_memory(text: str) -> int:
        texts = pa.array([text])
        tracemalloc.start()
        kernel(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    monkeypatch.setattr(batches, "PIECE_BYTES", 1 << 16)
    text = "the stone of a river " * 25_000
    assert measure_peak_memory(text * 4) - measure_peak_memory(text) < 1.5 * 3 * len(
        text
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_chunking_preserves_ngram_counts_and_shingles(order, monkeypatch):
    def compute_counts_and_shingles() -> tuple:
        counts = Counter()
        for ngrams in _Ngrams.of(mixed_texts(), order, shards=3):
            counts.update(ngrams.own_keys().tolist())
        return counts, [
            array.tolist()
            for array in _build_shingle_incidence(
                pa.table({"text": mixed_texts()}), LinkRule(order)
            )
        ]

    expected = compute_counts_and_shingles()
    monkeypatch.setattr(batches, "PIECE_BYTES", 97)
    assert compute_counts_and_shingles() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aẞİ東。 ,\n", max_size=80), min_size=1),
    st.integers(0, 6),
    st.integers(1, 4),
)
def test_chunk_tokens_excluding_overlap_match_unchunked_tokens(texts, overlap, stride):
    texts = pa.array([*texts, "end"])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "PIECE_BYTES", 5)
        chunks = list(
            SliceTokenizer(ALPHANUMERIC, overlap, stride, fold).stretches(texts)
        )
    assert all(chunk.first_word % stride == 0 for chunk in chunks)
    for context in (0, overlap):
        token_hashes = np.concatenate(
            [chunk.words.hashes[chunk.own(context)] for chunk in chunks]
        )
        assert token_hashes.tolist() == TokenizedTexts.folded(texts).hashes.tolist()


def test_join_shuffle_chunks_are_bounded_and_reassemble_into_distinct_texts():
    texts = [
        "東京" * 500_000,
        None,
        "short",
        "",
        "x" * batches.PIECE_BYTES,
        "東京" * 500_000,
    ]
    pieces = pa.Table.from_batches(
        _split_texts(iter([pa.record_batch({"text": texts})]))
    )
    assert max(map(len, pieces["piece"].to_pylist())) == batches.PIECE_BYTES
    shuffled = pieces.append_column("chunk", [[0] * len(pieces)])[::-1]
    assert sorted(_reassemble_texts(shuffled)["text"].to_pylist()) == sorted(
        {text or "" for text in texts}
    )


def test_multi_megabyte_texts_cluster_with_exact_and_near_duplicates(spark):
    words = [f"wörd{i}" for i in range(200_000)]
    texts = [
        " ".join(doc_words)
        for doc_words in (words, words[:100_000], words, words[1_000:])
    ]
    classes_df = similarity_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    )
    assert sorted(map(tuple, classes_df.collect())) == [
        (0, 199_996, 0),
        (1, 99_996, 1),
        (2, 199_996, 0),
        (3, 198_996, 0),
    ]


def test_broadcast_and_shuffle_scores_match_for_multi_megabyte_text(spark):
    def fit_and_score(session):
        docs = create_local_df(
            session,
            [(1, "of a river"), (2, generate_filler_text(500_000, 0)), (3, None)],
            "doc_id int, text string",
        )
        return NgramModel.fit(docs).score(docs)

    shuffle_session = spark.newSession()
    shuffle_session.conf.set(BROADCAST_MODEL_BYTES.setting, -1)
    broadcast_scores = fit_and_score(spark)
    assert collect_sorted_tuples(broadcast_scores, "doc_id", "n_tokens", "n_known") == [
        (1, 4, 4),
        (2, 500_001, 500_001),
        (3, 1, 1),
    ]
    assert_same_rows(fit_and_score(shuffle_session), broadcast_scores)
