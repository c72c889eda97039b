from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lurelens.llm.batches import iter_batch_slices
from lurelens.llm.words import TokenizedTexts
from tests.llm.support import words_of

TEXTS = st.lists(st.none() | st.text("aAbé\x00 \n\x0b\xa0", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, size):
    expected = [
        (text_index, tuple(words[start : start + size]))
        for text_index, words in enumerate(map(words_of, texts))
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    text_indices, hashes = TokenizedTexts.of(pa.array(texts, pa.string())).shingles(
        size
    )
    shingles = [shingle for _, shingle in expected]
    assert text_indices.tolist() == [text_index for text_index, _ in expected]
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(TokenizedTexts.of(pa.array(words)).hashes)) == len(words)


def test_batch_slices_cover_all_texts_in_order():
    texts = pa.array(["a" * 500, None, "", "b" * 5000, "c"] * 3)
    batch_slices = list(iter_batch_slices(texts, 1000))
    assert (
        len(batch_slices) > 3
        and pa.concat_arrays([texts[batch_slice] for batch_slice in batch_slices])
        == texts
    )
