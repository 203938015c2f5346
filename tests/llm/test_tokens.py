import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import tokens
from marketlake.llm.tokens import (
    NON_BLANKS,
    WORDS,
    WORDS_AND_MARKS,
    Utf8,
    normalize_texts,
    shingle_sets,
)

WORD = st.sampled_from(
    ["a", "A", "b", "É", "é", "\0", "a\0", "x" * 8, "x" * 9, "x" * 33, "\xa0"]
)
WHITESPACE = st.sampled_from([" ", "\t", "\n", "\x0b", "\x0c", "\r"])
TEXTS = st.lists(
    st.none() | st.lists(WORD | WHITESPACE, max_size=30).map("".join), max_size=6
)


def exact_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


@settings(deadline=None, database=None)
@given(TEXTS)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hashed = Utf8.of(pa.array(texts, pa.string())).tokens(NON_BLANKS)
    words = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert hashed.lengths.tolist() == [len(doc_words) for doc_words in words]
    pairs = set(zip(sum(words, []), hashed.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_exact_overlap(texts, width):
    hashed = shingle_sets(pa.array(texts, pa.string()), width)
    exact = [exact_shingles(text, width) for text in texts]
    for i, shingles in enumerate(exact):
        assert len(hashed[i]) == len(shingles)
        for j in range(i):
            overlap = np.intersect1d(hashed[i], hashed[j])
            assert len(overlap) == len(shingles & exact[j])


def test_normalization_ignores_case_and_punctuation_and_splits_chinese_characters():
    texts = normalize_texts(
        pa.array(["“Größe”—ÉTÉ, it’s 中文!", "größe été it s 中 文"])
    )
    words = texts.tokens(WORDS)
    assert words[0].tolist() == words[1].tolist()
    assert texts.tokens(WORDS_AND_MARKS).lengths.tolist() == [8, 6]


def test_rebatching_keeps_every_text_intact(monkeypatch):
    monkeypatch.setattr(tokens, "PIECE_BYTES", 10)
    texts = ["short", None, "x" * 100, "", "tail", "more text"]
    batches = [
        batch["text"].to_pylist()
        for batch in tokens.rebatch_by_bytes([pa.record_batch({"text": texts})])
    ]
    assert len(batches) > 1 and sum(batches, []) == texts
