"""Decontamination tests. The items defined here are synthetic, not from any real benchmark."""

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketlake.llm import bm25, decontamination, queries
from marketlake.llm.bm25 import Bm25Index
from marketlake.llm.decontamination import find_leaks, split_last_sentence
from marketlake.llm.tokens import Sequences
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    replace_random_words,
    random_text,
)
from tests.rows import collect_dicts, make_df, values

BENCHMARK_ITEM_SCHEMA = "item_id long, question string, answer string"


def brute_force_scores(entries: list[list[int]], query: set[int]) -> list[float]:
    mean_length = sum(map(len, entries)) / len(entries)
    doc_freq = np.bincount([term for entry in entries for term in set(entry)])

    def score_term(term: int, entry: list[int]) -> float:
        idf = math.log(
            1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / mean_length)
        return (
            idf * entry.count(term) * (bm25.K1 + 1) / (entry.count(term) + length_norm)
        )

    return [
        sum(score_term(term, entry) for term in query & set(entry))
        / sum(score_term(term, entry) for term in set(entry))
        for entry in entries
    ]


@pytest.mark.parametrize("block", [1, 3, 16])
def test_bm25_block_skipping_matches_brute_force(monkeypatch, block):
    monkeypatch.setattr(bm25, "BLOCK_POSTINGS", block)
    rng = np.random.default_rng(block)
    entries = [(rng.zipf(1.3, rng.integers(1, 30)) % 200).tolist() for _ in range(200)]
    index = Bm25Index(Sequences.of(*[np.array(entry, np.uint64) for entry in entries]))
    num_retrieved = 0
    for _ in range(40):
        query = set((rng.zipf(1.2, rng.integers(1, 60)) % 250).tolist())
        threshold = rng.uniform(0.1, 0.9)
        _, terms = index.find_terms(np.array(list(query), np.uint64))
        scores = enumerate(brute_force_scores(entries, query))
        expected = {entry_id: score for entry_id, score in scores if score >= threshold}
        assert dict(index.search(terms, threshold)) == pytest.approx(expected)
        num_retrieved += len(expected)
    assert num_retrieved > 100


def test_sample_corpus_leaks_match_substring_search(spark, data_dir):
    def read_normalized_texts(table_name: str, id_column: str) -> dict[int, str]:
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
        word_pattern = re.compile(r"[^\W_]+")
        return {
            row[id_column]: " ".join(word_pattern.findall(row["text"].lower()))
            for row in rows
        }

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    rows = collect_dicts(queries.benchmark_leaks(spark, data_dir))
    assert len(rows) == len(docs) and any(row["contaminated"] for row in rows)
    for row in rows:
        expected_ids = sorted(
            item_id for item_id, text in items.items() if text in docs[row["doc_id"]]
        )
        assert (row["item_ids"], row["contaminated"]) == (
            expected_ids,
            bool(expected_ids),
        )


def test_finds_item_across_passage_boundaries(spark):
    question = random_text(1, 58)
    answer = random_text(2, 6)
    docs = documents(
        [
            f"{random_text(offset + 9, offset)} {question} {answer} {random_text(3)}"
            for offset in range(130)
        ]
    )
    leaks = find_leaks(docs, make_df(BENCHMARK_ITEM_SCHEMA, [(7, question, answer)]))
    assert values(leaks, "doc_id") == list(range(130))
    assert values(leaks, "score") == pytest.approx([1.0] * 130)


def test_verifies_question_and_answer_overlap_across_multiple_indexes(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 1500)
    short_question = random_text(1, 10)
    long_question = random_text(2, 40)
    long_answer = random_text(3, 300)
    items = [
        (1, short_question, "Lake Quorn"),
        (2, long_question, "B"),
        (2, long_question, "B"),
        (3, None, long_answer),
    ]
    items += [(4, None, None), (5, "of the", ""), (None, random_text(4, 20), "")]
    rows = [
        (1, f"{short_question.upper().replace(' ', ', ')}? “Lake  Quorn”"),
        (2, f"{short_question} but not its answer"),
        (3, f"{random_text(5, 200_000)} {long_question}"),
        (4, replace_random_words(long_question, 1, 2)),
        (4, replace_random_words(long_question, 1, 2)),
        (5, " ".join(reversed(long_question.split()))),
        (6, " ".join(long_question.split()[:20])),
        (None, long_answer),
        (7, f"of the {random_text(4, 20)}"),
        (8, None),
        (9, ""),
    ]
    leaks = find_leaks(
        with_conflicting_columns(documents(rows)),
        with_conflicting_columns(make_df(BENCHMARK_ITEM_SCHEMA, items)),
    )
    assert values(leaks, "doc_id", "item_id", "question_overlap", "answer_overlap") == [
        (None, 3, None, 1.0),
        (1, 1, 1.0, 1.0),
        (3, 2, 1.0, 0.0),
        (4, 2, pytest.approx(0.9, abs=0.06), 0.0),
        (7, None, 1.0, None),
    ]


def test_splits_off_last_sentence_as_answer(spark):
    texts = [
        "Look.\nWhich one? The 2.5 kg one. ",
        "Sum 1 and 2. Answer: 3",
        "Only one.",
        None,
    ]
    items = split_last_sentence(
        make_df("item_id long, text string", list(enumerate(texts)))
    )
    assert values(items, "item_id", "question", "answer") == [
        (0, "Look.\nWhich one? ", "The 2.5 kg one. "),
        (1, "Sum 1 and 2. Answer: ", "3"),
        (2, "Only one.", ""),
        (3, None, None),
    ]


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    assert (
        find_leaks(
            documents([random_text(1)]), make_df(BENCHMARK_ITEM_SCHEMA, [])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents([]), make_df(BENCHMARK_ITEM_SCHEMA, [(1, random_text(1), "")])
        ).collect()
        == []
    )
