import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import jaccard, queries
from marketlake.llm.divide_skip import InvertedLists
from marketlake.llm.jaccard import jaccard_join, near_duplicate_classes
from marketlake.llm.links import search_tiles
from marketlake.llm.queries_sql import NEAR_DUPLICATES
from tests.llm.corpus import (
    assert_matches_sql,
    with_conflicting_columns,
    documents,
    replace_random_words,
    random_text,
    write_tables,
)
from tests.rows import values

SET = st.sets(st.integers(0, 60), min_size=1, max_size=60)
COMPONENTS_SQL = f"SELECT doc_id, n_shingles, component_id FROM ({NEAR_DUPLICATES})"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(SET, min_size=1, max_size=12), SET, st.data())
def test_search_returns_exactly_the_sets_meeting_min_overlap(sets, query, data):
    sets = [
        tokens ^ query if data.draw(st.booleans()) and tokens != query else tokens
        for tokens in sets
    ]
    min_overlap = data.draw(st.integers(1, len(query)))
    id_limit = data.draw(st.integers(0, len(sets)))
    index = InvertedLists([np.array(list(tokens)) for tokens in sets])
    actual = dict(zip(*index.search(np.array(list(query)), min_overlap, id_limit)))
    overlaps = {
        set_id: len(tokens & query) for set_id, tokens in enumerate(sets[:id_limit])
    }
    assert actual == {
        set_id: count for set_id, count in overlaps.items() if count >= min_overlap
    }


def test_search_skips_correctly_over_long_posting_lists():
    rng = np.random.default_rng(4)
    sets = [np.flatnonzero(rng.random(400) < rng.uniform(0.5, 1)) for _ in range(150)]
    index = InvertedLists(sets)
    for query in sets[:20]:
        min_overlap = int(0.8 * len(query))
        overlaps = {
            set_id: len(np.intersect1d(tokens, query))
            for set_id, tokens in enumerate(sets)
        }
        actual = dict(zip(*index.search(query, min_overlap, len(sets))))
        assert actual == {
            set_id: count for set_id, count in overlaps.items() if count >= min_overlap
        }


def test_sample_corpus_matches_brute_force(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), NEAR_DUPLICATES, data_dir
    )


def test_edge_cases_and_large_clusters_match_brute_force_with_small_tiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 7)
    base_text = random_text(1, 100)
    shared_prefix = random_text(2, 90)
    chain_words = random_text(3, 400).split()
    borderline_words = random_text(4, 14).split()
    texts = [
        *[
            None,
            None,
            "",
            "",
            " \t\n",
            "a b",
            "A\tB\r\n",
            "b a",
            "É",
            "é",
            "a b c d e",
            "x " * 50,
        ],
        *[" ".join(borderline_words[:count]) for count in (14, 12, 11, 10)],
        *[base_text] * 30,
        *[replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(60)],
        *[f"{shared_prefix} {random_text(seed, seed)}" for seed in range(5, 40)],
        *[" ".join(chain_words[start : start + 100]) for start in range(300, -1, -6)],
    ]
    input_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(documents(texts))
    )
    assert_matches_sql(
        queries.near_duplicates(spark, input_dir), NEAR_DUPLICATES, input_dir
    )
    components = near_duplicate_classes(
        queries.read_table(spark, input_dir, "documents")
    )
    assert_matches_sql(components, COMPONENTS_SQL, input_dir)


def test_components_are_complete_when_probes_cover_only_part_of_a_shard(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 4)
    texts = [random_text(1, 100)]
    rng = np.random.default_rng(1)
    for seed in range(150):
        texts.append(
            replace_random_words(texts[rng.integers(len(texts))], seed, 1 + seed % 3)
        )
    docs = documents(rng.permutation(texts).tolist())
    input_dir = write_tables(tmp_path, documents=docs)
    assert_matches_sql(near_duplicate_classes(docs), COMPONENTS_SQL, input_dir)


@pytest.mark.parametrize(
    "edits", [1, 2], ids=["copies link", "only the original links"]
)
def test_clustering_work_scales_linearly_with_cluster_size(spark, monkeypatch, edits):
    searched_row_counts = []

    def search_tiles_spy(tiles, *args):
        searched_row_counts.append(tiles.count())
        return search_tiles(tiles, *args)

    monkeypatch.setattr(jaccard, "BLOCK_NODES", 16)
    monkeypatch.setattr(jaccard, "search_tiles", search_tiles_spy)
    original = random_text(1, 100)
    texts = [
        *[replace_random_words(original, seed, edits) for seed in range(1500)],
        original,
    ]
    assert values(near_duplicate_classes(documents(texts)), "component_id") == [
        0
    ] * len(texts)
    assert sum(searched_row_counts) < 10 * len(texts)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = random_text(1, 300_000, vocabulary=10**6)
    short_text = random_text(2)
    same_prefix_text = f"{long_text[: len(long_text) // 2]} {random_text(3, 150_000)}"
    rows = [
        (1, long_text),
        (2, replace_random_words(long_text, 1, 500)),
        (3, same_prefix_text),
    ]
    rows += [
        (-5, short_text),
        (7, short_text),
        (7, short_text),
        (7, None),
        (None, short_text),
        (None, ""),
    ]
    actual = values(
        jaccard_join(with_conflicting_columns(documents(rows))),
        "doc_id",
        "component_id",
        "n_links",
    )
    assert actual == [
        (None, None, 0),
        (-5, -5, 1),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (7, -5, 1),
    ]
    components = near_duplicate_classes(with_conflicting_columns(documents(rows)))
    assert values(components, "doc_id", "component_id") == [row[:2] for row in actual]


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert jaccard_join(documents([])).collect() == []
    assert near_duplicate_classes(documents([])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        jaccard_join(documents([]), min_percent=0)
