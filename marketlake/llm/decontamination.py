"""Benchmark decontamination: detect benchmark test items in training text.

Items are indexed with BM25, using word bigrams as terms. Each document is split into overlapping
passages, and each passage is run as a query to retrieve all items above a score threshold. A
retrieved item is a leak if the document is verified to contain both its question and its answer,
or just one of them if that one is long enough.

The index is shipped to the executors, so documents are never shuffled. Items exceeding
:data:`INDEX_BYTES` are sharded across several indexes, each requiring one pass over the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.folders import frees_scratch, materialize
from marketlake.llm.bm25 import Bm25Index
from marketlake.llm.rows import select_id_and_text
from marketlake.llm.tokens import (
    WORDS,
    Sequences,
    lengths_to_offsets,
    normalize_texts,
    rebatch_by_bytes,
    search_sorted,
)
from marketlake.operators.relational import union_all

# Target bytes of item text per index. The index itself is about twelve times as large.
INDEX_BYTES = 8 << 20

_LEAK = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. Word matching ignores case and punctuation."""

    # Words between passage starts; a passage is twice this long. Longer items are indexed in chunks
    # of up to this length, so each chunk of a leaked item is fully contained in some passage.
    stride: int = 64
    term_words: int = 2
    min_score: float = 0.4
    # N-gram size for overlap: the fraction of question or answer words in n-grams found in the document.
    run_words: int = 4
    min_overlap: float = 0.7
    # Matched words needed for a question or answer to count as a leak on its own.
    telling_words: int = 13
    # Matches on shorter items are indistinguishable from chance.
    min_item_words: int = 5


def split_last_sentence(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``, the answer being the last sentence.

    A single-sentence or null text has an empty answer.
    """
    text = col("text").cast("string")
    answer = regexp_extract(text, r"(?s)^.*[.?!:]\s+(\S.*)", 1)
    question = left(text, length(text) - length(answer))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


@frees_scratch
def find_leaks(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs where the document leaks the benchmark item.

    Items have an integer ``item_id``, a ``question`` and an ``answer``. Each pair includes the best
    normalized BM25 ``score`` of any passage, the ``question_overlap`` and the ``answer_overlap``. A
    part that is null or has no words gets a null overlap, and only the other part is checked.

    Null and empty texts never match. Rows with the same id, including null, are treated as one
    document or item, taking the maximum of each metric. Other columns are ignored. The result is
    empty if either input is empty.
    """
    docs = select_id_and_text(docs)
    text_cols = [
        coalesce(col(name).cast("string"), lit("")) for name in ("question", "answer")
    ]
    items = items.select(col("item_id").cast("long"), *text_cols)
    items = materialize(items.toDF("item_id", "question", "answer").distinct())
    (total_bytes,) = items.agg(
        F.sum(octet_length("question") + octet_length("answer") + 64)
    ).first()
    n_shards = max(1, math.ceil((total_bytes or 0) / INDEX_BYTES))
    leak_dfs = []
    for shard in range(n_shards):
        shard_items = items.where(pmod(xxhash64("*"), n_shards) == shard).orderBy(
            *items.columns
        )
        index = _BenchmarkIndex(shard_items.toArrow(), matching)
        leak_dfs.append(
            materialize(docs.mapInArrow(index.leaks, from_arrow_schema(_LEAK)))
        )
    max_metrics = [F.max(name).alias(name) for name in _LEAK.names[2:]]
    return union_all(leak_dfs).groupBy("doc_id", "item_id").agg(*max_metrics)


class _BenchmarkIndex:
    """A BM25 index over one shard of items, plus their tokens for verifying retrieved candidates."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._ids = items["item_id"].to_pylist()
        self._parts = [
            normalize_texts(items[name]).tokens(WORDS)
            for name in ("question", "answer")
        ]
        entries, self._item_of_entry = [], []
        for item_idx in range(len(items)):
            for words in self._entries_of(item_idx):
                entries.append(words)
                self._item_of_entry.append(item_idx)
        self._index = Bm25Index(Sequences.of(*entries).ngrams(matching.term_words))

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = normalize_texts(batch["text"]).tokens(WORDS)
            doc_ids = batch["doc_id"]
            matches = []
            for doc_idx, scores in self._retrieve(words).items():
                doc_ngrams = _Runs(words[doc_idx])
                for item_idx, score in scores.items():
                    if overlaps := self._verify(item_idx, doc_ngrams):
                        matches.append(
                            (
                                doc_ids[doc_idx].as_py(),
                                self._ids[item_idx],
                                score,
                                *overlaps,
                            )
                        )
            yield pa.RecordBatch.from_struct_array(pa.array(matches, pa.struct(_LEAK)))

    def _entries_of(self, item_idx: int) -> Iterator[np.ndarray]:
        """Yield the item's words in chunks, separating question and answer if each can leak alone."""
        parts = [part[item_idx] for part in self._parts]
        if min(map(len, parts)) < self._matching.telling_words:
            parts = [np.concatenate(parts)]
        for words in parts:
            if len(words) >= max(self._matching.min_item_words, 1):
                yield from np.array_split(
                    words, math.ceil(len(words) / self._matching.stride)
                )

    def _retrieve(self, words: Sequences) -> dict[int, dict[int, float]]:
        """Return the best passage score of each retrieved item, keyed by document and then item."""
        index = self._index
        stride = self._matching.stride
        min_score = self._matching.min_score
        ngrams = words.ngrams(self._matching.term_words)
        positions, term_ids = index.find_terms(ngrams.hashes)
        doc_indices = np.searchsorted(ngrams.bounds, positions, "right") - 1
        passage_offsets = lengths_to_offsets(ngrams.lengths // stride + 1)
        stride_idx = (positions - ngrams.bounds[doc_indices]) // stride
        term_passages = passage_offsets[doc_indices] + np.stack(
            [stride_idx, np.maximum(stride_idx - 1, 0)]
        )
        keys = np.sort((term_passages << 32 | term_ids).ravel())
        keys = keys[np.diff(keys, prepend=-1) > 0]
        passages, term_ids = keys >> 32, keys & 0xFFFFFFFF
        # Vectorize the first WAND step across all passages: most have no pivot and are pruned here.
        has_pivot = np.bincount(passages, index.list_max[term_ids]) >= min_score
        scores_by_doc = defaultdict(dict)
        for passage in np.flatnonzero(has_pivot).tolist():
            start, end = np.searchsorted(passages, (passage, passage + 1))
            for entry, score in index.search(term_ids[start:end], min_score):
                scores = scores_by_doc[
                    int(np.searchsorted(passage_offsets, passage, "right")) - 1
                ]
                item_idx = self._item_of_entry[entry]
                scores[item_idx] = max(score, scores.get(item_idx, 0.0))
        return scores_by_doc

    def _verify(self, item_idx: int, doc_ngrams: "_Runs") -> list[float | None] | None:
        """Return the question and answer overlaps if the item has leaked, otherwise None."""
        overlaps = []
        all_parts_match = True
        has_long_match = False
        for words in (part[item_idx] for part in self._parts):
            n_matched = doc_ngrams.covered(words, self._matching.run_words)
            overlaps.append(n_matched / len(words) if len(words) else None)
            is_match = not len(words) or overlaps[-1] >= self._matching.min_overlap
            all_parts_match &= is_match
            has_long_match |= is_match and n_matched >= self._matching.telling_words
        return overlaps if all_parts_match or has_long_match else None


class _Runs(dict):
    """A lazy cache of a document's sorted word n-gram hashes, keyed by n-gram width."""

    def __init__(self, words: np.ndarray):
        self._words = Sequences.of(words)

    def __missing__(self, width: int) -> np.ndarray:
        return self.setdefault(width, np.sort(self._words.ngrams(width).hashes))

    def covered(self, words: np.ndarray, width: int) -> int:
        """Count the words covered by n-grams found in the document.

        An input shorter than ``width`` is treated as a single n-gram.
        """
        width = min(width, len(words))
        if not width:
            return 0
        _, is_found = search_sorted(
            self[width], Sequences.of(words).ngrams(width).hashes
        )
        return int(np.count_nonzero(np.convolve(is_found, np.ones(width))))
