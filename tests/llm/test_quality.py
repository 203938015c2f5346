import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import avg, col, count_if

from marketlake.llm import queries
from marketlake.llm.quality import PRIOR_COUNT, importance_resample
from tests.llm.corpus import with_conflicting_columns, documents
from tests.rows import collect_dicts, values


def ngrams(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter([*words, *pairwise(words)])


def test_weights_are_likelihood_ratios_and_top_gumbel_keys_are_selected(spark):
    target_texts = ["Fine words here", "fine prose"]
    texts = [
        *target_texts,
        "junk ## junk",
        "fine junk",
        None,
        "",
        "fine " * 200_000 + "junk",
    ]
    buckets = 1 << 20
    result = importance_resample(
        with_conflicting_columns(documents(texts)),
        documents(target_texts),
        3 / 7,
        buckets,
    )
    raw_counts, target_counts = (
        sum(map(ngrams, corpus), Counter()) for corpus in (texts, target_texts)
    )
    raw_probs = {
        ngram: (count + 1) / (raw_counts.total() + buckets)
        for ngram, count in raw_counts.items()
    }
    target_probs = {
        ngram: prob
        * (target_counts[ngram] + PRIOR_COUNT)
        / (prob * target_counts.total() + PRIOR_COUNT)
        for ngram, prob in raw_probs.items()
    }
    empty_bucket_ratio = PRIOR_COUNT / (
        target_counts.total() / (raw_counts.total() + buckets) + PRIOR_COUNT
    )
    target_mass = sum(target_probs.values()) + empty_bucket_ratio * (
        1 - sum(raw_probs.values())
    )
    rows = collect_dicts(result, "doc_id")
    for row, text in zip(rows, texts, strict=True):
        expected = sum(
            count * math.log(target_probs[ngram] / target_mass / raw_probs[ngram])
            for ngram, count in ngrams(text).items()
        )
        assert row["log_weight"] == pytest.approx(expected, rel=1e-6)
    rows.sort(key=lambda row: -row["gumbel_key"])
    assert [row["selected"] for row in rows] == [True] * 3 + [False] * 4


def test_small_sample_is_proportional_to_weight(spark):
    docs = documents(["apt", "off"] * 10_000)
    result = importance_resample(
        docs, documents(["apt"] * 3000 + ["off"] * 1000), 0.05, buckets=64
    )
    counts_by_weight = result.groupBy("log_weight").agg(
        count_if("selected").alias("drawn")
    )
    (low_log_weight, low_count), (high_log_weight, high_count) = values(
        counts_by_weight, "log_weight", "drawn"
    )
    assert low_count + high_count == 1000
    assert high_count / low_count == pytest.approx(
        math.exp(high_log_weight - low_log_weight), rel=0.2
    )


def test_excludes_held_out_low_quality_documents(spark, data_dir):
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    result = importance_resample(docs, target, 0.85).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = col("selected") == (col("quality") == 1)
    (accuracy,) = result.agg(avg(is_correct.cast("int"))).first()
    assert accuracy > 0.93


def test_selected_fraction_matches_high_quality_label_fraction(spark, data_dir):
    (fraction,) = (
        queries.read_table(spark, data_dir, "labels").agg(avg("quality")).first()
    )
    selected = values(queries.quality_resampling(spark, data_dir), "selected")
    assert len(selected) == queries.read_table(spark, data_dir, "documents").count()
    assert sum(selected) == round(fraction * len(selected))


def test_empty_target_gives_uniform_weights_and_duplicates_are_selected_together(spark):
    docs = documents([(1, "a"), (1, "a"), (None, "b"), (None, "b")])
    rows = values(
        importance_resample(docs, documents([]), 0.5),
        "doc_id",
        "log_weight",
        "selected",
    )
    assert [weight for _, weight, _ in rows] == [0.0] * 4
    assert rows[0] == rows[1] and rows[2] == rows[3] and rows[0][2] != rows[2][2]


def test_empty_input_returns_no_rows(spark):
    assert importance_resample(documents([]), documents(["fine"]), 0.5).collect() == []
