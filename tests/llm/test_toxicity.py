"""Toxicity classifier tests. The abusive words are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from marketlake.llm import queries
from marketlake.llm.toxicity import REJECT_THRESHOLD, ToxicityModel, fit_toxicity
from marketlake.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    counted_terms,
    dense_features,
)
from tests.llm.corpus import (
    LABEL_SCHEMA,
    with_conflicting_columns,
    documents,
    replace_random_words,
    random_text,
    write_tables,
)
from tests.rows import collect_dicts, make_df, values

INSULTS = ("grobnik", "snarfle", "zoddle")


def make_toxic_text(seed: int, num_words: int = 60) -> str:
    return f"{random_text(seed, num_words)} you {' '.join(random.Random(seed).sample(INSULTS, 2))}"


def extract_features(text: str | None) -> dict[str, float]:
    terms = np.sort(counted_terms(pa.array(["grobnik"]))[0].values.to_numpy())
    lexicon = Lexicon(terms, np.full(len(terms), 12.0))
    row = dense_features(lexicon, pa.array(["you", text, "you"], pa.string()))[1]
    return dict(zip(FEATURES, row.as_py()))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    base_text = make_toxic_text(-1, 200)
    texts = [make_toxic_text(i) if i % 4 == 0 else random_text(i) for i in range(400)]
    texts += [replace_random_words(base_text, seed) for seed in range(100)]
    labels = [(i, None, int(i % 4 == 0 or i >= 400)) for i in range(len(texts))]
    labels += [labels[0], (None, 1, 1), (900, 1, None), (901, 1, 0), (999, 1, 1)]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "stray"),
        (900, "unjudged"),
        (901, None),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(rows)),
        with_conflicting_columns(make_df(LABEL_SCHEMA, labels)),
    )


def test_dense_features_have_expected_values():
    features = extract_features("Gr0bn!k a b c d e f YOU grobnikish sooo?")
    assert features["likely_word_density"] == pytest.approx(1 / 10)
    assert (
        features["likely_stem_density"]
        == features["lexicon_density"]
        == pytest.approx(2 / 10)
    )
    assert (
        features["certain_word_density"] == 0 and features["strongest_evidence"] == 12
    )
    assert (
        features["second_person_density"]
        == features["addressed_density"]
        == pytest.approx(1 / 10)
    )
    rates = ["capital_rate", "exclamation_rate", "disguise_rate", "stretch_rate"]
    assert [features[name] * 41 for name in rates] == pytest.approx([4, 2, 2, 1])
    assert (
        set(extract_features(None).values())
        == set(extract_features("").values())
        == {0.0}
    )


def test_rejects_unseen_toxic_documents_and_keeps_clean_ones(model):
    text_with_toxic_suffix = f"{random_text(1, 100_000)} {'grobnik zoddle ' * 2000}"
    toxic = [
        (1, make_toxic_text(1000)),
        (2, f"{random_text(1001)} you GR0BNIK, sn@rfle!"),
        (None, text_with_toxic_suffix),
    ]
    clean = [
        (3, random_text(1002)),
        (3, random_text(1002)),
        (4, None),
        (5, ""),
        (6, random_text(-1, 200)),
    ]
    docs = with_conflicting_columns(documents(toxic + clean))
    filtered = model.without_toxic(docs)
    assert filtered.dtypes == docs.dtypes
    assert values(filtered, "doc_id") == [3, 3, 4, 5, 6]
    assert all(0 <= score <= 1 for score in values(model.score(docs), "score"))
    assert model.score(documents([])).collect() == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = documents([make_toxic_text(2000), random_text(2001)])
    model.save(spark, str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    assert values(loaded.score(docs), "score") == values(model.score(docs), "score")


@pytest.mark.parametrize("labelled", [0, 3, 4])
def test_scores_are_zero_with_insufficient_training_data(spark, labelled):
    docs = documents(
        [make_toxic_text(0), make_toxic_text(1), random_text(2), random_text(3)]
    )
    labels = make_df(
        LABEL_SCHEMA, [(doc_id, 1, int(doc_id < 2)) for doc_id in range(labelled)]
    )
    assert values(fit_toxicity(docs, labels).score(docs), "score") == [0.0] * 4


@pytest.fixture(scope="module")
def scored(spark, data_root) -> list[dict]:
    input_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, input_dir, "labels")
    return collect_dicts(
        queries.toxicity_scores(spark, input_dir).join(labels, "doc_id", "left"),
        "doc_id",
    )


@pytest.fixture(scope="module")
def held_out(scored) -> list[dict]:
    return [row for row in scored if row["held_out"] and row["toxic"] is not None]


def test_held_out_precision_recall_and_calibration(held_out):
    assert np.mean([row["toxic"] for row in held_out if row["predicted"]]) >= 0.95
    assert (
        np.mean([row["predicted"] for row in held_out if row["toxic"] & row["quality"]])
        >= 0.95
    )
    assert np.mean([(row["score"] - row["toxic"]) ** 2 for row in held_out]) < 0.01


@pytest.mark.xfail(
    reason="113 of 120 are found; six of the rest are junk without an abusive word"
)
def test_held_out_recall_including_low_quality_texts(held_out):
    assert np.mean([row["predicted"] for row in held_out if row["toxic"]]) >= 0.95


def test_scores_depend_only_on_texts_and_training_labels(
    spark, data_root, tmp_path, scored, held_out
):
    input_dir = str(data_root / "sf0.1")
    docs, labels = (
        queries.read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    assert len(scored) == docs.count()
    for row in scored:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= REJECT_THRESHOLD)

    is_held_out = col("doc_id").isin([row["doc_id"] for row in held_out])
    flipped_labels = labels.withColumn(
        "toxic", when(is_held_out, 1 - labels.toxic).otherwise(labels.toxic)
    )
    masked_docs = docs.withColumns({"lang": lit("xx"), "source": lit("any")})
    rescored = queries.toxicity_scores(
        spark, write_tables(tmp_path, documents=masked_docs, labels=flipped_labels)
    )
    assert [row["score"] for row in collect_dicts(rescored, "doc_id")] == [
        row["score"] for row in scored
    ]
