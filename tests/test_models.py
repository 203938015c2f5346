import json
import math
import random

import numpy as np
import pandas as pd
import pytest

from marketlake import schemas
from marketlake.models import categories, direction
from marketlake.models.anomalies import detect_feed_anomalies
from marketlake.models.liquidity_classes import (
    PROFILE_FEATURES,
    cluster_market_liquidity,
    build_liquidity_profiles,
)
from marketlake.plans.features import EPOCH_FEATURES
from marketlake.queries import epochs, models
from marketlake.queries.dataset_sql import LIVE_TRADES, SNAPSHOTS
from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import (
    NOON,
    at,
    make_df,
    raw_market,
    snapshot,
    snapshots,
    trade,
    trades,
    values,
    market_version,
    versions,
)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_training_example(
    epoch_id: int, seconds: float, imbalance: float, next_mid: float | None
) -> tuple:
    return (
        epoch_id,
        "rain",
        at(seconds),
        0.5,
        400.0,
        imbalance,
        2,
        0,
        "weather",
        next_mid,
    )


def test_direction_model_meets_baselines_on_held_out_epochs(spark, data_root, tmp_path):
    features_df = epochs.epoch_features(spark, str(data_root / "sf0.1"))
    scored_df = direction.train_direction_model(
        features_df, models.SCORE_FROM, str(tmp_path)
    )
    examples_df = direction.build_direction_examples(features_df)
    examples_pdf = examples_df.join(
        scored_df.select("epoch_id", "p_up"), "epoch_id", "left"
    ).toPandas()
    test = examples_pdf[examples_pdf.p_up.notna()]
    train = examples_pdf[examples_pdf.p_up.isna()]

    auc = area_under_roc(test.p_up, test.went_up)
    mse = ((test.p_up - test.went_up) ** 2).mean()
    assert auc >= area_under_roc(test.imbalance, test.went_up) - 0.03
    assert mse < ((train.went_up.mean() - test.went_up) ** 2).mean()
    assert json.loads((tmp_path / "quality.json").read_text()) == {
        "examples": len(test),
        "area_under_roc": pytest.approx(auc, abs=0.002),
        "mean_squared_error": pytest.approx(mse),
    }

    reloaded_model = direction.load_direction_model(str(tmp_path))
    rescored_df = reloaded_model.transform(
        examples_df.join(scored_df, "epoch_id", "left_semi")
    )
    assert_same_rows(rescored_df.select(scored_df.columns), scored_df)


def test_direction_model_training_ends_one_minute_before_cutoff(spark, tmp_path):
    rows = [
        make_training_example(1, -600, 0.9, 0.6),
        make_training_example(2, -60, 0.1, 0.4),
        make_training_example(3, 0, 0.1, 0.4),
    ]
    rows += [
        make_training_example(4, 10, 0.9, 0.6),
        make_training_example(5, 20, 0.9, 0.5),
        make_training_example(6, 30, 0.9, None),
    ]
    features_df = make_df(EPOCH_FEATURES.columns, rows)
    scored_df = direction.train_direction_model(features_df, NOON, str(tmp_path))
    assert values(scored_df, "epoch_id", "went_up", "p_up") == [
        (3, False, 0.5),
        (4, True, 0.5),
    ]


def test_category_model_beats_majority_class_baseline_on_held_out_markets(
    spark, data_root
):
    predictions_df = models.predict_unknown_categories(spark, str(data_root / "sf0.1"))
    pdf = predictions_df.toPandas()
    train = pdf[pdf.row_role == "train"]
    test = pdf[pdf.row_role == "test"]
    baseline_accuracy = (test.known_category == train.known_category.mode()[0]).mean()
    accuracy = (test.known_category == test.predicted_category).mean()
    assert accuracy >= baseline_accuracy + 0.25
    assert categories.held_out_accuracy(predictions_df) == pytest.approx(accuracy)
    assert set(pdf.predicted_category) <= set(train.known_category)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (
            [(1, " Weather\t"), (1, "unknown"), (2, "sports"), (3, "new")],
            ["weather", "sports"] * 2,
        ),
        ([(1, "weather"), (2, "")], ["weather"] * 4),
        ([(3, "new")], [None] * 4),
    ],
    ids=["two categories", "one category", "no training rows"],
)
def test_category_model_predicts_only_training_labels(spark, labels, expected):
    rows = [
        raw_market(id=1),
        raw_market(id=2, question="Who wins the cup?", created_at=None),
        raw_market(id=3, question="WILL IT RAIN?", created_at=NOON),
        raw_market(id=4, question="Cup?"),
        raw_market(id=5, question=None),
    ]
    markets_df = make_df(schemas.RAW_MARKETS, rows)
    meta_df = make_df(schemas.MARKET_META, labels)
    predictions_df = categories.predict_unknown_categories(markets_df, meta_df, NOON)
    assert values(predictions_df, "id", "predicted_category") == list(
        enumerate(expected, 1)
    )


def test_liquidity_clustering_assigns_markets_to_nearest_centroid(spark, data_root):
    pdf = models.cluster_market_liquidity(spark, str(data_root / "sf0.1")).toPandas()
    features = pdf[list(PROFILE_FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(pdf.liquidity_class).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3]
    assert centroids.log_spread.is_monotonic_increasing
    assert np.mean(distances.argmin(axis=1) + 1 == pdf.liquidity_class) >= 0.98


@pytest.mark.parametrize(
    ("spreads", "classes"),
    [
        ([], []),
        ([9, 9], [1, 1]),
        ([90, 9], [2, 1]),
        ([9] * 40 + [9.1, 900], [1] * 40 + [2, 3]),
    ],
    ids=["no markets", "one profile", "two profiles", "one profile dominates"],
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, spreads, classes):
    rows = [
        snapshot(condition_id=f"m{i:02}", spread_bps=float(spread))
        for i, spread in enumerate(spreads)
    ]
    clustered_df = cluster_market_liquidity(
        snapshots(*rows * 5, snapshot(condition_id="too few"))
    )
    assert [
        row[1] for row in values(clustered_df, "condition_id", "liquidity_class")
    ] == classes


def test_detects_injected_anomalies_and_ignores_price_drift(spark):
    rng = random.Random(5)
    fills, books = [], []
    for i in range(400):
        time, price = at(i * 20), 0.3 + i / 1000
        size = rng.lognormvariate(3, 0.5)
        fills.append(trade(time, event_id=i, canonical_price=price, size=size))
        fills.append(
            trade(time, event_id=-1 - i, condition_id="whales", size=size * 1e5)
        )
        books.append(
            snapshot(time, event_id=i, asset_id="rain-no", mid_price=1 - price)
        )
    fills[20] |= {"size": 2e6}
    fills[40] |= {"canonical_price": 0.95}
    fills[60] |= {"price": 1.0}
    books[50] |= {"best_bid": 0.2, "best_ask": 0.9}
    books[60] |= {"mid_price": 0.36}
    books[70] |= {"bid_levels": 500}
    books[80] |= {"asset_id": "snow-no"}

    anomalies_df = detect_feed_anomalies(
        trades(*fills), snapshots(*books), versions(market_version())
    )
    assert values(anomalies_df, "event_id", "feed", "signal") == [
        (10, "trades", "trade_size"),
        (20, "trades", "trade_price"),
        (30, "trades", "impossible_price"),
        (50, "books", "spread"),
        (60, "books", "mid_price"),
        (70, "books", "levels"),
        (80, "books", "foreign_token"),
    ]
    assert (
        detect_feed_anomalies(trades(), snapshots(), versions(market_version())).count()
        == 0
    )


def test_sample_anomaly_rate_is_low_and_all_invalid_prices_are_flagged(spark, data_dir):
    flagged = values(models.detect_feed_anomalies(spark, data_dir), "feed", "event_id")
    events_sql = f"""
        SELECT 'trades', event_id, price <= 0 OR price >= 1 FROM ({LIVE_TRADES})
        UNION ALL SELECT 'books', event_id, false FROM ({SNAPSHOTS})
    """
    has_invalid_price = {
        row[:2]: row[2] for row in connect_duckdb(data_dir).sql(events_sql).fetchall()
    }
    invalid_events = {
        event for event, is_invalid in has_invalid_price.items() if is_invalid
    }
    assert invalid_events < set(flagged) < has_invalid_price.keys()
    assert len(set(flagged)) < 0.05 * len(has_invalid_price)


def test_liquidity_features_average_logs_and_clamp_negative_depth_to_zero(spark):
    deep = snapshot(
        spread_bps=100.0, depth_bid_5pct=3.0, depth_ask_5pct=4.0, bid_levels=1
    )
    thin = snapshot(
        spread_bps=1.0, depth_bid_5pct=-9.0, depth_ask_5pct=4.0, asset_id="rain-no"
    )
    (profile,) = build_liquidity_profiles(
        snapshots(deep, deep, thin, thin, thin)
    ).collect()
    assert tuple(profile) == pytest.approx(
        ("rain", 5, 0.4 * math.log(100), 0.4 * math.log(8), 8.4)
    )
