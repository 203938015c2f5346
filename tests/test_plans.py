"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    lit,
    row_number,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from marketlake.operators.markets import with_tokens
from marketlake.operators.relational import skew_aware_join
from marketlake.operators.series import with_running_aggregate
from marketlake.queries import audits, books, epochs, liquidity, markets, trading
from marketlake.queries.dataset import Dataset
from tests.rows import market_version, versions


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture(autouse=True)
def untruncated_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (epochs.asof_join_books, "live_books"),
        (epochs.epoch_trade_flow, "raw_trades"),
        (liquidity.book_cadence, "live_books"),
        (liquidity.smoothed_mid_price, "live_books"),
        (markets.market_change_history, "market_versions"),
    ],
)
def test_time_bucketed_operators_scan_fact_table_once_without_python_udfs(
    spark, data_dir, query, table
):
    plan = get_final_plan(query(spark, data_dir))
    assert len(re.findall(rf"FileScan parquet .*{table}\.parquet", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_history_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_final_plan(trading.price_bars(spark, data_dir))
    assert re.search(r"PushedFilters: .*In\(nonusdc_side.*LessThan\(price,1.0\)", plan)
    assert "question" not in plan


def test_json_is_parsed_once_when_filtered(spark, data_dir):
    parsed_df = books.parse_book_json(spark, data_dir).where(
        "line_fault IS NULL AND market > ''"
    )
    assert get_final_plan(parsed_df).count("from_json(") == 1


@pytest.mark.parametrize(
    ("spark_threshold", "own_limit", "is_shuffled"),
    [("10m", 0, False), (10, 1000, False), (10, 20, True), (-1, 1000, True)],
    ids=[
        "small for Spark",
        "small when measured",
        "too large",
        "broadcasts turned off",
    ],
)
def test_token_lookup_shuffles_events_only_when_markets_cannot_be_broadcast(
    store, data_dir, settings, monkeypatch, spark_threshold, own_limit, is_shuffled
):
    store.markets.append(versions(market_version()))
    settings({"spark.sql.autoBroadcastJoinThreshold": spark_threshold})
    monkeypatch.setattr("marketlake.operators.relational.BROADCAST_BYTES", own_limit)
    events_df = Dataset(store.spark, data_dir).table("live_trades")
    plan = get_final_plan(with_tokens(events_df, store.markets_latest()))
    assert ("hashpartitioning(_route" in plan) == is_shuffled
    assert ("Broadcast" in plan) != is_shuffled


@pytest.fixture
def skewed(spark, settings):
    """Disable broadcast joins and return a DataFrame in which half the rows share one key."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    id_col = col("id")
    return spark.range(40_000, numPartitions=8).select(
        when(id_col % 2 == 0, 0).otherwise(id_col % 1000).alias("key"),
        timestamp_seconds(id_col * 10).alias("time"),
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def test_skew_aware_join_with_aggregate_splits_hot_key(skewed):
    joined_df = skew_aware_join(skewed, skewed.groupBy("key").count(), ["key"])
    hourly_window = Window.partitionBy("key", date_trunc("hour", "time")).orderBy(
        "time"
    )
    ranked_df = joined_df.withColumn("rank", row_number().over(hourly_window))
    assert "skew=true" in get_final_plan(ranked_df)
    assert largest_task_share(joined_df) < 0.25
    assert largest_task_share(ranked_df) < 0.25


def test_running_aggregate_distributes_hot_key_across_partitions(skewed):
    assert (
        largest_task_share(
            with_running_aggregate(skewed, ["key"], "time", "n", F.sum, lit(1))
        )
        < 0.25
    )


def test_duplicate_fill_audit_rebalances_before_aggregating(spark, data_dir):
    plan = get_final_plan(audits.repeated_fills(spark, data_dir))
    assert plan.rindex("HashAggregate") < plan.index("REBALANCE_PARTITIONS_BY_COL")
