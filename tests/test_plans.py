"""The physical plans keep the properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from candlemill.execution import broadcast_if_small
from candlemill.operators.bars import build_bar_series
from candlemill.operators.features import add_features
from candlemill.plans import indicators, signals, ticks
from candlemill.plans.common import load_bars, load_macro
from candlemill.schemas import BLOCK
from candlemill.settings import BROADCAST_ROWS
from candlemill.sources.candles import listed_candles
from candlemill.sources.inputs import read_input
from tests.builders import NOW, override_block_rows, session_settings


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}$", plan_text, re.MULTILINE))


def test_all_features_use_one_shuffle_one_sort_and_one_arrow_pass(
    spark, tiny_dir, plan
):
    macro = load_macro(spark, tiny_dir, NOW)
    plan_text = plan(add_features(load_bars(spark, tiny_dir), macro).rows())
    assert [
        count(plan_text, operator) for operator in ("Exchange", "Sort", "MapInArrow")
    ] == [1, 1, 1]


@pytest.mark.parametrize(
    "job",
    [
        indicators.price_returns,
        indicators.average_true_range,
        indicators.on_balance_volume,
        ticks.hourly_bars,
        ticks.tick_market_snapshot,
        ticks.approx_tick_delay,
    ],
)
def test_jobs_without_recurrence_use_one_shuffle_and_no_python_udfs(
    spark, tiny_dir, plan, job
):
    plan_text = plan(job(spark, tiny_dir))
    assert count(plan_text, "Exchange") == 1
    assert "Arrow" not in plan_text and "Python" not in plan_text


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan):
    plan_text = plan(ticks.hourly_bars(spark, tiny_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(price,0.0\)", plan_text)
    assert "received_at" not in plan_text


@pytest.mark.parametrize("job", [indicators.recent_bars, signals.chart_series])
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, plan, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan(job(spark, tiny_dir)))


def test_payload_is_parsed_once(spark, tiny_dir, plan):
    plan_text = plan(listed_candles(read_input(spark, tiny_dir, "candle_payloads")))
    assert plan_text.count("from_json") == 1


def test_lookup_is_broadcast_only_within_row_limit(spark, plan):
    with session_settings(spark, {BROADCAST_ROWS: "10"}):
        for row_count, is_broadcast in [(10, True), (11, False)]:
            joined_df = spark.range(10**9).join(
                broadcast_if_small(spark.range(row_count)), "id"
            )
            assert ("BroadcastExchange" in plan(joined_df)) == is_broadcast


def test_window_partitions_are_bounded_by_block_size_plus_overlap(spark, odd_dir):
    with override_block_rows(spark, 100):
        series = build_bar_series(read_input(spark, odd_dir, "bar_history"))
    parts = series.windowed(lambda w: {}, before=71, after=6).parts
    assert parts.small.groupBy("symbol").count().agg(F.max("count")).first()[0] <= 100
    assert (
        parts.large.groupBy("symbol", BLOCK).count().agg(F.max("count")).first()[0]
        == 177
    )
