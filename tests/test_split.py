"""The train/test split depends only on bar timestamps. All markets and prices are synthetic."""

import pytest

from candlemill.execution import broadcast_if_small, create_local_dataframe, materialize
from candlemill.operators import keyed
from candlemill.operators.bars import build_bar_series
from candlemill.operators.training import TrainingSet
from tests.builders import (
    override_block_rows,
    make_input_df,
    make_history_rows,
    collect_rows,
)

SERIES_LENGTHS = {"A": 177, "B": 78, "C": 3}


def build(spark):
    rows = [
        row
        for symbol, length in SERIES_LENGTHS.items()
        for row in make_history_rows(
            symbol, [1 + i % 3 for i in range(length)], first_id=1000 * length
        )
    ]
    macro_df = create_local_dataframe(
        spark, [], "ts timestamp, spy_quoted double, dxy_quoted double"
    )
    bars = build_bar_series(make_input_df(spark, "bar_history", rows))
    return TrainingSet.build(bars, broadcast_if_small(macro_df))


def test_features_are_materialized_without_a_second_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        keyed, "materialize", lambda df: df.explain() or materialize(df)
    )
    build(spark)
    downstream_plan, arrow_node, _ = capsys.readouterr().out.partition("MapInArrow")
    assert arrow_node and "Exchange" not in downstream_plan


@pytest.mark.parametrize("block_rows", [100, 1000])
def test_retains_all_bars_including_markets_without_train_rows(spark, block_rows):
    with override_block_rows(spark, block_rows):
        actual = collect_rows(build(spark).bars.rows(), "split", order=["symbol", "ts"])
    warm_up, unlabelled = [None] * 71, [None] * 6
    expected = [*warm_up, *["train"] * 85, *["test"] * 15, *unlabelled]
    expected += [*warm_up, "test", *unlabelled, None, None, None]
    assert [split for (split,) in actual] == expected
