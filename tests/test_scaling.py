"""Scaling shuffles bars only if the scaler is too large to broadcast. All values are synthetic."""

import pytest
from pyspark.sql.functions import expr

from candlemill.execution import materialize
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.training import TrainingSet, fit_scaler, is_train
from candlemill.schemas import FEATURES
from candlemill.settings import BROADCAST_ROWS
from tests.builders import collect_rows, session_settings


@pytest.mark.parametrize(("limit", "is_shuffled"), [("2", False), ("1", True)])
def test_bars_are_shuffled_only_when_scaler_exceeds_broadcast_limit(
    spark, capsys, limit, is_shuffled
):
    bars_df = spark.range(6).selectExpr(
        "string(id % 2) AS symbol",
        "timestamp_seconds(id) AS ts",
        "if(id < 4, 'train', 'test') AS split",
        *(f"double(id) / 8 AS {name}" for name in FEATURES),
        "0 AS target",
    )
    bars_df = bars_df.withColumn("obv", expr("if(unix_seconds(ts) = 5, 1e308, obv)"))
    training = TrainingSet(
        KeyedFrame.bounded(bars_df), materialize(fit_scaler(bars_df.where(is_train())))
    )
    settings = {BROADCAST_ROWS: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        scaled_df = training.scaled()
        overflows_df = training.overflows()
        for df in (scaled_df, overflows_df):
            df.explain()
            assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled
        assert collect_rows(scaled_df, "obv", order=["ts"]) == [
            (-1,),
            (-1,),
            (1,),
            (1,),
            (3,),
            (0,),
        ]
        assert collect_rows(overflows_df, "symbol", "features") == [("1", ["obv"])]
