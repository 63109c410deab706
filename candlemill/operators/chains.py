"""Selection of non-overlapping trades, where each starts only once the previous one has exited.

Every trade points to the first one at or after its exit, and the chain is the path from a symbol's
first trade. For a long series, pointer doubling finds where the path enters each block, and the
blocks are then traversed in parallel.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from candlemill.execution import (
    broadcast_if_small,
    checkpoint,
    repartition_across_cluster,
    register_module_by_value,
)
from candlemill.operators.keyed import KeyedFrame, apply_per_group
from candlemill.operators.series import RunningAggregate, Series, count_prior_events
from candlemill.schemas import BLOCK, POSITION

register_module_by_value(__name__)

# A trade's score is its price move in percent.
TARGET_POINTS = 1.0
STOP_POINTS = -0.5

_NEXT = "_next"
_ENTRY = "_entry"


def select_non_overlapping_trades(settled: DataFrame) -> DataFrame:
    """Select each symbol's non-overlapping settled trades, with skip counts and a running score."""
    columns = ["ts", "prediction", "outcome", "exit_ts"]
    trades = KeyedFrame.of(checkpoint(settled.select("symbol", *columns)))
    linked = count_prior_events(trades, trades.rows(), col("exit_ts"), "ts", _NEXT)
    selected = (
        Series.of(linked)
        .blocks()
        .transform(
            lambda df: _traverse_chain(df.withColumn(_ENTRY, lit(0)), "symbol"),
            _traverse_blocks,
        )
    )
    skip_count = (col(_NEXT) - col(POSITION) - 1).alias("skipped_signals")
    outcome = col("outcome")
    points = when(outcome == "target", TARGET_POINTS).when(
        outcome == "stop", STOP_POINTS
    )
    chain = Series.of(
        selected.transform(lambda df: df.select("symbol", *columns, skip_count))
    )
    scored = chain.running(
        RunningAggregate("running_points", points.otherwise(0.0), "sum")
    ).rows()
    trade_no = (col(POSITION) + 1).alias("trade_no")
    return scored.select(
        "symbol", trade_no, *columns, "skipped_signals", "running_points"
    )


def _traverse_chain(trades: DataFrame, *group_cols: str) -> DataFrame:
    return apply_per_group(trades, group_cols, _rows_on_path, trades.schema)


def _traverse_blocks(trades: DataFrame) -> DataFrame:
    node_key = ["symbol", POSITION]
    trades = repartition_across_cluster(trades, ["symbol", BLOCK])
    pointers = trades.select("symbol", BLOCK, POSITION, _NEXT)
    exits = checkpoint(
        apply_per_group(
            pointers, ["symbol", BLOCK], _resolve_block_exits, pointers.schema
        )
    )

    # The path can enter a block only at a symbol's first trade or at the target of a block exit.
    reached = exits.where(col(POSITION) == 0).select(*node_key)
    targets = reached.union(exits.select("symbol", _NEXT)).distinct()
    candidates = checkpoint(exits.join(targets, node_key, "left_semi"))
    jumps = candidates.drop(BLOCK)
    while not jumps.isEmpty():
        reached = checkpoint(
            reached.union(reached.join(jumps, node_key).select("symbol", _NEXT))
        )
        next_jumps = jumps.select("symbol", POSITION, _NEXT).toDF(
            "symbol", _NEXT, "_after_next"
        )
        doubled = KeyedFrame.of(jumps, ["symbol", _NEXT]).join(next_jumps).rows()
        jumps = checkpoint(doubled.select(*node_key, col("_after_next").alias(_NEXT)))

    entries = candidates.join(reached, node_key).select(
        "symbol", BLOCK, col(POSITION).alias(_ENTRY)
    )
    return _traverse_chain(
        trades.join(broadcast_if_small(entries), ["symbol", BLOCK]), "symbol", BLOCK
    )


def _rows_on_path(trades: pa.Table) -> pa.Table:
    """Return the trades in one block that are reachable from its entry point."""
    trades = trades.sort_by(POSITION)
    offset = trades[POSITION][0].as_py()
    next_indices = (trades[_NEXT].to_numpy() - offset).tolist()
    visited = []
    index = trades[_ENTRY][0].as_py() - offset
    while index < len(next_indices):
        visited.append(index)
        index = next_indices[index]
    return trades.take(visited)


def _resolve_block_exits(pointers: pa.Table) -> pa.Table:
    """Point every trade in one block to the first position on its path outside the block."""
    pointers = pointers.sort_by(POSITION)
    offset = pointers[POSITION][0].as_py()
    targets = pointers[_NEXT].to_numpy() - offset
    while (in_block := targets < len(targets)).any():
        targets[in_block] = targets[targets[in_block]]
    return pointers.drop_columns(_NEXT).append_column(_NEXT, pa.array(targets + offset))
