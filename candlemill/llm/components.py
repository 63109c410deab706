"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from candlemill.execution import materialize
from candlemill.operators.keyed import KeyedFrame
from candlemill.settings import block_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves are omitted. Minima are computed by aggregation and joined to the edges of
    high-degree nodes in place, so a node may have any number of neighbours. The number of
    iterations is logarithmic. Each takes one write, preceded by one degree count that checks both
    for convergence (the edges form a star forest) and for high-degree nodes needing skew handling.
    """
    ordered_cols = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    edges = materialize(edges.select(*ordered_cols).where("node > root").distinct())
    while True:
        endpoints = edges.select(
            posexplode(array("root", "node")).alias("is_leaf", "end")
        )
        degrees = endpoints.groupBy("end").agg(
            F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
        )
        n_unconverged, max_degree = degrees.selectExpr(
            "count_if(is_leaf = 1 AND n > 1)", "max(n)"
        ).first()
        if not n_unconverged:
            return edges
        make_keyed = (
            KeyedFrame.of
            if max_degree > block_rows(edges.sparkSession)
            else KeyedFrame.bounded
        )
        by_endpoint = make_keyed(endpoints, ["end"])
        edges = materialize(_small_star(_large_star(edges, by_endpoint), by_endpoint))


def _large_star(edges: DataFrame, by_endpoint: KeyedFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = (
        by_endpoint.like(edges.withColumnRenamed("root", "end"))
        .join(_find_min_neighbours(edges), "left")
        .rows()
    )
    return joined.select("node", coalesce("lowest", "end").alias("root"))


def _small_star(edges: DataFrame, by_endpoint: KeyedFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = (
        by_endpoint.like(edges.withColumnRenamed("node", "end"))
        .join(_find_min_neighbours(edges))
        .rows()
    )
    child = when(col("root") == col("lowest"), col("end")).otherwise(col("root"))
    return joined.select(child.alias("node"), col("lowest").alias("root")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``lowest``) of each node (``end``) with a smaller neighbour."""
    return edges.groupBy(col("node").alias("end")).agg(F.min("root").alias("lowest"))
