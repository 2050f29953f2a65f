"""Connected components of an edge table with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace


def _link(edges: DataFrame, centre: str) -> DataFrame:
    """Smallest neighbour of every ``centre`` node, itself included."""
    other = "b" if centre == "a" else "a"
    return edges.groupBy(F.col(centre).alias("node")).agg(F.least(F.col(centre), F.min(other)).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_link(both, "a"), F.col("a") == F.col("node")).where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (a > b on every edge)."""
    lows = _link(edges, "a")
    return (edges.join(lows, F.col("a") == F.col("node")).where("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(lows.select(F.col("node").alias("a"), F.col("low").alias("b")))).distinct()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to the smallest node it is connected with.

    Alternating star contraction: the depth of the trees shrinks at least by
    half per round, whatever the degrees are.  Minima are aggregated before
    they are joined back, so a node with very many neighbours is not gathered
    in one task.  Self-loops and edges with a null end are ignored.  Returns
    ``node`` and ``component`` for nodes that have a neighbour, the smallest
    node of each component included.
    """
    current = work.store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = work.store(_small_star(_large_star(current)))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
