"""Exact stratified train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.prefix import running_totals

SEED = 42
TEST_PERCENT = 20


def stratified_split(df: DataFrame, label: str = "label", seed: int = SEED,
                     test_percent: int = TEST_PERCENT) -> DataFrame:
    """``order_id``, ``label`` and ``is_test`` (0/1) for every row of ``df``.

    Within each label, rows are ordered by ``xxhash64(order_id, seed)`` (ties
    by order_id) and the first floor(n * test_percent / 100) go to the test
    set.  Membership is a fixed function of the ids and the seed, and the
    class sizes are exact, not sampled.  Positions come from parallel
    running totals, so no label's rows are ever gathered in one task.
    """
    keyed = df.select("order_id", F.col(label).cast("int").alias("label"),
                      F.xxhash64("order_id", F.lit(seed)).alias("_h"),
                      F.lit(1).cast("long").alias("_one"))
    # Both class sizes from one scalar subquery (computed once, shipped to every task).
    sizes = keyed.agg(F.struct(F.count_if(F.col("label") == 0).alias("n0"),
                               F.count_if(F.col("label") == 1).alias("n1"))).scalar()
    n0, n1 = sizes.getField("n0"), sizes.getField("n1")
    ranked = running_totals(keyed, [F.asc("label"), F.asc("_h"), F.asc("order_id")], ["_one"])
    pos = F.col("_one_cum") - F.when(F.col("label") == 1, n0).otherwise(F.lit(0))
    n = F.when(F.col("label") == 1, n1).otherwise(n0)
    quota = F.floor(n * test_percent / 100)
    return ranked.select("order_id", "label", (pos <= quota).cast("int").alias("is_test"))


def time_split(df: DataFrame, time: str, past_percent: int = 80) -> DataFrame:
    """``df`` with ``is_past``: 1 for its first ``past_percent`` % of rows (rounded down) by ``time``, then ``order_id``."""
    ranked = running_totals(df.withColumn("_one", F.lit(1).cast("long")), [F.asc(time), F.asc("order_id")], ["_one"])
    rows = ranked.select(F.count(F.lit(1))).scalar()
    return (ranked.withColumn("is_past", (F.col("_one_cum") <= F.floor(rows * past_percent / 100)).cast("int"))
            .drop("_one", "_one_cum"))
