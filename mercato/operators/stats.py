"""Exact order statistics computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.prefix import running_totals


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> DataFrame:
    """One row with ``q0, q1, ...``: exact quantiles with linear interpolation.

    For n sorted non-null values x[0..n-1] and probability p the position is
    h = (n - 1) p and the quantile x[floor h] + (h - floor h)(x[ceil h] - x[floor h]).
    Values are counted per distinct value (combined map-side), the counts are
    turned into running positions with ``running_totals``, and the values at
    the needed positions are picked in a single aggregation.  No task ever
    holds more than one key range of distinct values.
    """
    v = F.col(column).cast("double")
    counts = (df.select(v.alias("v")).filter(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("cnt")))
    ranked = running_totals(counts, [F.asc("v")], ["cnt"])
    n = counts.select(F.sum("cnt")).scalar()
    picks = []
    for i, p in enumerate(probs):
        h = (n - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, n - 1)
        picks += [F.min(F.when(F.col("cnt_cum") > lo, F.col("v"))).alias(f"_lo{i}"),
                  F.min(F.when(F.col("cnt_cum") > hi, F.col("v"))).alias(f"_hi{i}"),
                  (h - lo).alias(f"_frac{i}")]
    agg = ranked.agg(*[c for k, c in enumerate(picks) if k % 3 != 2])
    out = []
    for i, p in enumerate(probs):
        h = (n - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        out.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}"))
    return agg.select(*out)


def grouped_quantiles(long_df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles (linear interpolation) of ``value`` for every ``group``, in one pass.

    ``long_df`` holds one row per (group, value) observation, for instance
    several feature columns unpivoted into (feature, value).
    """
    return quantiles_of_counts(ranked_counts(long_df, group, value), probs).withColumnRenamed("g", group)


def ranked_counts(long_df: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct non-null values ``v`` of every group ``g`` with ``cnt``, the rows up to it ``pos_cum``, and the group's rows ``n``.

    Distinct (group, value) pairs are counted, numbered by ``running_totals``
    in (group, value) order, and each group's positions are made relative to
    the rows of the groups before it.  Groups stand for columns, so the table
    with one row per group is small and is broadcast.
    """
    counts = (long_df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
              .filter(F.col("v").isNotNull())
              .groupBy("g", "v").agg(F.count(F.lit(1)).alias("cnt")))
    ranked = running_totals(counts, [F.asc("g"), F.asc("v")], ["cnt"])
    # Rows of all earlier groups: the smallest running total in a group minus its own count.
    bounds = ranked.groupBy("g").agg(F.sum("cnt").alias("n"),
                                     (F.min("cnt_cum") - F.min_by("cnt", "cnt_cum")).alias("start"))
    return (ranked.join(F.broadcast(bounds), "g")
            .select("g", "v", "cnt", "n", (F.col("cnt_cum") - F.col("start")).alias("pos_cum")))


def quantiles_of_counts(ranked: DataFrame, probs: list[float]) -> DataFrame:
    """Per group ``g`` of ``ranked_counts`` its quantiles ``q0, q1, ...``."""
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n") - 1)
        aggs += [F.min(F.when(F.col("pos_cum") > lo, F.col("v"))).alias(f"_lo{i}"),
                 F.min(F.when(F.col("pos_cum") > hi, F.col("v"))).alias(f"_hi{i}"),
                 F.first(h - lo).alias(f"_frac{i}")]
    return ranked.groupBy("g").agg(*aggs).select(
        "g", *[(F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
               for i in range(len(probs))])
