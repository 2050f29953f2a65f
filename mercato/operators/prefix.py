"""Running totals over a global order, computed in parallel.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one
task.  ``running_totals`` instead range-partitions the rows by the sort key,
sums each key range locally, and adds to every range the totals of the
ranges before it.  The range-numbered rows are stored once, so both passes
see the same ranges.  The per-range totals have one row per partition, so the
only single-task step handles a few hundred rows whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import work_root

_PART = "_range_part"


def running_totals(df: DataFrame, order: list[Column], sums: list[str],
                   partitions: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums ``<c><suffix>`` of ``sums`` in the order ``order``.

    Rows with equal sort keys always share a range, but their order among
    themselves is arbitrary; reduce to distinct keys first when ties matter.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    # The range bounds are drawn from a sample of the input, and the two uses
    # below (local sums, per-range totals) are planned separately: computed
    # twice, they could draw different bounds and number the ranges apart.
    # The numbered rows are therefore stored once (a reliable checkpoint in
    # the shared work folder) and both uses read the same ranges.
    work_root(spark)
    ranged = ranged.checkpoint(eager=True)
    local_w = (Window.partitionBy(_PART).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(c).over(local_w).alias(f"_loc_{c}") for c in sums])
    totals = ranged.groupBy(_PART).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    # One row per range partition: this window and broadcast are bounded by
    # the partition count, not by the data.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0))
                                     .alias(f"_off_{c}") for c in sums])
    out = local.join(F.broadcast(offsets), _PART)
    keep = [c for c in df.columns]
    return out.select(*keep, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"{c}{suffix}")
                               for c in sums])


def dense_positions(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in the global order (keys should be unique)."""
    with_one = df.withColumn("_one", F.lit(1).cast("bigint"))
    out = running_totals(with_one, order, ["_one"], partitions)
    return out.drop("_one").withColumnRenamed("_one_cum", name)


def rank_desc(df: DataFrame, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending, nulls after all others, ties share a rank.

    Distinct values are counted first (map-side combined), ranked with
    ``running_totals`` and joined back on the value.  A value that fills more
    than an even share of the partitions would overload one task of that join.
    There are fewer such values than partitions, so their ranks are broadcast.
    ``df`` is read three times and should be a stored table.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_null", F.col(value).isNull().cast("int")))
    ranked = running_totals(counts, [F.asc("_null"), F.desc_nulls_last(value)], ["_n"], n)
    ranks = ranked.select(F.col(value).alias("_value"), "_n", (F.col("_n_cum") - F.col("_n") + 1).cast("int").alias(name))
    hot = F.broadcast(ranks.filter(F.col("_n") * n > ranked.select(F.sum("_n")).scalar()))
    same = F.col(value).eqNullSafe(F.col("_value"))
    often = df.join(hot, same)
    rare = df.join(hot.select("_value"), same, "left_anti").join(ranks, same)
    return often.unionAll(rare).drop("_value", "_n")
