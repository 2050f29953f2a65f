"""Who buys and sells when: activity of any period from daily summaries, and cohorts of persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.columns import money_sum
from mercato.sources.sinks import output_dir, write_and_read
from mercato.sources.tables import read_tables

PURCHASE = "order_purchase_timestamp"
# Sketch sizes: distinct counts within about 0.8 % (one standard error), ranks within 0.4 %.
DISTINCT_BITS = 14
RANK_SIZE = 1024
PERIODS = ("month", "quarter", "year")


def daily_summaries(headers: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One row per purchase day: its orders, and sketches of its persons, sellers and item prices.

    Sketches of several days merge into one of their union, so somebody who is
    active on many days still counts once in any period made of them.
    """
    day = F.to_date(PURCHASE).alias("day")
    orders = headers.groupBy(day).agg(F.count(F.lit(1)).alias("orders"))
    persons = (headers.select(day, "customer_id").join(customers.select("customer_id", "customer_unique_id"), "customer_id")
               .groupBy("day").agg(F.hll_sketch_agg("customer_unique_id", DISTINCT_BITS).alias("persons")))
    sold = (items.select("order_id", "seller_id", F.col("price").cast("double").alias("price"))
            .join(headers.select("order_id", day).distinct(), "order_id")
            .groupBy("day").agg(F.hll_sketch_agg("seller_id", DISTINCT_BITS).alias("sellers"),
                                F.kll_sketch_agg_double("price", RANK_SIZE).alias("prices")))
    return orders.join(persons, "day", "left").join(sold, "day", "left")


def activity(summaries: DataFrame) -> DataFrame:
    """Orders, persons, sellers and usual prices per month, quarter and year, from daily summaries alone."""
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("day", p).alias("period_start")) for p in PERIODS])
    merged = (summaries.select("*", F.inline(periods)).groupBy("period_type", "period_start")
              .agg(F.sum("orders").alias("orders"), F.hll_union_agg("persons").alias("persons"),
                   F.hll_union_agg("sellers").alias("sellers"), F.kll_merge_agg_double("prices").alias("prices"),
                   F.count("prices").alias("sold_days")))
    quartile = {f"price_q{i}": F.when(F.col("sold_days") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(i / 4))) for i in (1, 3)}
    spread = F.col("price_q3") - F.col("price_q1")
    return merged.select(
        "period_type", "period_start", "orders", F.coalesce(F.hll_sketch_estimate("persons"), F.lit(0)).alias("persons"),
        F.coalesce(F.hll_sketch_estimate("sellers"), F.lit(0)).alias("sellers"), *[q.alias(name) for name, q in quartile.items()]
    ).select("*", (F.col("price_q1") - 1.5 * spread).alias("lower_fence"), (F.col("price_q3") + 1.5 * spread).alias("upper_fence"))


def period_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, persons, sellers and price fences of every month, quarter and year; one summary per day is stored."""
    t = read_tables(spark, source_dir)
    summaries = write_and_read(daily_summaries(t.order_headers, t.customers, t.order_items),
                               output_dir(spark, source_dir, "daily_summaries"))
    return activity(summaries)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first purchase and month since: persons who ordered again, their orders and what they spent.

    Orders are first reduced to one row per person and month, which bounds what
    a person with very many orders brings to the comparison with their first month.
    """
    t = read_tables(spark, source_dir)
    prices = t.order_items.groupBy("order_id").agg(money_sum("price").alias("price"))
    months = (t.order_headers.select("order_id", "customer_id", F.trunc(PURCHASE, "month").alias("month"))
              .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
              .join(prices, "order_id", "left")
              .groupBy("customer_unique_id", "month").agg(F.count(F.lit(1)).alias("orders"), money_sum("price").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = (months.withColumn("cohort_month", first).groupBy("cohort_month", since)
              .agg(F.count(F.lit(1)).alias("active_persons"), F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue")))
    # Everyone is active in their first month.  A cohort has one row per month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_persons", size).select(
        "cohort_month", "months_since", "cohort_persons", "active_persons", "orders",
        (F.col("active_persons") / F.col("cohort_persons")).alias("retention_rate"), "revenue").orderBy("cohort_month", "months_since")


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month, price
           FROM order_headers JOIN customers USING (customer_id)
           LEFT JOIN (SELECT order_id, sum(price) AS price FROM order_items GROUP BY order_id) USING (order_id)),
f AS (SELECT person, min(month) AS cohort_month FROM o GROUP BY person),
s AS (SELECT cohort_month, count(*) AS cohort_persons FROM f GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_persons,
       count(DISTINCT person) AS active_persons, count(*) AS orders,
       count(DISTINCT person) / cohort_persons AS retention_rate, sum(price) AS revenue
FROM o JOIN f USING (person) JOIN s USING (cohort_month)
GROUP BY cohort_month, month, cohort_persons ORDER BY 1, 2
"""
