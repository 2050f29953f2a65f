"""Orders whose payments don't match what they cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import SUM_MONEY, money_sum
from mercato.sources.colocated import colocated_tables


def _total(lines: DataFrame, number: str, amount: Column, name: str) -> DataFrame:
    """Sum and number of an order's lines; copies share their line number and count once."""
    return (lines.groupBy("order_id", number).agg(F.max(amount).alias("amount"))
            .groupBy("order_id").agg(money_sum("amount").alias(name), F.count(F.lit(1)).alias(f"{name}_lines")))


def settle(headers: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order its value, what was paid, and whether the two agree.

    Each table is reduced to orders, then joined by order.  Orders without a header
    are added apart: unlike one full join of three tables, this keeps rows where
    they lie, so tables that are stored by order meet without a shuffle.
    """
    status = headers.groupBy("order_id").agg(F.max("order_status").alias("order_status"))
    value = _total(items, "order_item_id", F.col("price") + F.col("freight_value"), "order_value")
    paid = _total(payments, "payment_sequential", F.col("payment_value"), "paid_value")
    known = status.join(value, "order_id", "left").join(paid, "order_id", "left")
    lost = (value.join(status, "order_id", "left_anti").join(paid.join(status, "order_id", "left_anti"), "order_id", "full")
            .withColumn("order_status", F.lit(None).cast("string")))
    amounts = [F.coalesce(c, F.lit(0)).cast(SUM_MONEY).alias(c) for c in ("order_value", "paid_value")]
    difference = (F.col("paid_value") - F.col("order_value")).cast(SUM_MONEY)
    finding = (F.when(F.col("order_value_lines").isNull(), "no items").when(F.col("paid_value_lines").isNull(), "unpaid")
               .when(difference < 0, "short").when(difference == 0, "settled").otherwise("over"))
    return (known.unionByName(lost).select("order_id", "order_status", *amounts, "order_value_lines", "paid_value_lines")
            .select("order_id", "order_status", "order_value", "paid_value", difference.alias("difference"), finding.alias("finding")))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order the cost of its items and freight against what was paid, with a finding for finance to follow up."""
    t = colocated_tables(spark, source_dir, "order_headers", "order_items", "order_payments")
    return settle(t["order_headers"], t["order_items"], t["order_payments"])


PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, sum(v) AS v FROM (SELECT order_id, max(price + freight_value) AS v FROM order_items
                                              GROUP BY order_id, order_item_id) GROUP BY order_id),
p AS (SELECT order_id, sum(v) AS v FROM (SELECT order_id, max(payment_value) AS v FROM order_payments
                                         GROUP BY order_id, payment_sequential) GROUP BY order_id),
o AS (SELECT order_id, max(order_status) AS order_status FROM order_headers GROUP BY order_id)
SELECT order_id, order_status, coalesce(i.v, 0) AS order_value, coalesce(p.v, 0) AS paid_value,
       coalesce(p.v, 0) - coalesce(i.v, 0) AS difference,
       CASE WHEN i.order_id IS NULL THEN 'no items' WHEN p.order_id IS NULL THEN 'unpaid'
            WHEN p.v < i.v THEN 'short' WHEN p.v = i.v THEN 'settled' ELSE 'over' END AS finding
FROM o FULL JOIN i USING (order_id) FULL JOIN p USING (order_id)
"""
