"""Segment tables: late-delivery and revenue breakdowns at order grain.

These are the data behind the charts of the analysis (the pictures
themselves are not drawn).  Each order header row counts once unless stated
otherwise; per-order values come from reductions of the item, payment and
review tables grouped by ``order_id`` before the join, so no join fans out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product as pairs

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import SUM_MONEY, days_between, late_flag
from mercato.operators.order_aggregates import (order_item_sums, order_main_seller_state,
                                                order_review_score)
from mercato.operators.prefix import rank_desc
from mercato.plans.business import DAYS_SQL, LATE_SQL
from mercato.session import work_root
from mercato.sources.tables import read_tables

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Right-closed freight bands (lower exclusive, upper inclusive), in display order.
FREIGHT_BANDS = (
    ("0-10", -1, 10),
    ("10-20", 10, 20),
    ("20-30", 20, 30),
    ("30-50", 30, 50),
    ("50-100", 50, 100),
    ("100+", 100, 500),
)

HISTOGRAM_BINS = 50


def _orders_late(orders: DataFrame, *cols: str) -> DataFrame:
    return orders.select("order_id", *cols, late_flag().alias("late_delivery"))


def _rate(c: str = "late_delivery") -> F.Column:
    return F.avg(F.col(c).cast("double"))


# ------------------------------------------------------------------ months --

def monthly_revenue_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and order count per purchase month, empty months filled with 0.

    The calendar spine runs from the first to the last purchase month; its
    bounds are scalar subqueries, and it has one row per month.
    """
    t = read_tables(spark, source_dir)
    orders = t.order_headers.select("order_id", F.trunc("order_purchase_timestamp", "month").alias("m"))
    per_month = (orders.join(order_item_sums(t.order_items), "order_id", "left")
                 .groupBy("m")
                 .agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    lo = orders.select(F.min("m")).scalar()
    hi = orders.select(F.max("m")).scalar()
    spine = spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return (spine.join(per_month, "m", "left")
            .select(F.last_day("m").alias("month_end"),
                    F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy("month_end"))


MONTHLY_REVENUE_FILLED_SQL = """
WITH o AS (
  SELECT h.order_id, date_trunc('month', h.order_purchase_timestamp)::DATE AS m, it.total_price
  FROM order_headers h
  LEFT JOIN (SELECT order_id, sum(price) AS total_price FROM order_items GROUP BY order_id) it
    ON h.order_id = it.order_id),
spine AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM o)
SELECT last_day(spine.m) AS month_end, coalesce(sum(o.total_price), 0) AS revenue,
       count(o.order_id) AS orders
FROM spine LEFT JOIN o ON o.m = spine.m GROUP BY spine.m ORDER BY 1
"""


# ------------------------------------------------------------- late rates --

def late_by_customer_state(spark: SparkSession, source_dir: str, min_orders: int = 500) -> DataFrame:
    """Late rate and count of delivered orders per customer state (enough orders only)."""
    t = read_tables(spark, source_dir)
    delivered = _orders_late(t.order_headers.filter(F.col("order_status") == "delivered"), "customer_id")
    return (delivered.join(t.customers.select("customer_id", "customer_state")
                           .filter(F.col("customer_state").isNotNull()), "customer_id")
            .groupBy("customer_state")
            .agg(_rate().alias("late_rate"), F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_orders)
            .orderBy(F.desc("late_rate"), F.asc("customer_state")))


LATE_BY_CUSTOMER_STATE_SQL = f"""
SELECT c.customer_state, avg({LATE_SQL}) AS late_rate, count(*) AS orders
FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND c.customer_state IS NOT NULL
GROUP BY c.customer_state HAVING count(*) >= 500
ORDER BY late_rate DESC, c.customer_state
"""


def late_by_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate and order count per mean review score of the order (all statuses)."""
    t = read_tables(spark, source_dir)
    return (_orders_late(t.order_headers).join(order_review_score(t.order_reviews), "order_id")
            .groupBy("review_score")
            .agg(_rate().alias("late_rate"), F.count(F.lit(1)).alias("orders"))
            .orderBy("review_score"))


LATE_BY_REVIEW_SCORE_SQL = f"""
SELECT r.review_score, avg({LATE_SQL}) AS late_rate, count(*) AS orders
FROM order_headers o
JOIN (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY order_id) r
  ON o.order_id = r.order_id
GROUP BY r.review_score ORDER BY r.review_score
"""


def review_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count per mean review score (orders with reviews only)."""
    t = read_tables(spark, source_dir)
    return (t.order_headers.select("order_id").join(order_review_score(t.order_reviews), "order_id")
            .groupBy("review_score").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("review_score"))


REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT r.review_score, count(*) AS orders
FROM order_headers o
JOIN (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY order_id) r
  ON o.order_id = r.order_id
GROUP BY r.review_score ORDER BY r.review_score
"""


def late_by_category(spark: SparkSession, source_dir: str, min_orders: int = 300,
                     top: int = 15) -> DataFrame:
    """Categories with the highest item-weighted late rate among those with enough orders."""
    t = read_tables(spark, source_dir)
    names = t.category_translation.select("product_category_name", "product_category_name_english")
    cats = (t.products.select("product_id", "product_category_name")
            .join(names, "product_category_name", "left")
            .select("product_id", F.coalesce("product_category_name_english", "product_category_name",
                                             F.lit("unknown")).alias("product_category")))
    return (t.order_items.select("order_id", "product_id")
            .join(cats, "product_id")
            .join(_orders_late(t.order_headers), "order_id", "left")
            .groupBy("product_category")
            .agg(_rate().alias("late_rate"), F.count_distinct("order_id").alias("orders"))
            .filter(F.col("orders") >= min_orders)
            .orderBy(F.desc_nulls_last("late_rate"), F.asc("product_category"))
            .limit(top))


LATE_BY_CATEGORY_SQL = f"""
SELECT coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category,
       avg(CASE WHEN o.order_id IS NULL THEN NULL ELSE {LATE_SQL} END) AS late_rate,
       count(DISTINCT i.order_id) AS orders
FROM order_items i JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN order_headers o ON i.order_id = o.order_id
GROUP BY 1 HAVING count(DISTINCT i.order_id) >= 300
ORDER BY late_rate DESC NULLS LAST, product_category LIMIT 15
"""


def late_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate and order count per purchase weekday, Monday (1) to Sunday (7), all seven shown."""
    t = read_tables(spark, source_dir)
    # dayofweek: 1 = Sunday ... 7 = Saturday; shift so that Monday = 1.
    day_number = ((F.dayofweek("order_purchase_timestamp") + 5) % 7 + 1).cast("int")
    per_day = (t.order_headers.select(day_number.alias("day_number"), late_flag().alias("late_delivery"))
               .groupBy("day_number").agg(_rate().alias("late_rate"), F.count(F.lit(1)).alias("orders")))
    names = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_number"))
    spine = spark.range(1, 8).select(F.col("id").cast("int").alias("day_number"))
    return (spine.join(per_day, "day_number", "left")
            .select("day_number", names.alias("week_day"), "late_rate",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy("day_number"))


LATE_BY_WEEKDAY_SQL = f"""
WITH d AS (SELECT isodow(o.order_purchase_timestamp)::INTEGER AS day_number, {LATE_SQL} AS late
           FROM order_headers o)
SELECT g.day_number::INTEGER AS day_number,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.day_number] AS week_day,
       avg(d.late) AS late_rate, count(d.day_number) AS orders
FROM range(1, 8) g(day_number) LEFT JOIN d ON d.day_number = g.day_number
GROUP BY g.day_number ORDER BY 1
"""


def late_by_purchase_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate and order count per purchase hour (hours with orders)."""
    t = read_tables(spark, source_dir)
    return (t.order_headers.select(F.hour("order_purchase_timestamp").alias("purchase_hour"),
                                   late_flag().alias("late_delivery"))
            .groupBy("purchase_hour").agg(_rate().alias("late_rate"), F.count(F.lit(1)).alias("orders"))
            .orderBy("purchase_hour"))


LATE_BY_PURCHASE_HOUR_SQL = f"""
SELECT hour(o.order_purchase_timestamp)::INTEGER AS purchase_hour, avg({LATE_SQL}) AS late_rate,
       count(*) AS orders
FROM order_headers o GROUP BY 1 ORDER BY 1
"""


def freight_band_order(value: F.Column) -> F.Column:
    """Index (1..6) of the right-closed freight band holding ``value``; null outside all bands."""
    out = F.lit(None).cast("int")
    for k, (_, lo, hi) in reversed(list(enumerate(FREIGHT_BANDS, start=1))):
        out = F.when((value > lo) & (value <= hi), F.lit(k)).otherwise(out)
    return out


def late_by_freight_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate and order count per band of order freight; all six bands shown."""
    t = read_tables(spark, source_dir)
    freight = t.order_items.groupBy("order_id").agg(F.sum("freight_value").alias("freight"))
    per_band = (_orders_late(t.order_headers).join(freight, "order_id")
                .select(freight_band_order(F.col("freight")).alias("band_order"), "late_delivery")
                .filter(F.col("band_order").isNotNull())
                .groupBy("band_order").agg(_rate().alias("late_rate"), F.count(F.lit(1)).alias("orders")))
    names = F.element_at(F.array(*[F.lit(b[0]) for b in FREIGHT_BANDS]), F.col("band_order"))
    spine = spark.range(1, len(FREIGHT_BANDS) + 1).select(F.col("id").cast("int").alias("band_order"))
    return (spine.join(per_band, "band_order", "left")
            .select("band_order", names.alias("freight_band"), "late_rate",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy("band_order"))


LATE_BY_FREIGHT_BAND_SQL = f"""
WITH f AS (
  SELECT CASE WHEN fr > -1 AND fr <= 10 THEN 1 WHEN fr > 10 AND fr <= 20 THEN 2
              WHEN fr > 20 AND fr <= 30 THEN 3 WHEN fr > 30 AND fr <= 50 THEN 4
              WHEN fr > 50 AND fr <= 100 THEN 5 WHEN fr > 100 AND fr <= 500 THEN 6 END AS band_order,
         late
  FROM (SELECT it.fr, {LATE_SQL} AS late FROM order_headers o
        JOIN (SELECT order_id, sum(freight_value) AS fr FROM order_items GROUP BY order_id) it
          ON o.order_id = it.order_id) x)
SELECT g.b::INTEGER AS band_order,
       ['0-10','10-20','20-30','30-50','50-100','100+'][g.b] AS freight_band,
       avg(f.late) AS late_rate, count(f.band_order) AS orders
FROM range(1, 7) g(b) LEFT JOIN f ON f.band_order = g.b GROUP BY g.b ORDER BY 1
"""


def late_by_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate and order count per maximum installment count, 1 to 12."""
    t = read_tables(spark, source_dir)
    inst = t.order_payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("payment_installments_max"))
    return (_orders_late(t.order_headers).join(inst, "order_id")
            .filter(F.col("payment_installments_max").between(1, 12))
            .groupBy("payment_installments_max")
            .agg(F.count(F.lit(1)).alias("orders"), _rate().alias("late_rate"))
            .orderBy("payment_installments_max"))


LATE_BY_INSTALLMENTS_SQL = f"""
SELECT p.payment_installments_max, count(*) AS orders, avg({LATE_SQL}) AS late_rate
FROM order_headers o
JOIN (SELECT order_id, max(payment_installments) AS payment_installments_max
      FROM order_payments GROUP BY order_id) p ON o.order_id = p.order_id
WHERE p.payment_installments_max BETWEEN 1 AND 12
GROUP BY 1 ORDER BY 1
"""


# ------------------------------------------------------------ distribution --

def order_value_histogram(spark: SparkSession, source_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of order item value (orders with items), empty bins with 0.

    The lowest and highest value are scalar subqueries; every order is
    binned with plain arithmetic and the bins are counted in one aggregation.
    """
    t = read_tables(spark, source_dir)
    values = (t.order_items.join(t.order_headers.select("order_id"), "order_id", "left_semi")
              .groupBy("order_id").agg(F.sum("price").cast("double").alias("v")))
    lo = values.select(F.min("v")).scalar()
    hi = values.select(F.max("v")).scalar()
    width = (hi - lo) / float(bins)
    near = F.floor((F.col("v") - lo) / width).cast("int")
    # The quotient can be one bin off through rounding; the published edges decide.
    fixed = F.when(F.col("v") >= lo + (near + 1) * width, near + 1).when(F.col("v") < lo + near * width, near - 1)
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.coalesce(fixed, near), F.lit(bins - 1)))
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("orders"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("bin_start"),
                    (lo + (F.col("bin") + 1) * width).alias("bin_end"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy("bin"))


ORDER_VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT order_id, sum(price)::DOUBLE AS v FROM order_items
           WHERE order_id IN (SELECT order_id FROM order_headers) GROUP BY order_id),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
e AS (SELECT g.bin, s.lo + g.bin * ((s.hi - s.lo) / 50.0) AS low FROM range(50) g(bin), s),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE (SELECT max(e.bin) FROM e WHERE e.low <= v.v) END AS bin FROM v, s)
SELECT g.bin::INTEGER AS bin, s.lo + g.bin * ((s.hi - s.lo) / 50.0) AS bin_start,
       s.lo + (g.bin + 1) * ((s.hi - s.lo) / 50.0) AS bin_end, count(b.bin) AS orders
FROM range(50) g(bin) CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, s.lo, s.hi ORDER BY 1
"""


def order_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts per non-null status, most frequent first."""
    t = read_tables(spark, source_dir)
    return (t.order_headers.filter(F.col("order_status").isNotNull())
            .groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("order_status")))


ORDER_STATUS_DISTRIBUTION_SQL = """
SELECT order_status, count(*) AS count FROM order_headers WHERE order_status IS NOT NULL
GROUP BY order_status ORDER BY count DESC, order_status
"""


# ------------------------------------------------------------ correlation --

CORRELATION_MEASURES = ("item_count", "total_price", "total_freight", "payment_value",
                        "payment_installments_max", "review_score", "delivery_gap_days",
                        "late_delivery")


def _order_measures(t) -> DataFrame:
    pay = t.order_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments_max"))
    return (t.order_headers.select(
                "order_id", late_flag().alias("late_delivery"),
                days_between("order_estimated_delivery_date",
                             "order_delivered_customer_date").alias("delivery_gap_days"))
            .join(order_item_sums(t.order_items), "order_id", "left")
            .join(pay, "order_id", "left")
            .join(order_review_score(t.order_reviews), "order_id", "left")
            .select(*[F.col(m).cast("double").alias(m) for m in CORRELATION_MEASURES]))


MOMENTS = ("n", "mean_x", "mean_y", "xx", "yy", "xy")


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and pair of columns: complete rows, their means, and sums of squares and products around them."""
    for batch in batches:
        values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        known = ~np.isnan(values)
        mean = np.where(known, values, 0).sum(0) / np.maximum(known.sum(0), 1)
        around, k = np.where(known, values - mean, 0), known.astype(float)
        n = k.T @ k
        size = np.maximum(n, 1)
        x = around.T @ k / size  # mean of the row's column where the other is known too
        squares = (around ** 2).T @ k - n * x ** 2
        products = around.T @ around - n * x * x.T
        i, j = np.indices(n.shape)
        yield pa.record_batch([pa.array(a.ravel()) for a in (
            i, j, n, x + mean[:, None], x.T + mean[None, :], squares, squares.T, products)], ["i", "j", *MOMENTS])


def numeric_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of eight order measures in long form (64 rows).

    Each batch of orders is reduced to a few moments per pair of measures, taken
    around the batch's own means to keep their precision, and these are added up.
    r is null for fewer than two complete pairs or a zero variance.
    """
    m = CORRELATION_MEASURES
    schema = "i long, j long, " + ", ".join(f"{name} double" for name in MOMENTS)
    parts = _order_measures(read_tables(spark, source_dir)).mapInArrow(_pair_moments, schema)

    def whole(moment: str, a: str, b: str) -> Column:
        """Sum around the means of all rows: what is around the batches' means, and what lies between these."""
        n = F.col("n")
        return F.sum(moment) + F.sum(n * F.col(a) * F.col(b)) - F.sum(n * F.col(a)) * F.sum(n * F.col(b)) / F.sum("n")

    def spread(moment: str, mean: str) -> Column:
        """Root of a sum of squares; null where it is no more than the rounding of a constant."""
        total = whole(moment, mean, mean)
        return F.when(total > 1e-13 * F.sum(F.col("n") * F.col(mean) ** 2), F.sqrt(total))

    r = whole("xy", "mean_x", "mean_y") / (spread("xx", "mean_x") * spread("yy", "mean_y"))
    names = F.array(*[F.lit(name) for name in m])
    return (parts.where("n > 0").groupBy("i", "j").agg(r.alias("r")).orderBy("i", "j")
            .select(F.get(names, "i").alias("var_x"), F.get(names, "j").alias("var_y"), "r"))


def _correlation_sql() -> str:
    m = CORRELATION_MEASURES
    base = f"""
WITH pay AS (SELECT order_id, sum(payment_value) AS payment_value,
                    max(payment_installments) AS payment_installments_max
             FROM order_payments GROUP BY order_id),
it AS (SELECT order_id, count(*) AS item_count, sum(price) AS total_price,
              sum(freight_value) AS total_freight FROM order_items GROUP BY order_id),
rv AS (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY order_id),
d AS (SELECT it.item_count::DOUBLE AS item_count, it.total_price::DOUBLE AS total_price,
             it.total_freight::DOUBLE AS total_freight, pay.payment_value::DOUBLE AS payment_value,
             pay.payment_installments_max::DOUBLE AS payment_installments_max,
             rv.review_score::DOUBLE AS review_score,
             {DAYS_SQL.format(a='o.order_estimated_delivery_date', b='o.order_delivered_customer_date')}
               AS delivery_gap_days,
             ({LATE_SQL})::DOUBLE AS late_delivery
      FROM order_headers o LEFT JOIN it ON o.order_id = it.order_id
      LEFT JOIN pay ON o.order_id = pay.order_id LEFT JOIN rv ON o.order_id = rv.order_id)
"""
    parts = []
    for x, y in pairs(m, repeat=2):
        xs = f"CASE WHEN {y} IS NOT NULL THEN {x} END"
        ys = f"CASE WHEN {x} IS NOT NULL THEN {y} END"
        parts.append(f"SELECT '{x}' AS var_x, '{y}' AS var_y, covar_samp({x}, {y}) / "
                     f"nullif(stddev_samp({xs}) * stddev_samp({ys}), 0) AS r FROM d")
    return base + "\nUNION ALL\n".join(parts)


NUMERIC_CORRELATION_SQL = _correlation_sql()


# ---------------------------------------------------------------- payments --

def payment_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment type and installment count: paid orders, their mean item value and late rate."""
    t = read_tables(spark, source_dir)
    groups = (t.order_payments.select("payment_type", "payment_installments", "order_id")
              .distinct())
    values = t.order_items.groupBy("order_id").agg(F.sum("price").cast("double").alias("order_value"))
    return (groups.join(values, "order_id", "left")
            .join(_orders_late(t.order_headers), "order_id", "left")
            .groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("order_value").alias("avg_order_value"),
                 _rate().alias("late_rate"))
            .orderBy(F.asc_nulls_last("payment_type"), F.asc_nulls_last("payment_installments")))


PAYMENT_BEHAVIOR_SQL = f"""
WITH g AS (SELECT DISTINCT payment_type, payment_installments, order_id FROM order_payments),
v AS (SELECT order_id, sum(price)::DOUBLE AS order_value FROM order_items GROUP BY order_id)
SELECT g.payment_type, g.payment_installments, count(*) AS orders, avg(v.order_value) AS avg_order_value,
       avg(CASE WHEN o.order_id IS NULL THEN NULL ELSE {LATE_SQL} END) AS late_rate
FROM g LEFT JOIN v ON g.order_id = v.order_id LEFT JOIN order_headers o ON g.order_id = o.order_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


# ----------------------------------------------------------------- sellers --

def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with item lines, orders, revenue and share, late rate, and both ranks.

    The row per seller is stored once.  Ranks are computed over the distinct
    revenue and late-rate values with parallel running totals, not a
    single-task window over all sellers.
    """
    t = read_tables(spark, source_dir)
    items = t.order_items.select("seller_id", "order_id", "price")
    total = items.select(F.sum("price").cast("double")).scalar()
    per_seller = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(SUM_MONEY).alias("revenue"))
    delivered = _orders_late(t.order_headers.filter(F.col("order_status") == "delivered"))
    late = (items.select("seller_id", "order_id").distinct()
            .join(delivered, "order_id")
            .groupBy("seller_id").agg(_rate().alias("late_rate")))
    base = (per_seller.join(late, "seller_id", "left")
            .select("seller_id", "item_lines", "orders", "revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.nullif(total, F.lit(0.0)))
                    .alias("revenue_share"), "late_rate"))
    work_root(spark)
    by_revenue = rank_desc(base.checkpoint(), "revenue", "revenue_rank")
    ranked = rank_desc(by_revenue.checkpoint(), "late_rate", "late_rank")
    return (ranked.select("seller_id", "item_lines", "orders", "revenue", "revenue_share", "late_rate",
                          "revenue_rank", "late_rank")
            .orderBy("revenue_rank", "seller_id"))


SELLER_PERFORMANCE_SQL = f"""
WITH s AS (SELECT seller_id, count(*) AS item_lines, count(DISTINCT order_id) AS orders,
                  sum(price) AS revenue FROM order_items GROUP BY seller_id),
tot AS (SELECT sum(price)::DOUBLE AS total FROM order_items),
l AS (SELECT x.seller_id, avg({LATE_SQL}) AS late_rate
      FROM (SELECT DISTINCT seller_id, order_id FROM order_items) x
      JOIN order_headers o ON x.order_id = o.order_id
      WHERE o.order_status = 'delivered' GROUP BY x.seller_id)
SELECT s.seller_id, s.item_lines, s.orders, s.revenue, s.revenue::DOUBLE / nullif(tot.total, 0) AS revenue_share,
       l.late_rate,
       (rank() OVER (ORDER BY s.revenue DESC))::INTEGER AS revenue_rank,
       (rank() OVER (ORDER BY l.late_rate DESC NULLS LAST))::INTEGER AS late_rank
FROM s CROSS JOIN tot LEFT JOIN l ON s.seller_id = l.seller_id
ORDER BY revenue_rank, s.seller_id
"""


def state_pair_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and late rate per (customer state, main seller state) pair."""
    t = read_tables(spark, source_dir)
    return (_orders_late(t.order_headers, "customer_id")
            .join(order_main_seller_state(t.order_items, t.sellers), "order_id")
            .join(t.customers.select("customer_id", "customer_state")
                  .filter(F.col("customer_state").isNotNull()), "customer_id")
            .groupBy("customer_state", "seller_state")
            .agg(F.count(F.lit(1)).alias("orders"), _rate().alias("late_rate"))
            .orderBy("customer_state", "seller_state"))


STATE_PAIR_MATRIX_SQL = f"""
WITH st AS (
  SELECT order_id, seller_state FROM (
    SELECT i.order_id, s.seller_state, count(*) AS n,
           row_number() OVER (PARTITION BY i.order_id ORDER BY count(*) DESC, s.seller_state) AS rn
    FROM order_items i LEFT JOIN sellers s ON i.seller_id = s.seller_id
    WHERE s.seller_state IS NOT NULL GROUP BY i.order_id, s.seller_state) x WHERE rn = 1
  UNION ALL
  SELECT DISTINCT i.order_id, 'unknown' FROM order_items i
  WHERE i.order_id NOT IN (SELECT i2.order_id FROM order_items i2 JOIN sellers s2 ON i2.seller_id = s2.seller_id
                           WHERE s2.seller_state IS NOT NULL))
SELECT c.customer_state, st.seller_state, count(*) AS orders, avg({LATE_SQL}) AS late_rate
FROM order_headers o JOIN st ON o.order_id = st.order_id
JOIN customers c ON o.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""
