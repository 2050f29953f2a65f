"""Order-grain tables: per-order aggregates, the master table, KPIs and measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import (SUM_MONEY, days_between, late_flag, most_frequent,
                                       safe_divide)
from mercato.operators import master as mo
from mercato.operators import order_aggregates as oa
from mercato.plans.business import DAYS_SQL, LATE_SQL
from mercato.sources.sinks import output_dir, write_and_read, write_json_document
from mercato.sources.tables import MarketTables, read_tables

# ------------------------------------------------------- per-order aggregates


def order_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order in the item table: lines, price and freight sums, distinct sellers and products."""
    return oa.order_item_totals(read_tables(spark, source_dir).order_items)


ORDER_ITEM_TOTALS_SQL = """
SELECT order_id, count(*) AS item_count, sum(price) AS total_price, sum(freight_value) AS total_freight,
       count(DISTINCT seller_id) AS unique_sellers, count(DISTINCT product_id) AS unique_products
FROM order_items GROUP BY order_id
"""


def order_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: highest step number, total paid, highest and mean installments."""
    return oa.order_payment_totals(read_tables(spark, source_dir).order_payments)


ORDER_PAYMENT_TOTALS_SQL = """
SELECT order_id, max(payment_sequential) AS payment_count, sum(payment_value) AS payment_value,
       max(payment_installments) AS payment_installments_max,
       avg(payment_installments) AS payment_installments_mean
FROM order_payments GROUP BY order_id
"""


def order_payment_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: payment rows of each known type, and of any other type."""
    return oa.order_payment_type_counts(read_tables(spark, source_dir).order_payments)


ORDER_PAYMENT_TYPE_COUNTS_SQL = """
SELECT order_id,
       count(*) FILTER (WHERE payment_type = 'boleto') AS paytype_boleto,
       count(*) FILTER (WHERE payment_type = 'credit_card') AS paytype_credit_card,
       count(*) FILTER (WHERE payment_type = 'debit_card') AS paytype_debit_card,
       count(*) FILTER (WHERE payment_type = 'voucher') AS paytype_voucher,
       count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN
                        ('boleto', 'credit_card', 'debit_card', 'voucher')) AS paytype_other
FROM order_payments GROUP BY order_id
"""


def order_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: mean review score and whether any review carries a comment."""
    return oa.order_review_summary(read_tables(spark, source_dir).order_reviews)


ORDER_REVIEW_SUMMARY_SQL = """
SELECT order_id, avg(review_score) AS review_score,
       max(CASE WHEN review_comment_message IS NOT NULL THEN 1 ELSE 0 END) AS has_review_comment
FROM order_reviews GROUP BY order_id
"""


def order_main_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: the most frequent resolved category of its item lines."""
    t = read_tables(spark, source_dir)
    return oa.order_main_category(t.order_items, t.products, t.category_translation)


def _mode_sql(key: str, value_expr: str, source: str, out: str) -> str:
    """Most frequent non-null value per key, ties to the smallest, 'unknown' if none."""
    return f"""
WITH src AS ({source}),
ranked AS (
  SELECT {key}, v, row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, v) AS rn
  FROM (SELECT {key}, {value_expr} AS v FROM src) x WHERE v IS NOT NULL GROUP BY {key}, v),
keys AS (SELECT DISTINCT {key} FROM src)
SELECT keys.{key}, coalesce(ranked.v, 'unknown') AS {out}
FROM keys LEFT JOIN ranked ON keys.{key} = ranked.{key} AND ranked.rn = 1
"""


ORDER_MAIN_CATEGORY_SQL = _mode_sql(
    "order_id", "category",
    "SELECT i.order_id, CASE WHEN p.product_id IS NOT NULL THEN "
    "coalesce(t.product_category_name_english, p.product_category_name, 'unknown') END AS category FROM order_items i "
    "LEFT JOIN products p ON i.product_id = p.product_id "
    "LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name",
    "product_category")


def order_main_seller_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: the most frequent seller state of its item lines."""
    t = read_tables(spark, source_dir)
    return oa.order_main_seller_state(t.order_items, t.sellers)


ORDER_MAIN_SELLER_STATE_SQL = _mode_sql(
    "order_id", "seller_state",
    "SELECT i.order_id, s.seller_state FROM order_items i LEFT JOIN sellers s ON i.seller_id = s.seller_id",
    "seller_state")


def product_categories_resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its raw, English and display category."""
    t = read_tables(spark, source_dir)
    return oa.resolve_product_categories(t.products, t.category_translation)


PRODUCT_CATEGORIES_RESOLVED_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english,
       coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""


def order_timing_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: calendar parts and delivery timings."""
    return mo.order_timing_features(read_tables(spark, source_dir).order_headers)


ORDER_TIMING_FEATURES_SQL = f"""
SELECT order_id, year(order_purchase_timestamp)::INTEGER AS purchase_year,
       month(order_purchase_timestamp)::INTEGER AS purchase_month,
       dayname(order_purchase_timestamp) AS purchase_dayofweek,
       hour(order_purchase_timestamp)::INTEGER AS purchase_hour,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600000000.0::DOUBLE AS approval_delay_hours,
       {DAYS_SQL.format(a='order_approved_at', b='order_delivered_carrier_date')} AS carrier_delay_days,
       {DAYS_SQL.format(a='order_purchase_timestamp', b='order_delivered_customer_date')} AS delivery_days,
       {DAYS_SQL.format(a='order_purchase_timestamp', b='order_estimated_delivery_date')} AS estimated_days,
       ({LATE_SQL.replace('o.', '')})::INTEGER AS late_delivery,
       {DAYS_SQL.format(a='order_estimated_delivery_date', b='order_delivered_customer_date')} AS delivery_gap_days,
       (CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END)::INTEGER AS delivered_flag
FROM order_headers
"""


def order_state_and_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: customer and main seller state, same-state flag and value ratios."""
    t = read_tables(spark, source_dir)
    items = t.order_items.select("order_id", "seller_id", "price", "freight_value")
    profile = (oa.item_seller_states(items, t.sellers).groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("item_count"),
                    F.sum("price").cast(SUM_MONEY).alias("total_price"),
                    F.sum("freight_value").cast(SUM_MONEY).alias("total_freight"),
                    most_frequent("seller_state").alias("seller_state")))
    return mo.order_state_and_ratios(t.order_headers, t.customers, profile)


ORDER_STATE_AND_RATIOS_SQL = (
    "WITH ms AS (" + ORDER_MAIN_SELLER_STATE_SQL + """),
it AS (SELECT order_id, count(*) AS item_count, sum(price) AS total_price, sum(freight_value) AS total_freight
       FROM order_items GROUP BY order_id)
SELECT o.order_id, c.customer_state, ms.seller_state,
       (CASE WHEN c.customer_state IS NOT NULL AND ms.seller_state IS NOT NULL
             AND c.customer_state = ms.seller_state THEN 1 ELSE 0 END)::INTEGER AS seller_customer_same_state,
       it.total_freight::DOUBLE / nullif(it.total_price::DOUBLE, 0) AS freight_ratio,
       it.total_price::DOUBLE / nullif(it.item_count::DOUBLE, 0) AS order_value_per_item
FROM order_headers o LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN it ON o.order_id = it.order_id LEFT JOIN ms ON o.order_id = ms.order_id
""")


def geolocation_by_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per zip prefix: mean coordinates, most common city and state, point count."""
    g = read_tables(spark, source_dir).geolocation
    return (g.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
                 F.mode("geolocation_city", True).alias("city"),
                 F.mode("geolocation_state", True).alias("state"),
                 F.count(F.lit(1)).alias("points")))


GEOLOCATION_BY_PREFIX_SQL = """
WITH c AS (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS v,
                  row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_city) AS rn
           FROM geolocation WHERE geolocation_city IS NOT NULL GROUP BY 1, 2),
s AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS v,
             row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_state) AS rn
      FROM geolocation WHERE geolocation_state IS NOT NULL GROUP BY 1, 2)
SELECT g.geolocation_zip_code_prefix AS zip_code_prefix, avg(g.geolocation_lat) AS lat,
       avg(g.geolocation_lng) AS lng, any_value(c.v) AS city, any_value(s.v) AS state, count(*) AS points
FROM geolocation g
LEFT JOIN c ON c.z = g.geolocation_zip_code_prefix AND c.rn = 1
LEFT JOIN s ON s.z = g.geolocation_zip_code_prefix AND s.rn = 1
GROUP BY g.geolocation_zip_code_prefix
"""


# --------------------------------------------------------------- master table

def build_master(t: MarketTables) -> DataFrame:
    """The master table as a lazy plan (not stored)."""
    return mo.master_orders(t.order_headers, t.customers, t.order_items, t.order_payments,
                            t.order_reviews, t.products, t.sellers, t.category_translation)


def master_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the order-level master table, partitioned by purchase month.

    The ``rebalance`` hint lets adaptive execution cut the rows into write
    tasks of the advisory size by month: month folders get few, large files,
    and a busy month is split over several tasks instead of one.  Returns a
    scan of the stored table.
    """
    master = build_master(read_tables(spark, source_dir))
    path = output_dir(spark, source_dir, "master_orders")
    return write_and_read(master.hint("rebalance", "purchase_ym"), path, partition_by=["purchase_ym"])


# ----------------------------------------------------------------------- KPIs

def kpi_frame(t) -> DataFrame:
    """The one-row executive KPI set."""
    items = oa.order_item_sums(t.order_items)
    reviews = oa.order_review_score(t.order_reviews)
    orders = (t.order_headers
              .join(items.select("order_id", "total_price"), "order_id", "left")
              .join(reviews, "order_id", "left")
              .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id", "left"))
    sellers = t.sellers.select(F.count_distinct("seller_id")).scalar()
    late = late_flag()
    return orders.agg(
        F.count(F.lit(1)).alias("orders_total"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.sum(late).cast("long").alias("late_deliveries"),
        F.try_divide(F.sum(late).cast("double"), F.count(F.lit(1)).cast("double")).alias("late_rate"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast(SUM_MONEY).alias("revenue_total"),
        F.avg(F.col("total_price").cast("double")).alias("avg_order_value"),
        F.avg("review_score").alias("avg_review_score"),
        F.avg(days_between("order_purchase_timestamp", "order_delivered_customer_date"))
        .alias("avg_delivery_days"),
        F.count_distinct("customer_unique_id").alias("customers_unique"),
        sellers.alias("sellers_unique"))


def kpi_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the KPI row, store it as a JSON document and return the stored row."""
    t = read_tables(spark, source_dir)
    kpis = kpi_frame(t)
    path = output_dir(spark, source_dir, "kpis.json")
    write_json_document(kpis, path)
    return spark.read.schema(kpis.schema).json(path)


KPI_SNAPSHOT_SQL = f"""
WITH it AS (SELECT order_id, sum(price) AS total_price FROM order_items GROUP BY order_id),
rv AS (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY order_id),
m AS (SELECT o.*, it.total_price, rv.review_score, c.customer_unique_id, {LATE_SQL} AS late
      FROM order_headers o LEFT JOIN it ON o.order_id = it.order_id
      LEFT JOIN rv ON o.order_id = rv.order_id LEFT JOIN customers c ON o.customer_id = c.customer_id)
SELECT count(*) AS orders_total, count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       sum(late) AS late_deliveries, sum(late)::DOUBLE / nullif(count(*), 0) AS late_rate,
       coalesce(sum(total_price), 0) AS revenue_total, avg(total_price::DOUBLE) AS avg_order_value,
       avg(review_score) AS avg_review_score,
       avg({DAYS_SQL.format(a='order_purchase_timestamp', b='order_delivered_customer_date')}) AS avg_delivery_days,
       count(DISTINCT customer_unique_id) AS customers_unique,
       (SELECT count(DISTINCT seller_id) FROM sellers) AS sellers_unique
FROM m
"""


# ------------------------------------------------------------------- measures

def measure_base(t) -> DataFrame:
    """One row per order header with the per-order values the measures use."""
    items = oa.order_item_sums(t.order_items)
    inst = t.order_payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("payment_installments_max"))
    return (t.order_headers
            .join(items, "order_id", "left")
            .join(inst, "order_id", "left")
            .join(oa.order_review_score(t.order_reviews), "order_id", "left")
            .select("order_id", "customer_id", "order_status", "total_price", "total_freight",
                    "item_count", "payment_installments_max", "review_score",
                    late_flag().alias("late_delivery"),
                    days_between("order_estimated_delivery_date",
                                 "order_delivered_customer_date").alias("delivery_gap_days")))


HIGH_VALUE_PRICE = 250


def measure_columns() -> list[Column]:
    """The named business measures as aggregate expressions, valid under any grouping."""
    orders = F.count(F.lit(1))
    delivered = F.count_if(F.col("order_status") == "delivered")
    revenue = F.sum("total_price")
    freight = F.sum("total_freight")
    late = F.sum("late_delivery").cast("long")
    high = F.col("total_price") >= HIGH_VALUE_PRICE
    return [
        orders.alias("total_orders"),
        delivered.alias("delivered_orders"),
        revenue.cast(SUM_MONEY).alias("total_revenue"),
        freight.cast(SUM_MONEY).alias("total_freight"),
        safe_divide(revenue.cast("double"), orders.cast("double")).alias("avg_order_value"),
        late.alias("late_deliveries"),
        safe_divide(late.cast("double"), delivered.cast("double")).alias("late_delivery_rate"),
        (delivered - late).alias("on_time_deliveries"),
        safe_divide((delivered - late).cast("double"), delivered.cast("double")).alias("on_time_rate"),
        F.avg("review_score").alias("avg_review_score"),
        F.avg("delivery_gap_days").alias("avg_delivery_gap_days"),
        F.avg(F.col("payment_installments_max").cast("double")).alias("avg_installments"),
        F.avg(F.col("item_count").cast("double")).alias("avg_items_per_order"),
        F.count_if(high).alias("high_value_orders"),
        F.sum(F.when(high, F.col("total_price"))).cast(SUM_MONEY).alias("high_value_revenue"),
        safe_divide(freight.cast("double"), revenue.cast("double")).alias("freight_to_revenue"),
    ]


def measures_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The named business measures over all orders, one row."""
    return measure_base(read_tables(spark, source_dir)).agg(*measure_columns())


def measures_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The named business measures per customer state (null state is a group)."""
    t = read_tables(spark, source_dir)
    base = measure_base(t).join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    return (base.groupBy("customer_state").agg(*measure_columns())
            .orderBy(F.asc_nulls_last("customer_state")))


_MEASURE_BASE_SQL = f"""
WITH it AS (SELECT order_id, count(*) AS item_count, sum(price) AS total_price,
                   sum(freight_value) AS total_freight FROM order_items GROUP BY order_id),
pi AS (SELECT order_id, max(payment_installments) AS payment_installments_max FROM order_payments GROUP BY order_id),
rv AS (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY order_id),
m AS (SELECT o.order_id, o.customer_id, o.order_status, it.total_price, it.total_freight, it.item_count,
             pi.payment_installments_max, rv.review_score, {LATE_SQL} AS late_delivery,
             {DAYS_SQL.format(a='o.order_estimated_delivery_date', b='o.order_delivered_customer_date')} AS delivery_gap_days
      FROM order_headers o LEFT JOIN it ON o.order_id = it.order_id
      LEFT JOIN pi ON o.order_id = pi.order_id LEFT JOIN rv ON o.order_id = rv.order_id)
"""

_MEASURES_SELECT_SQL = """
count(*) AS total_orders, count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
sum(total_price) AS total_revenue, sum(total_freight) AS total_freight,
sum(total_price)::DOUBLE / nullif(count(*), 0) AS avg_order_value,
sum(late_delivery) AS late_deliveries,
sum(late_delivery)::DOUBLE / nullif(count(*) FILTER (WHERE order_status = 'delivered'), 0) AS late_delivery_rate,
count(*) FILTER (WHERE order_status = 'delivered') - sum(late_delivery) AS on_time_deliveries,
(count(*) FILTER (WHERE order_status = 'delivered') - sum(late_delivery))::DOUBLE
  / nullif(count(*) FILTER (WHERE order_status = 'delivered'), 0) AS on_time_rate,
avg(review_score) AS avg_review_score, avg(delivery_gap_days) AS avg_delivery_gap_days,
avg(payment_installments_max::DOUBLE) AS avg_installments, avg(item_count::DOUBLE) AS avg_items_per_order,
count(*) FILTER (WHERE total_price >= 250) AS high_value_orders,
sum(CASE WHEN total_price >= 250 THEN total_price END) AS high_value_revenue,
sum(total_freight)::DOUBLE / nullif(sum(total_price)::DOUBLE, 0) AS freight_to_revenue
"""

MEASURES_OVERALL_SQL = _MEASURE_BASE_SQL + "SELECT " + _MEASURES_SELECT_SQL + " FROM m"

MEASURES_BY_STATE_SQL = (_MEASURE_BASE_SQL + "SELECT c.customer_state, " + _MEASURES_SELECT_SQL
                         + " FROM m LEFT JOIN customers c ON m.customer_id = c.customer_id"
                         " GROUP BY c.customer_state ORDER BY c.customer_state NULLS LAST")
