"""Star schema: date, customer, seller and product dimensions and fact tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import SUM_MONEY, days_between, late_flag, most_frequent
from mercato.plans.business import DAYS_SQL
from mercato.sources.sinks import counts_frame, output_dir, run_concurrently, write_counted
from mercato.sources.tables import read_tables

ROW_ORDER = "_source_order"


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row in source order for every value of ``key``.

    Source order is (file path, row index within the file), read from the
    Parquet scan metadata.  ``min_by`` over it is a plain aggregate that
    is combined map-side, so a key repeated very many times never gathers
    its rows in one task.
    """
    cols = [c for c in df.columns]
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return (df.select(*cols, order.alias(ROW_ORDER))
            .groupBy(key)
            .agg(F.min_by(F.struct(*[c for c in cols if c != key]), F.col(ROW_ORDER)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols if c != key])
            .select(*cols))


def dim_date(t) -> DataFrame:
    """Daily calendar from the first to the last purchase date (one row per day)."""
    days = t.order_headers.select(F.to_date("order_purchase_timestamp").alias("d"))
    lo = days.select(F.min("d")).scalar()
    hi = days.select(F.max("d")).scalar()
    spine = t.spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("date"))
    return spine.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                        F.date_format("date", "MMM").alias("month_name"),
                        F.quarter("date").alias("quarter"),
                        F.date_format("date", "EEEE").alias("weekday"))


def mart_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """A daily calendar from the first to the last purchase date."""
    return dim_date(read_tables(spark, source_dir)).orderBy("date")


MART_DIM_DATE_SQL = """
WITH b AS (SELECT min(order_purchase_timestamp)::DATE AS lo, max(order_purchase_timestamp)::DATE AS hi
           FROM order_headers),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM b)
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, strftime(date, '%b') AS month_name,
       quarter(date)::INTEGER AS quarter, dayname(date) AS weekday
FROM d ORDER BY date
"""


def mart_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer record per customer_id (the first in source order)."""
    return first_per_key(read_tables(spark, source_dir).customers, "customer_id")


MART_DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY filename, file_row_number) AS rn
  FROM read_parquet(getvariable('source_dir') || '/customers.parquet', filename = true, file_row_number = true))
WHERE rn = 1
"""


def mart_dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One seller record per seller_id (the first in source order), values unchanged."""
    return first_per_key(read_tables(spark, source_dir).sellers, "seller_id")


MART_DIM_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY filename, file_row_number) AS rn
  FROM read_parquet(getvariable('source_dir') || '/sellers.parquet', filename = true, file_row_number = true))
WHERE rn = 1
"""


def dim_products(t) -> DataFrame:
    names = t.category_translation.select("product_category_name", "product_category_name_english")
    return (t.products.join(names, "product_category_name", "left")
            .select("product_id",
                    F.coalesce("product_category_name_english", "product_category_name",
                               F.lit("unknown")).alias("product_category"),
                    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
            .distinct())


def mart_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with resolved category and package size (distinct rows)."""
    return dim_products(read_tables(spark, source_dir))


MART_DIM_PRODUCTS_SQL = """
SELECT DISTINCT p.product_id,
       coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

FACT_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_estimated_delivery_date", "order_delivered_customer_date", "customer_state",
    "seller_state", "item_count", "total_price", "total_freight", "payment_value",
    "payment_installments_max", "review_score", "late_delivery", "delivery_gap_days",
)


def fact_orders(t) -> DataFrame:
    """Sixteen master columns per order plus the purchase date as text.

    Built from only the reductions these columns need (items with seller
    state, payments, reviews), not the whole master table.
    """
    items = (t.order_items.select("order_id", "seller_id", "price", "freight_value")
             .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("item_count"),
                  F.sum("price").cast(SUM_MONEY).alias("total_price"),
                  F.sum("freight_value").cast(SUM_MONEY).alias("total_freight"),
                  most_frequent("seller_state").alias("seller_state")))
    pay = t.order_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(SUM_MONEY).alias("payment_value"),
        F.max("payment_installments").alias("payment_installments_max"))
    rev = t.order_reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score"))
    base = (t.order_headers
            .join(items, "order_id", "left").join(pay, "order_id", "left").join(rev, "order_id", "left")
            .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
            .withColumn("late_delivery", late_flag())
            .withColumn("delivery_gap_days", days_between("order_estimated_delivery_date",
                                                          "order_delivered_customer_date")))
    return base.select(*FACT_ORDER_COLUMNS,
                       F.date_format("order_purchase_timestamp", "yyyy-MM-dd").alias("order_purchase_date"))


def mart_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact table: 16 master columns per order plus the purchase date as text."""
    return fact_orders(read_tables(spark, source_dir))


def mart_fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-line fact table with gross line value; repeated rows kept."""
    items = read_tables(spark, source_dir).order_items
    return items.select(*items.columns, (F.col("price") + F.col("freight_value")).alias("line_total"))


MART_FACT_ORDER_ITEMS_SQL = """
SELECT *, (price + freight_value)::DECIMAL(13,2) AS line_total FROM order_items
"""


def mart_fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact table with the order's purchase date (null for unknown orders)."""
    t = read_tables(spark, source_dir)
    dates = t.order_headers.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    return t.order_payments.join(dates, "order_id", "left").select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
        "purchase_date")


MART_FACT_PAYMENTS_SQL = """
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       o.order_purchase_timestamp::DATE AS purchase_date
FROM order_payments p LEFT JOIN order_headers o ON p.order_id = o.order_id
"""


def mart_fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact table with answer delay in days; text columns left out."""
    r = read_tables(spark, source_dir).order_reviews
    return r.select("review_id", "order_id", "review_score", "review_creation_date",
                    "review_answer_timestamp",
                    days_between("review_creation_date", "review_answer_timestamp").alias("answer_delay_days"))


MART_FACT_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp,
       {DAYS_SQL.format(a='review_creation_date', b='review_answer_timestamp')} AS answer_delay_days
FROM order_reviews
"""


STAR_TABLES = ("dim_date", "dim_customers", "dim_sellers", "dim_products", "fact_orders")


def star_schema_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four dimensions and the order fact table; report their row counts.

    Each table replaces an earlier export.  Counts are read back from the
    written files, so they describe exactly what was stored.
    """
    t = read_tables(spark, source_dir)
    frames = {
        "dim_date": dim_date(t),
        "dim_customers": first_per_key(t.customers, "customer_id"),
        "dim_sellers": first_per_key(t.sellers, "seller_id"),
        "dim_products": dim_products(t),
        "fact_orders": fact_orders(t),
    }
    counts = run_concurrently(spark, {
        name: partial(write_counted, frames[name], output_dir(spark, source_dir, "star", name))
        for name in STAR_TABLES})
    return counts_frame(spark, "table_name", counts)


STAR_SCHEMA_EXPORT_SQL = """
SELECT 'dim_date' AS table_name,
       (SELECT (max(order_purchase_timestamp)::DATE - min(order_purchase_timestamp)::DATE) + 1
        FROM order_headers)::BIGINT AS rows
UNION ALL SELECT 'dim_customers', count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'dim_sellers', count(DISTINCT seller_id) FROM sellers
UNION ALL SELECT 'dim_products', count(*) FROM (""" + MART_DIM_PRODUCTS_SQL + """)
UNION ALL SELECT 'fact_orders', count(*) FROM order_headers
"""
