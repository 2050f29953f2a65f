"""The order fact table, kept current while headers, items, payments and reviews arrive in any order."""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import days_between, late_flag, money_sum
from mercato.plans.mart import FACT_ORDER_COLUMNS
from mercato.sources import files
from mercato.sources.sinks import output_dir
from mercato.sources.tables import read_tables
from mercato.streaming.sources import stream_table

# Header columns that the fact table shows or derives others from.
HEADER = ("customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date",
          "order_delivered_customer_date")
FACT_SCHEMA = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
               "order_estimated_delivery_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
               "customer_state string, seller_state string, item_count bigint, total_price decimal(22,2), "
               "total_freight decimal(22,2), payment_value decimal(22,2), payment_installments_max int, "
               "review_score double, late_delivery int, delivery_gap_days double, order_purchase_date string")
# Stored rows are kept in one folder per period of purchase, so a refresh rewrites only periods with changed orders.
PERIOD = "purchase_period"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def order_events(headers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                 sellers: DataFrame) -> DataFrame:
    """The rows of all four tables under one schema: ``order_id`` and one filled struct each."""
    items = items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    parts = {
        "header": headers.select("order_id", F.struct(*HEADER).alias("header")),
        "item": items.select("order_id", F.struct("price", "freight_value", "seller_state").alias("item")),
        "payment": payments.select("order_id", F.struct("payment_value", "payment_installments").alias("payment")),
        "review": reviews.select("order_id", F.struct("review_score").alias("review")),
    }
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts.values())


def order_state() -> list[Column]:
    """What is kept per order.  Every part is a sum, count, maximum or bag, so no order of arrival changes it."""
    return [
        F.collect_list("header").alias("headers"),
        F.count("item").alias("item_count"),
        money_sum("item.price").alias("total_price"),
        money_sum("item.freight_value").alias("total_freight"),
        F.mode("item.seller_state", True).alias("seller_state"),
        money_sum("payment.payment_value").alias("payment_value"),
        F.max("payment.payment_installments").alias("payment_installments_max"),
        F.avg("review.review_score").alias("review_score"),
    ]


def fact_rows(state: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows of the orders whose header has arrived."""
    known = state.select("*", F.inline("headers")).drop("headers")
    has_items = F.col("item_count") > 0
    return (known.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .withColumn("seller_state", F.when(has_items, F.coalesce("seller_state", F.lit("unknown"))))
            .withColumn("item_count", F.when(has_items, F.col("item_count")))
            .withColumn("late_delivery", late_flag())
            .withColumn("delivery_gap_days", days_between("order_estimated_delivery_date", "order_delivered_customer_date"))
            .select(*FACT_ORDER_COLUMNS, F.date_format("order_purchase_timestamp", "yyyy-MM-dd").alias("order_purchase_date")))


def upsert(changed: DataFrame, table_dir: str, period_format: str) -> None:
    """Replace the stored rows of the changed orders, rewriting only the periods they lie in.

    Doing it again with the same rows changes nothing, so a batch that is
    repeated after a failure neither loses nor doubles any.
    """
    spark = changed.sparkSession
    changed = changed.withColumn(PERIOD, F.coalesce(F.date_format("order_purchase_timestamp", period_format), F.lit("none")))
    changed = changed.persist()
    try:
        if changed.isEmpty():
            return
        rows = changed
        if files.exists(spark, table_dir):
            stored = spark.read.schema(f"{FACT_SCHEMA}, {PERIOD} string").parquet(table_dir)
            touched = stored.join(F.broadcast(changed.select(PERIOD).distinct()), PERIOD, "left_semi")  # bounded by the calendar
            rows = touched.join(changed.select("order_id"), "order_id", "left_anti").unionByName(changed)
        (rows.repartition(PERIOD, F.pmod(F.xxhash64("order_id"), F.lit(files_per_period(spark))))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD).parquet(table_dir))
    finally:
        changed.unpersist()


def files_per_period(spark: SparkSession) -> int:
    """Files that a period is written to: a big one is not left to a single task."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Keep the state of queries started here in RocksDB: there is one entry per order, more than memory may hold."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def refresh_fact_orders(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, period_format: str = "yyyy-MM") -> None:
    """Take in all files of the four tables that are new since the last refresh, then stop.

    Each micro-batch updates the state of the orders it brings rows for, and
    those orders' rows in the stored table.  Rows without their header wait in
    the state.  The checkpoint records files and state together: a restart goes
    on where the last complete batch ended.  ``period_format`` names the folders
    of the stored table: days suit tables whose months are too big to rewrite.
    """
    static = read_tables(spark, source_dir)
    streams = [stream_table(spark, source_dir, name, max_files_per_trigger)
               for name in ("order_headers", "order_items", "order_payments", "order_reviews")]
    state = order_events(*streams, static.sellers).groupBy("order_id").agg(*order_state())

    def store(batch: DataFrame, _batch_id: int) -> None:
        upsert(fact_rows(batch, static.customers), table_dir, period_format)

    with _state_on_disk(spark):
        query = (state.writeStream.outputMode("update").foreachBatch(store)
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
        query.awaitTermination()


def stream_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored order fact table up to date with its four source streams and return it."""
    base = output_dir(spark, source_dir, "streams", "fact_orders")
    refresh_fact_orders(spark, source_dir, f"{base}/table", f"{base}/_checkpoint")
    if not files.exists(spark, f"{base}/table"):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(f"{FACT_SCHEMA}, {PERIOD} string").parquet(f"{base}/table").drop(PERIOD)


STREAM_FACT_ORDERS_SQL = """
WITH states AS (
  SELECT order_id, seller_state, row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, seller_state) AS place
  FROM order_items JOIN sellers USING (seller_id) WHERE seller_state IS NOT NULL GROUP BY order_id, seller_state),
items AS (SELECT order_id, count(*) AS item_count, sum(price) AS total_price, sum(freight_value) AS total_freight
          FROM order_items GROUP BY order_id),
payments AS (SELECT order_id, sum(payment_value) AS payment_value, max(payment_installments) AS payment_installments_max
             FROM order_payments GROUP BY order_id),
reviews AS (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY order_id)
SELECT o.order_id, o.customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date,
       order_delivered_customer_date, customer_state,
       CASE WHEN item_count > 0 THEN coalesce(seller_state, 'unknown') END AS seller_state,
       item_count, total_price, total_freight, payment_value, payment_installments_max, review_score,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INTEGER AS late_delivery,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0::DOUBLE
         AS delivery_gap_days,
       strftime(order_purchase_timestamp, '%Y-%m-%d') AS order_purchase_date
FROM order_headers o LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN items i ON o.order_id = i.order_id LEFT JOIN payments p ON o.order_id = p.order_id
LEFT JOIN reviews r ON o.order_id = r.order_id
LEFT JOIN states s ON o.order_id = s.order_id AND place = 1
"""
