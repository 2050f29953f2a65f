"""Daily order, delivery and lateness totals kept up to date from a stream of order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import is_late
from mercato.sources.sinks import output_dir
from mercato.streaming.sources import stream_table

DAILY_SCHEMA = "purchase_date date, orders bigint, delivered_orders bigint, late_orders bigint"


def daily_totals(orders: DataFrame) -> DataFrame:
    """Per purchase date: orders, delivered orders and late orders (batch or stream)."""
    return (orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
                 F.count_if(is_late()).alias("late_orders")))


def run_daily_totals(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process all order-header files not yet seen, then stop.

    The aggregation keeps one state row per purchase date and has no
    watermark, so a header arriving days after later dates still lands in
    its own day; the state is bounded by the number of calendar days.  Each
    micro-batch rewrites the stored daily table with the complete, updated
    totals, so replaying a batch after a failure writes the same table
    again.  The checkpoint records which files and which state are done: a
    restart resumes without loss or double counting.
    """
    def store(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    query = (daily_totals(stream_table(spark, source_dir, "order_headers", max_files_per_trigger))
             .writeStream.outputMode("complete")
             .foreachBatch(store)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_daily_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored daily totals up to date with the order-header stream and return them."""
    base = output_dir(spark, source_dir, "streams", "daily_order_totals")
    run_daily_totals(spark, source_dir, f"{base}/table", f"{base}/_checkpoint")
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{base}/table").orderBy("purchase_date")


STREAM_DAILY_ORDER_TOTALS_SQL = """
SELECT order_purchase_timestamp::DATE AS purchase_date, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders
FROM order_headers GROUP BY 1 ORDER BY 1
"""
