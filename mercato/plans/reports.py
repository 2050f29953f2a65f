"""Report exports: the KPI summary table and the six-sheet report workbook.

The workbook is written as one table folder per sheet (CSV with a header,
readable by any spreadsheet tool) rather than a single-machine binary file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.modeling.train import load_run
from mercato.operators.master import master_orders
from mercato.plans import orders as od
from mercato.plans import segments as sg
from mercato.sources.sinks import counts_frame, output_dir, run_concurrently, write_counted
from mercato.sources.tables import MarketTables, read_tables

MASTER_SAMPLE_ROWS = 50_000


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirteen metric/value rows: rounded KPIs and the selected model's figures."""
    t = read_tables(spark, source_dir)
    k = od.kpi_frame(t)
    m = load_run(spark, source_dir).metrics

    def num(v, digits):
        return F.format_string("%s", F.round(F.lit(v).cast("double"), digits)) if v is not None else F.lit(None)

    rows = [
        ("Total Orders", F.col("orders_total").cast("string")),
        ("Delivered Orders", F.col("delivered_orders").cast("string")),
        ("Late Deliveries", F.col("late_deliveries").cast("string")),
        ("Late Rate", F.round(F.col("late_rate") * 100, 2).cast("string")),
        ("Revenue Total", F.round(F.col("revenue_total"), 2).cast("string")),
        ("Average Order Value", F.round(F.col("avg_order_value"), 2).cast("string")),
        ("Average Review Score", F.round(F.col("avg_review_score"), 2).cast("string")),
        ("Average Delivery Days", F.round(F.col("avg_delivery_days"), 2).cast("string")),
        ("Selected Model", F.lit(m["model_selected"])),
        ("Selected ROC-AUC", num(m["selected_auc"], 3)),
        ("Optimal Threshold", num(m["optimal_threshold"], 2)),
        ("Optimal Precision", num(m["optimal_precision"], 3)),
        ("Optimal Recall", num(m["optimal_recall"], 3)),
    ]
    structs = [F.struct(F.lit(i + 1).alias("row_order"), F.lit(name).alias("metric"), v.alias("value"))
               for i, (name, v) in enumerate(rows)]
    return k.select(F.inline(F.array(*structs))).select("metric", "value")


def first_orders(t: MarketTables, rows: int) -> DataFrame:
    """Master rows of the first ``rows`` orders by id.

    The orders are chosen first, and only their items, payments and reviews
    are aggregated.  The list of ids has at most ``rows`` entries, so it is
    broadcast to the scans.
    """
    orders = t.order_headers.orderBy("order_id").limit(rows)
    ids = F.broadcast(orders.select("order_id").distinct())

    def of_these(table: DataFrame) -> DataFrame:
        return table.join(ids, "order_id", "left_semi")

    customers = t.customers.join(F.broadcast(orders.select("customer_id").distinct()), "customer_id", "left_semi")
    return master_orders(orders, customers, of_these(t.order_items), of_these(t.order_payments),
                         of_these(t.order_reviews), t.products, t.sellers, t.category_translation).orderBy("order_id")


SHEETS = ("master_sample", "kpis", "threshold_tuning", "state_late_rate", "review_late", "monthly_revenue")


def report_workbook_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the six report tables under their sheet names and report their row counts."""
    t = read_tables(spark, source_dir)
    run = load_run(spark, source_dir)
    sheets = {
        "master_sample": first_orders(t, MASTER_SAMPLE_ROWS),
        "kpis": od.kpi_frame(t),
        "threshold_tuning": spark.read.parquet(run.path("thresholds")),
        "state_late_rate": sg.late_by_customer_state(spark, source_dir, min_orders=500),
        "review_late": sg.late_by_review_score(spark, source_dir),
        "monthly_revenue": sg.monthly_revenue_filled(spark, source_dir),
    }
    csv = {"header": "true", "escape": '"'}
    counts = run_concurrently(spark, {
        name: partial(write_counted, sheets[name], output_dir(spark, source_dir, "workbook", name), fmt="csv",
                      options=csv)
        for name in SHEETS})
    return counts_frame(spark, "sheet", counts)


REPORT_WORKBOOK_EXPORT_SQL = """
WITH rv AS (SELECT order_id, avg(review_score) AS s FROM order_reviews GROUP BY order_id),
st AS (SELECT c.customer_state FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
       WHERE o.order_status = 'delivered' AND c.customer_state IS NOT NULL
       GROUP BY c.customer_state HAVING count(*) >= 500),
b AS (SELECT date_trunc('month', min(order_purchase_timestamp)) AS lo,
             date_trunc('month', max(order_purchase_timestamp)) AS hi FROM order_headers)
SELECT 'master_sample' AS sheet, least(count(*), 50000)::BIGINT AS rows FROM order_headers
UNION ALL SELECT 'kpis', 1
UNION ALL SELECT 'threshold_tuning', 62
UNION ALL SELECT 'state_late_rate', count(*) FROM st
UNION ALL SELECT 'review_late', count(DISTINCT rv.s) FROM order_headers o JOIN rv ON o.order_id = rv.order_id
UNION ALL SELECT 'monthly_revenue', (date_diff('month', lo, hi) + 1)::BIGINT FROM b
"""
