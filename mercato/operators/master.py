"""The order-level master table and its derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import (days_between, hours_between, late_flag, safe_divide,
                                       weekday_name)
from mercato.operators.order_aggregates import (order_item_profile, order_payment_profile,
                                                order_review_summary)

PURCHASE = "order_purchase_timestamp"


def timing_columns() -> dict[str, Column]:
    """Calendar and delivery-timing columns computed from an order header row."""
    return {
        "purchase_year": F.year(PURCHASE),
        "purchase_month": F.month(PURCHASE),
        "purchase_dayofweek": weekday_name(PURCHASE),
        "purchase_hour": F.hour(PURCHASE),
        "approval_delay_hours": hours_between(PURCHASE, "order_approved_at"),
        "carrier_delay_days": days_between("order_approved_at", "order_delivered_carrier_date"),
        "delivery_days": days_between(PURCHASE, "order_delivered_customer_date"),
        "estimated_days": days_between(PURCHASE, "order_estimated_delivery_date"),
        "late_delivery": late_flag(),
        "delivery_gap_days": days_between("order_estimated_delivery_date",
                                          "order_delivered_customer_date"),
        "delivered_flag": F.coalesce(F.col("order_status") == F.lit("delivered"),
                                     F.lit(False)).cast("int"),
    }




def order_timing_features(orders: DataFrame) -> DataFrame:
    """Per order: calendar parts and delivery timings (a narrow projection, no shuffle)."""
    cols = timing_columns()
    return orders.select("order_id", *[c.alias(n) for n, c in cols.items()])


def ratio_columns() -> dict[str, Column]:
    """Same-state flag and value ratios over an order row with item totals."""
    return {
        "seller_customer_same_state": F.coalesce(
            F.col("seller_state") == F.col("customer_state"), F.lit(False)).cast("int"),
        "freight_ratio": safe_divide(F.col("total_freight").cast("double"),
                                     F.col("total_price").cast("double")),
        "order_value_per_item": safe_divide(F.col("total_price").cast("double"),
                                            F.col("item_count").cast("double")),
    }


def order_state_and_ratios(orders: DataFrame, customers: DataFrame, item_profile: DataFrame) -> DataFrame:
    """Per order: customer and main seller state, same-state flag and value ratios.

    ``item_profile`` is a per-order frame with ``seller_state``,
    ``total_price``, ``total_freight`` and ``item_count``.
    """
    base = (orders.select("order_id", "customer_id")
            .join(item_profile.select("order_id", "seller_state", "total_price",
                                      "total_freight", "item_count"), "order_id", "left")
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    cols = ratio_columns()
    return base.select("order_id", "customer_state", "seller_state",
                       *[c.alias(n) for n, c in cols.items()])


MASTER_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "item_count", "total_price", "total_freight", "unique_sellers", "unique_products",
    "payment_count", "payment_value", "payment_installments_max", "payment_installments_mean",
    "paytype_boleto", "paytype_credit_card", "paytype_debit_card", "paytype_voucher",
    "paytype_other", "review_score", "has_review_comment", "product_category", "seller_state",
)


def master_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                  payments: DataFrame, reviews: DataFrame, products: DataFrame,
                  sellers: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per order header with every per-order aggregate and derived column.

    Plan shape: the three per-order reductions (items, payments, reviews)
    each end in a shuffle on ``order_id``; the order headers are shuffled on
    the same key, so the three left joins are co-partitioned sort-merge (or,
    when AQE measures a side small enough, broadcast) joins with no further
    exchange.  The customer record is joined last on ``customer_id``.
    Aggregating before joining also keeps the order grain: no fan-out.
    """
    item_profile = order_item_profile(items, products, translation, sellers)
    pay_profile = order_payment_profile(payments)
    review_summary = order_review_summary(reviews)
    cust = customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                            "customer_city", "customer_state")
    joined = (orders
              .join(item_profile, "order_id", "left")
              .join(pay_profile, "order_id", "left")
              .join(review_summary, "order_id", "left")
              .join(cust, "customer_id", "left"))
    derived = {**timing_columns(), **ratio_columns()}
    derived.update({
        "purchase_date": F.to_date(PURCHASE),
        "purchase_ym": F.date_format(PURCHASE, "yyyy-MM"),
    })
    return joined.select(*MASTER_ORDER_COLUMNS, *[c.alias(n) for n, c in derived.items()])
