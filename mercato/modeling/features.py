"""The training table of the late-delivery model.

One row per delivered order with 21 features known at purchase and
dispatch time: delivery timestamps and reviews are left out so the label
does not leak into the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import hours_between, late_flag
from mercato.operators.master import ratio_columns
from mercato.operators.order_aggregates import order_item_profile, order_payment_profile

NUMERIC_FEATURES = (
    "purchase_month", "purchase_hour", "approval_delay_hours", "item_count", "total_price",
    "total_freight", "unique_sellers", "unique_products", "payment_count", "payment_value",
    "payment_installments_max", "freight_ratio", "order_value_per_item",
    "seller_customer_same_state", "paytype_boleto", "paytype_credit_card", "paytype_debit_card",
    "paytype_voucher",
)
CATEGORICAL_FEATURES = ("customer_state", "seller_state", "product_category")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "label"
# The tables that labels and features come from.
FEATURE_TABLES = ("order_headers", "customers", "order_items", "order_payments", "products", "sellers", "category_translation")


def feature_table(t) -> DataFrame:
    """order_id, label (late delivery 0/1) and the 21 features, delivered orders only."""
    return order_features(t, t.order_headers.filter(F.col("order_status") == "delivered"))


def order_features(t, orders: DataFrame) -> DataFrame:
    """The label and features of the given order headers."""
    items = order_item_profile(t.order_items, t.products, t.category_translation, t.sellers)
    pays = order_payment_profile(t.order_payments)
    base = (orders
            .join(items, "order_id", "left")
            .join(pays, "order_id", "left")
            .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left"))
    derived = {
        "purchase_month": F.month("order_purchase_timestamp"),
        "purchase_hour": F.hour("order_purchase_timestamp"),
        "approval_delay_hours": hours_between("order_purchase_timestamp", "order_approved_at"),
        **ratio_columns(),
    }
    cols = [F.col("order_id"), late_flag().alias(LABEL)]
    for name in NUMERIC_FEATURES:
        expr = derived.get(name, F.col(name))
        cols.append(expr.cast("double").alias(name))
    cols += [F.col(c) for c in CATEGORICAL_FEATURES]
    return base.select(*cols)


def delivered_labels(orders: DataFrame) -> DataFrame:
    """order_id and label of every delivered order, from the order headers alone."""
    return (orders.filter(F.col("order_status") == "delivered")
            .select("order_id", late_flag().alias(LABEL)))
