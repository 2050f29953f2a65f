"""Declared schemas of the nine marketplace tables.

Ids are strings, timestamps carry no time zone (``timestamp_ntz``) and money
is ``decimal(12,2)`` so that sums are exact.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_unique_id", StringType()),
    ("customer_zip_code_prefix", IntegerType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
)

ORDER_HEADERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", TimestampNTZType()),
    ("order_approved_at", TimestampNTZType()),
    ("order_delivered_carrier_date", TimestampNTZType()),
    ("order_delivered_customer_date", TimestampNTZType()),
    ("order_estimated_delivery_date", TimestampNTZType()),
)

ORDER_ITEMS = _schema(
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", TimestampNTZType()),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", StringType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", StringType()),
    ("order_id", StringType()),
    ("review_score", IntegerType()),
    ("review_comment_title", StringType()),
    ("review_comment_message", StringType()),
    ("review_creation_date", TimestampNTZType()),
    ("review_answer_timestamp", TimestampNTZType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    ("product_name_length", IntegerType()),
    ("product_description_length", IntegerType()),
    ("product_photos_qty", IntegerType()),
    ("product_weight_g", IntegerType()),
    ("product_length_cm", IntegerType()),
    ("product_height_cm", IntegerType()),
    ("product_width_cm", IntegerType()),
)

SELLERS = _schema(
    ("seller_id", StringType()),
    ("seller_zip_code_prefix", IntegerType()),
    ("seller_city", StringType()),
    ("seller_state", StringType()),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", IntegerType()),
    ("geolocation_lat", DoubleType()),
    ("geolocation_lng", DoubleType()),
    ("geolocation_city", StringType()),
    ("geolocation_state", StringType()),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", StringType()),
    ("product_category_name_english", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The column each table is keyed or referenced by; rows without it are
# rejected at ingestion.
TABLE_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "order_headers": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "review_id",
    "products": "product_id",
    "sellers": "seller_id",
    "geolocation": "geolocation_zip_code_prefix",
    "category_translation": "product_category_name",
}

# Declared primary keys (a subset of the tables).
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "order_headers": "order_id",
    "order_reviews": "review_id",
    "products": "product_id",
    "sellers": "seller_id",
    "category_translation": "product_category_name",
}

# Payment types that get a column of their own in per-order counts.
KNOWN_PAYMENT_TYPES: tuple[str, ...] = ("boleto", "credit_card", "debit_card", "voucher")
