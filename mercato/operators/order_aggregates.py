"""Reductions of the one-to-many tables to order grain.

Each function groups one source by ``order_id`` with built-in aggregates, so
Spark runs a partial (map-side) aggregation before the shuffle and a final
one after it: an order with very many rows is pre-combined in every input
partition instead of being shipped whole to one task.  All outputs are
hash-partitioned by ``order_id``, which lets the master assembly join them
without re-shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import money_sum, most_frequent
from mercato.sources.schemas import KNOWN_PAYMENT_TYPES


# ---------------------------------------------------------------- products --

def resolve_product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every product with its display category.

    ``product_category`` is the English name, else the raw name, else
    'unknown'.  The join carries no broadcast hint: Spark broadcasts the
    translation list only while its measured size stays under
    ``spark.sql.autoBroadcastJoinThreshold`` (statically from the file size,
    or at run time by adaptive execution) and falls back to a sort-merge
    join beyond it.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    return (products
            .join(names, "product_category_name", "left")
            .select("product_id", "product_category_name", "product_category_name_english",
                    F.coalesce("product_category_name_english", "product_category_name",
                               F.lit("unknown")).alias("product_category")))


def item_categories(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item rows with the resolved category of their product.

    A product without a category counts as 'unknown'; only items of a product
    that is not in ``products`` have none (null).
    """
    cats = resolve_product_categories(products, translation)
    return items.join(cats.select("product_id", F.col("product_category").alias("item_category")), "product_id", "left")


def item_seller_states(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item rows with the state of their seller (null for an unknown seller)."""
    return items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")


# ------------------------------------------------------------------- items --

def item_total_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("item_count"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"),
        F.count_distinct("seller_id").alias("unique_sellers"),
        F.count_distinct("product_id").alias("unique_products"),
    ]


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: item lines, price and freight sums, distinct sellers and products."""
    return items.groupBy("order_id").agg(*item_total_columns())


def order_item_sums(items: DataFrame) -> DataFrame:
    """Per order: item lines and price and freight sums (no distinct counts)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"))


def order_main_category(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per order: the most frequent resolved category of its items.

    'unknown' counts like any other category, and is used where no item has one.
    """
    return (item_categories(items.select("order_id", "product_id"), products, translation)
            .groupBy("order_id")
            .agg(most_frequent("item_category").alias("product_category")))


def order_main_seller_state(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order: the most frequent seller state of its items ('unknown' if none)."""
    return (item_seller_states(items.select("order_id", "seller_id"), sellers)
            .groupBy("order_id")
            .agg(most_frequent("seller_state").alias("seller_state")))


def order_item_profile(items: DataFrame, products: DataFrame, translation: DataFrame,
                       sellers: DataFrame) -> DataFrame:
    """All item-derived order columns of the master table in one aggregation.

    Item lines are enriched with category and seller state first and then
    grouped once, so the item table is shuffled a single time for all seven
    columns.
    """
    enriched = item_seller_states(
        item_categories(items.select("order_id", "product_id", "seller_id", "price",
                                     "freight_value"), products, translation),
        sellers)
    return enriched.groupBy("order_id").agg(
        *item_total_columns(),
        most_frequent("item_category").alias("product_category"),
        most_frequent("seller_state").alias("seller_state"))


# ---------------------------------------------------------------- payments --

def payment_total_columns() -> list[Column]:
    return [
        # The highest step number, not a row count: gaps in numbering raise it.
        F.max("payment_sequential").alias("payment_count"),
        money_sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.avg(F.col("payment_installments").cast("double")).alias("payment_installments_mean"),
    ]


def payment_type_columns(types: tuple[str, ...] = KNOWN_PAYMENT_TYPES) -> list[Column]:
    """One count per known payment type plus ``paytype_other`` for the rest.

    A fixed list of conditional counts is what ``pivot`` with explicit values
    compiles to; it needs no extra pass to discover the values and always
    yields the same columns.
    """
    cols = [F.count_if(F.col("payment_type") == F.lit(t)).alias(f"paytype_{t}") for t in types]
    known = F.col("payment_type").isin(*types)
    cols.append(F.count_if(~F.coalesce(known, F.lit(False))).alias("paytype_other"))
    return cols


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: highest step number, total paid, highest and mean installments."""
    return payments.groupBy("order_id").agg(*payment_total_columns())


def order_payment_type_counts(payments: DataFrame,
                              types: tuple[str, ...] = KNOWN_PAYMENT_TYPES) -> DataFrame:
    """Per order: payment rows of each type, one column per type."""
    return payments.groupBy("order_id").agg(*payment_type_columns(types))


def order_payment_profile(payments: DataFrame,
                          types: tuple[str, ...] = KNOWN_PAYMENT_TYPES) -> DataFrame:
    """Payment totals and type counts in one aggregation."""
    return payments.groupBy("order_id").agg(*payment_total_columns(),
                                            *payment_type_columns(types))


# ----------------------------------------------------------------- reviews --

def order_review_summary(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score and whether any review has a comment."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score"),
        F.max(F.col("review_comment_message").isNotNull().cast("int")).alias("has_review_comment"))


def order_review_score(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score only."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score"))
