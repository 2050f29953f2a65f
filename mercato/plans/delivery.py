"""What goes with late deliveries: distance, and the groups of orders that are late more often than others."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import days_between, is_late, late_flag, weekday_name
from mercato.operators.order_aggregates import order_item_profile, order_review_score
from mercato.plans.orders import geolocation_by_prefix
from mercato.sources.tables import read_tables

EARTH_RADIUS_KM = 6371.0
TRAITS = ("customer_state", "seller_state", "product_category", "purchase_dayofweek", "purchase_hour",
          "payment_installments_max")


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance along the surface of the earth, taken as a sphere (haversine formula)."""
    lat_a, lng_a, lat_b, lng_b = (F.radians(c) for c in (lat_a, lng_a, lat_b, lng_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def order_shipping_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order the greatest distance from one of its sellers to the customer, next to its delivery time."""
    t = read_tables(spark, source_dir)
    places = geolocation_by_prefix(spark, source_dir).select("zip_code_prefix", "lat", "lng")
    sellers = (t.sellers.join(places, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix"))
               .select("seller_id", F.struct("lat", "lng").alias("place")))
    shipped = (t.order_items.select("order_id", "seller_id").distinct().join(sellers, "seller_id", "left")
               .groupBy("order_id").agg(F.count_distinct("seller_id").alias("sellers"), F.collect_set("place").alias("places")))
    customers = (t.customers.join(places, F.col("customer_zip_code_prefix") == F.col("zip_code_prefix"))
                 .select("customer_id", "lat", "lng"))
    distances = F.transform("places", lambda p: great_circle_km(F.col("lat"), F.col("lng"), p["lat"], p["lng"]))
    return (t.order_headers.join(shipped, "order_id", "left").join(customers, "customer_id", "left")
            .select("order_id", F.coalesce("sellers", F.lit(0)).alias("sellers"), F.array_max(distances).alias("distance_km"),
                    days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
                    late_flag().alias("late_delivery")))


ORDER_SHIPPING_DISTANCE_SQL = f"""
WITH g AS (SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
           FROM geolocation GROUP BY 1),
d AS (SELECT o.order_id, max(2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, sin((s.lat - c.lat) / 2) ** 2
                             + cos(s.lat) * cos(c.lat) * sin((s.lng - c.lng) / 2) ** 2)))) AS km
      FROM order_headers o JOIN customers USING (customer_id) JOIN g c ON c.zip = customer_zip_code_prefix
      JOIN order_items i ON i.order_id = o.order_id JOIN sellers USING (seller_id) JOIN g s ON s.zip = seller_zip_code_prefix
      GROUP BY o.order_id)
SELECT o.order_id, coalesce((SELECT count(DISTINCT seller_id) FROM order_items i WHERE i.order_id = o.order_id), 0) AS sellers,
       d.km AS distance_km,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0::DOUBLE AS delivery_days,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INTEGER AS late_delivery
FROM order_headers o LEFT JOIN d ON d.order_id = o.order_id
"""


def delivery_risk_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per value of a trait, and per pair of values of two traits, the late deliveries beyond the average.

    Every delivered order counts once under each of its 6 traits and 15 pairs.
    Counts are combined before the shuffle, which so carries segments, not orders.
    """
    t = read_tables(spark, source_dir)
    profile = order_item_profile(t.order_items, t.products, t.category_translation, t.sellers)
    installments = t.order_payments.groupBy("order_id").agg(F.max("payment_installments").alias("payment_installments_max"))
    orders = (t.order_headers.where("order_status = 'delivered'")
              .join(profile.select("order_id", "seller_state", "product_category"), "order_id", "left")
              .join(installments, "order_id", "left").join(order_review_score(t.order_reviews), "order_id", "left")
              .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
              .withColumn("purchase_dayofweek", weekday_name("order_purchase_timestamp"))
              .withColumn("purchase_hour", F.hour("order_purchase_timestamp"))
              .select(*[F.col(trait).cast("string").alias(trait) for trait in TRAITS], is_late().cast("long").alias("late"), "review_score"))

    def segment(first: str, second: str | None = None) -> Column:
        value = F.col(second) if second else F.lit(None).cast("string")
        return F.struct(F.lit(first).alias("trait_1"), F.col(first).alias("value_1"),
                        F.lit(second).cast("string").alias("trait_2"), value.alias("value_2"))

    segments = [segment(trait) for trait in TRAITS] + [segment(*pair) for pair in combinations(TRAITS, 2)]
    counted = (orders.select("late", "review_score", F.inline(F.array(*segments)))
               .groupBy("trait_1", "value_1", "trait_2", "value_2")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("late").alias("late_orders"), F.avg("review_score").alias("avg_review_score")))
    overall = t.order_headers.where("order_status = 'delivered'").select(F.avg(is_late().cast("double"))).scalar()
    return counted.select("trait_1", "value_1", "trait_2", "value_2", "orders", "late_orders",
                          (F.col("late_orders") / F.col("orders")).alias("late_rate"),
                          (F.col("late_orders") - F.col("orders") * overall).alias("excess_late"), "avg_review_score")


_SEGMENTS = [(a, None) for a in TRAITS] + list(combinations(TRAITS, 2))
DELIVERY_RISK_HOTSPOTS_SQL = """
WITH named AS (
  SELECT i.order_id, s.seller_state, CASE WHEN p.product_id IS NOT NULL THEN
           coalesce(product_category_name_english, p.product_category_name, 'unknown') END AS category
  FROM order_items i LEFT JOIN sellers s USING (seller_id) LEFT JOIN products p USING (product_id)
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
states AS (SELECT order_id, seller_state FROM named WHERE seller_state IS NOT NULL GROUP BY order_id, seller_state
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, seller_state) = 1),
categories AS (SELECT order_id, category FROM named WHERE category IS NOT NULL GROUP BY order_id, category
               QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, category) = 1),
o AS (SELECT (SELECT any_value(customer_state) FROM customers c WHERE c.customer_id = h.customer_id) AS customer_state,
             CASE WHEN order_id IN (SELECT order_id FROM order_items) THEN coalesce(seller_state, 'unknown') END AS seller_state,
             CASE WHEN order_id IN (SELECT order_id FROM order_items) THEN coalesce(category, 'unknown') END AS product_category,
             dayname(order_purchase_timestamp) AS purchase_dayofweek, hour(order_purchase_timestamp)::VARCHAR AS purchase_hour,
             (SELECT max(payment_installments) FROM order_payments p WHERE p.order_id = h.order_id)::VARCHAR
               AS payment_installments_max,
             coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INTEGER AS late,
             (SELECT avg(review_score) FROM order_reviews r WHERE r.order_id = h.order_id) AS review
      FROM order_headers h LEFT JOIN states USING (order_id) LEFT JOIN categories USING (order_id)
      WHERE order_status = 'delivered'),
e AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{a}' AS trait_1, {a} AS value_1, {repr(b) if b else 'NULL'}::VARCHAR AS trait_2, {b or 'NULL'}::VARCHAR AS value_2, "
    "late, review FROM o" for a, b in _SEGMENTS) + """)
SELECT trait_1, value_1, trait_2, value_2, count(*) AS orders, sum(late)::BIGINT AS late_orders, avg(late) AS late_rate,
       sum(late) - count(*) * (SELECT avg(late) FROM o) AS excess_late, avg(review) AS avg_review_score
FROM e GROUP BY ALL
"""
