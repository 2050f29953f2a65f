"""Marketplace order analytics on Spark.

The package turns nine marketplace tables (orders, customers, item lines,
payment steps, reviews, products, sellers, geolocation and the category
translation list) into an order-level master table, named business queries,
segment tables, a star schema with named measures, data-quality reports, a
late-delivery risk model and streaming refresh jobs.  Every job is a Spark
DataFrame plan over the given tables; nothing is gathered on the driver.
"""

__version__ = "0.1.0"
