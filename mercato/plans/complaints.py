"""What customers write when they are unhappy: words that go with poor scores and late deliveries."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import is_late
from mercato.sources.tables import read_tables

WORD = r"\p{L}[\p{L}\p{M}]*"


def composed(text: Column) -> Column:
    """A text in lower case with every accent joined to its letter (NFC), for which Spark has no function."""
    @F.arrow_udf("string")
    def compose(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else unicodedata.normalize("NFC", t.lower()) for t in texts.to_pylist()], pa.string())

    return compose(text)


def review_complaint_words(spark: SparkSession, source_dir: str, poor_below: int = 3) -> DataFrame:
    """Per word of the review texts, how much more often its reviews are poor or about late orders than others.

    A lift of 2 means twice the usual share.  A review counts once per word, and
    counts are combined before the shuffle, so a very common word burdens no task.
    """
    t = read_tables(spark, source_dir)
    late = t.order_headers.groupBy("order_id").agg(F.max(is_late().cast("int")).alias("late"))
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    reviews = (t.order_reviews.withColumn("words", F.array_distinct(F.regexp_extract_all(composed(text), F.lit(WORD), F.lit(0))))
               .where(F.size("words") > 0).select("order_id", "words", F.coalesce(F.col("review_score") < poor_below, F.lit(False)).alias("poor"))
               .join(late, "order_id", "left").select("words", "poor", (F.coalesce("late", F.lit(0)) == 1).alias("late")))
    counts = [F.count(F.lit(1)).alias("reviews"), F.count_if("poor").alias("poor_reviews"), F.count_if("late").alias("late_reviews")]
    usual = reviews.agg(*counts).select(F.struct("*")).scalar()

    def lift(kind: str) -> Column:
        return F.try_divide(F.col(kind) / F.col("reviews"), F.nullif(usual[kind] / usual["reviews"], F.lit(0.0)))

    return reviews.select(F.explode("words").alias("word"), "poor", "late").groupBy("word").agg(*counts).select(
        "*", lift("poor_reviews").alias("poor_lift"), lift("late_reviews").alias("late_lift"))
