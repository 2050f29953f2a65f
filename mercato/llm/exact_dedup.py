"""Exact duplicates by distributed most-significant-byte-first radix partitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, id_and_text

# Bytes compared in the first round and the factor by which later digits grow.
FIRST_DIGIT = 32
DIGIT_GROWTH = 8


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows with identical texts and mark the one with the largest id.

    A round splits every group by its next digit, a slice of successive bytes;
    the text's length comes before the first digit.  A row leaves as soon as
    its group has one member or its text has ended, so equality rests on the
    bytes themselves and not on a digest.  Digits grow from round to round:
    the number of rounds is logarithmic in the longest text.  Group sizes are
    counted with partial aggregation and joined back, so a text shared by a
    large part of all rows is never gathered in one task.  The table of groups
    grows with the input, so the join back never broadcasts it.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id with
    this text), ``group_size``, ``kept`` and ``text_sha256``.  Null texts count
    as empty, and all empty texts are equal.  Rows that repeat an id and its
    text are counted in ``group_size`` and share one ``kept`` value.  A row
    without an id takes part, but is kept only if no equal row has an id.
    """
    spark = docs.sparkSession
    with Workspace(spark, "exact-dedup") as work:
        active = id_and_text(docs, id_col, text_col).withColumn("part", F.octet_length("text").cast("long"))
        finished = []
        start, width = 1, FIRST_DIGIT
        while True:
            digits = active.withColumn("digit", F.substring(F.col("text").cast("binary"), start, width))
            groups = work.store(
                digits.groupBy("part", "digit")
                .agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
                .where("group_size > 1").withColumn("next_part", F.monotonically_increasing_id()))
            ended = F.octet_length("text") < start + width
            goes_on = F.col("next_part").isNotNull() & ~ended
            split = work.store(
                digits.join(groups.hint("merge"), ["part", "digit"], "left").select(
                    "doc_id",
                    F.when(F.col("next_part").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.when(~goes_on, F.sha2(F.col("text").cast("binary"), 256)).alias("text_sha256"),
                    F.when(goes_on, F.col("next_part")).alias("part"),
                    F.when(goes_on, F.col("text")).alias("text")))
            finished.append(split.where("part is null").select("doc_id", "keep_id", "group_size", "text_sha256"))
            active = split.where("part is not null").select("doc_id", "text", "part")
            if active.isEmpty():
                break
            start, width = start + width, width * DIGIT_GROWTH
        kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("doc_id").isNull() & F.col("keep_id").isNull())
        return work.keep(reduce(DataFrame.unionAll, finished).select(
            "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold the largest id of their text, each once, with all columns."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256").distinct().alias("stays")
    digest = F.sha2(F.coalesce("given.text", F.lit("")).cast("binary"), 256)
    same = F.col("given.doc_id").eqNullSafe(F.col("stays.doc_id")) & (digest == F.col("stays.text_sha256"))
    return docs.alias("given").join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
