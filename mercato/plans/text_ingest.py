"""Ingestion of tables delivered as text files, with an account of every value that doesn't fit its column."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from mercato.sources.schemas import SCHEMAS, TABLE_KEYS, TABLE_NAMES
from mercato.sources.sinks import run_concurrently, write_table
from mercato.sources.tables import CSV_OPTIONS, table_path

# Stands for a quoted empty field while a file is read; otherwise Spark takes it for a missing one.
EMPTY = "\0"
QUARANTINE = "table_name string, column_name string, row_key string, text string"


def parsed(text: Column, kind: DataType) -> Column:
    """The value that ``text`` stands for, null if it doesn't fit ``kind`` in full.

    A number with more decimals than the column holds doesn't fit: rounding
    would change an amount without a trace.
    """
    if isinstance(kind, StringType):
        return text
    value = text.try_cast(kind)
    if isinstance(kind, DecimalType):
        return F.when(text.try_cast(DecimalType(38, 18)) == value, value)
    return value


def read_texts(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table's columns as the texts in its CSV files, found by their names in the header.

    An empty field is null and a quoted empty one is an empty text.  Quoted
    fields may hold line breaks, so a file is read by one task: deliver large
    tables as folders of many files.
    """
    raw = spark.read.options(**CSV_OPTIONS, emptyValue=EMPTY).csv(table_path(source_dir, name, "csv"))
    return raw.select(*[F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) for c in SCHEMAS[name].names])


def rejected_values(texts: DataFrame, name: str) -> DataFrame:
    """One row per text that doesn't fit its column: table, column, the row's key and the text."""
    doubtful = [field for field in SCHEMAS[name] if not isinstance(field.dataType, StringType)]
    found = [F.struct(F.lit(field.name).alias("column_name"), F.col(field.name).alias("text"))
             for field in doubtful]
    bad = [F.when(F.col(f.name).isNotNull() & parsed(F.col(f.name), f.dataType).isNull(), s) for f, s in zip(doubtful, found)]
    if not bad:
        return texts.sparkSession.createDataFrame([], QUARANTINE)
    return (texts.select(F.col(TABLE_KEYS[name]).alias("row_key"), F.explode(F.array_compact(F.array(*bad))).alias("bad"))
            .select(F.lit(name).alias("table_name"), "bad.column_name", "row_key", "bad.text"))


def ingest_texts(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load the nine tables from ``<source_dir>/<table>.csv`` with their declared types and report what didn't fit.

    A text that doesn't fit its column's type becomes null and its row is kept.
    Tables go to ``<target_dir>/tables``, and each rejected text with its table,
    column and row key to ``<target_dir>/quarantine``; both replace an earlier run.

    Returns per table and column ``values_read`` (texts that aren't missing),
    ``values_rejected`` and the smallest rejected text as ``example``.
    """
    jobs = {}
    for name in TABLE_NAMES:
        texts = read_texts(spark, source_dir, name)
        typed = texts.select(*[parsed(F.col(field.name), field.dataType).alias(field.name) for field in SCHEMAS[name]])
        jobs[name, "tables"] = partial(write_table, typed, f"{target_dir}/tables/{name}.parquet")
        jobs[name, "quarantine"] = partial(write_table, rejected_values(texts, name), f"{target_dir}/quarantine/{name}")
    run_concurrently(spark, jobs)
    # Counted on what was stored: the text files are not parsed again.
    stored = reduce(DataFrame.unionAll, [
        spark.read.schema(SCHEMAS[name]).parquet(f"{target_dir}/tables/{name}.parquet")
        .agg(F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("fitting")) for c in SCHEMAS[name].names]).alias("c"))
        .select(F.lit(name).alias("table_name"), F.inline("c")) for name in TABLE_NAMES])
    rejected = (spark.read.schema(QUARANTINE).parquet(*[f"{target_dir}/quarantine/{name}" for name in TABLE_NAMES])
                .groupBy("table_name", "column_name").agg(F.count("text").alias("bad"), F.min("text").alias("example")))
    values_rejected = F.coalesce("bad", F.lit(0))
    return stored.join(rejected, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", (F.col("fitting") + values_rejected).alias("values_read"),
        values_rejected.alias("values_rejected"), "example")
