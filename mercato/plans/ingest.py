"""Ingestion of the raw tables into stored, typed tables, and their cleaned versions."""

from __future__ import annotations

import unicodedata
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.schemas import TABLE_KEYS, TABLE_NAMES
from mercato.sources.sinks import output_dir, run_concurrently, write_counted
from mercato.sources.tables import read_table, read_tables


def ingest_raw_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                      target_dir: str | None = None) -> DataFrame:
    """Load the nine tables with their declared schemas, quarantine rows without a key, store each.

    Accepted rows are written unchanged (repeated rows kept, text untouched,
    timestamps without zone) to ``<target>/tables/<name>``; rows whose key
    is null go to ``<target>/quarantine/<name>`` with the table name.  Both
    replace an earlier run, so running twice never doubles rows.  The report
    counts what was actually stored.
    """
    target = target_dir or output_dir(spark, source_dir, "ingest")
    jobs = {}
    for name in TABLE_NAMES:
        df = read_table(spark, source_dir, name, fmt)
        key = F.col(TABLE_KEYS[name])
        jobs[(name, "written")] = partial(write_counted, df.filter(key.isNotNull()), f"{target}/tables/{name}")
        jobs[(name, "rejected")] = partial(
            write_counted, df.filter(key.isNull()).select(F.lit(name).alias("table_name"), "*"),
            f"{target}/quarantine/{name}")
    counts = run_concurrently(spark, jobs)
    rows = [(name, counts[(name, "written")] + counts[(name, "rejected")], counts[(name, "rejected")],
             counts[(name, "written")]) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_rejected bigint, "
                                       "rows_written bigint")


INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE {k} IS NULL) AS rows_rejected, "
    f"count(*) FILTER (WHERE {k} IS NOT NULL) AS rows_written FROM {t}"
    for t, k in TABLE_KEYS.items())


CITY_COLUMNS = {"customers": "customer_city", "sellers": "seller_city", "geolocation": "geolocation_city"}


def city_form(name: str | None) -> str | None:
    """A city name without accents, in lower case, with single spaces; null if nothing is left."""
    letters = [c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c) != "Mn"]
    return " ".join("".join(letters).lower().split()) or None


def standard_city(city: str) -> Column:
    """``city_form`` of a column; Spark has no function that splits letters from their accents."""
    @F.arrow_udf("string")
    def standard(names: pa.Array) -> pa.Array:
        coded = names.dictionary_encode()
        return pa.array(map(city_form, coded.dictionary.to_pylist()), pa.string()).take(coded.indices)

    return standard(F.col(city))


def clean_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the nine tables with city names in one spelling and without repeated rows; report what changed.

    Rows count as repeated when they are equal in every column after the city
    names are.  The tables replace those of an earlier run, and cleaning them
    again changes nothing.
    """
    target = output_dir(spark, source_dir, "clean")
    jobs = {}
    for name, raw in read_tables(spark, source_dir).all().items():
        changed, clean = F.lit(0).cast("long"), raw
        if city := CITY_COLUMNS.get(name):
            changed = F.count_if(F.col(city).isNotNull() & ~F.col(city).eqNullSafe(F.col("form")))
            raw = raw.select(city, standard_city(city).alias("form"))
            clean = clean.withColumn(city, standard_city(city))
        jobs[name, "read"] = raw.agg(F.count(F.lit(1)), changed).first
        jobs[name, "written"] = partial(write_counted, clean.distinct(), f"{target}/{name}.parquet")
    done = run_concurrently(spark, jobs)
    rows = []
    for name in TABLE_NAMES:
        (rows_in, changed), written = done[name, "read"], done[name, "written"]
        rows.append((name, rows_in, changed, rows_in - written, written))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, cities_changed bigint, "
                                       "rows_removed bigint, rows_written bigint")
