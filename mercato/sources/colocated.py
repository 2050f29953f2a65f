"""Copies of the order tables that lie together by order, so that queries across them need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.sources import files
from mercato.sources.schemas import SCHEMAS
from mercato.sources.sinks import dataset_slug, output_dir
from mercato.sources.tables import read_table, table_path


def colocated_tables(spark: SparkSession, source_dir: str, *names: str, key: str = "order_id",
                     buckets: int | None = None) -> dict[str, DataFrame]:
    """The named tables, stored in ``buckets`` buckets by ``key`` (as many as shuffle partitions by default).

    Rows with one key lie in the same bucket of every table, so joins and
    groupings by ``key``, or by more columns, read their buckets in place.  The
    copies are made once and again only when a table's files change.  A key with
    very many rows makes its bucket large: suited to orders, not to sellers.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = {}
    for name in names:
        state = files.fingerprint(spark, [table_path(source_dir, name)])
        table = f"{name}_by_{key}_{dataset_slug(source_dir)}_{buckets}_{state}".replace("-", "_").replace(".", "_")
        path = output_dir(spark, source_dir, "colocated", table)
        if not files.exists(spark, f"{path}/_SUCCESS"):
            (read_table(spark, source_dir, name).repartition(buckets, key).write.mode("overwrite")
             .option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(table))
        elif not spark.catalog.tableExists(table):  # stored by an earlier session
            columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[name])
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                      f"INTO {buckets} BUCKETS LOCATION '{path}'")
        found[name] = spark.table(table)
    return found
