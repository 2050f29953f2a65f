"""Writers for the stored outputs of the jobs.

Outputs go below ``output_dir(spark, source_dir)``, a folder in the shared
work root that is specific to the input folder, so jobs on different inputs
never overwrite each other.  Every write replaces the earlier version
(``overwrite``), so re-running a job never doubles rows.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from mercato.session import work_path


def dataset_slug(source_dir: str) -> str:
    """A short stable name for an input folder."""
    norm = source_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "data"
    return f"{base}-{digest}"


def output_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    return work_path(spark, "outputs", dataset_slug(source_dir), *parts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_json_document(df: DataFrame, path: str) -> str:
    """A small result (one or a few rows) as one JSON-lines file."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet and return a scan of what was stored.

    Returning the stored table cuts the lineage: later actions read the
    files instead of recomputing the plan.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> int:
    """Write ``df`` and return the number of rows stored.

    The rows are counted on the stored files; for Parquet that count reads
    only the row-group footers.  (An observed metric on the write would
    save that scan, but in this Spark version a session that has used
    ``DataFrame.observe`` can no longer serialize some later ML closures.)
    """
    writer = df.write.mode("overwrite").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt).options(**(options or {}))
    if fmt == "csv":
        # Quoted text may hold line breaks: parse whole records, not lines.
        reader = reader.option("multiLine", "true")
    if fmt not in ("parquet", "orc"):
        reader = reader.schema(df.schema)
    return reader.load(path).count()


# Independent writes submitted at the same time.  Each is its own Spark job;
# running a few together lets small tables share the executors instead of
# each one leaving most of them idle while it runs alone.
CONCURRENT_WRITES = 4


def run_concurrently(spark: SparkSession, jobs: dict, workers: int = CONCURRENT_WRITES) -> dict:
    """Run independent write jobs side by side; the results keep the keys and order of ``jobs``.

    Each job runs with its own copy of the calling thread's job properties and
    with its session tags: Spark changes the properties while a query runs, so
    threads that shared one copy would clear each other's entries.
    The first failure is raised once all submitted jobs have ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
    return {name: future.result() for name, future in futures.items()}


def counts_frame(spark: SparkSession, name_column: str, counts: dict[str, int],
                 count_column: str = "rows") -> DataFrame:
    """A small report table with one row per written table."""
    return spark.createDataFrame(list(counts.items()), f"{name_column} string, {count_column} bigint")
