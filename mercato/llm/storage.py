"""Intermediate tables of the corpus operators in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import work_path, work_root

# Shuffle files of a finished intermediate write are never read again.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column | str) -> DataFrame:
    """The two columns every text operator reads (and ``more``); a null text becomes the empty text."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)


class Workspace:
    """A new folder for the intermediate tables of one call, removed when the call ends.

    Tables stored here cut the lineage: a lost executor costs the running
    stage, not the steps before it.  What a lazy result still needs after the
    call goes through :meth:`keep`, whose files Spark removes once the data
    is no longer referenced.
    """

    def __init__(self, spark: SparkSession, job: str):
        work_root(spark)
        self.spark = spark
        self.root = work_path(spark, "corpus", f"{job}-{uuid.uuid4().hex}")
        self.tables = 0

    def __enter__(self) -> Workspace:
        return self

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a scan of the stored rows."""
        path = f"{self.root}/{self.tables}"
        self.tables += 1
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a small table (rows per document, no texts) that outlives this workspace."""
        return df.checkpoint()

    def drop_before(self, number: int) -> None:
        """Remove the stored tables before the one with this number (from 0), which nothing reads any more."""
        for i in range(number):
            self._delete(f"{self.root}/{i}")

    def _delete(self, path: str) -> None:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)

    def __exit__(self, *_) -> None:
        self._delete(self.root)
