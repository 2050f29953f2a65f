"""Readers for the marketplace tables.

``read_tables`` returns a lazy handle: each table is read on first use with
its declared schema, so Catalyst prunes columns and pushes filters into the
Parquet scan of only the tables a query touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.schemas import SCHEMAS, TABLE_NAMES

CSV_OPTIONS = {
    "header": "true",
    # Review texts hold quotes and CR LF line breaks inside quoted fields.
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "PERMISSIVE",
}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    base = base_dir.rstrip("/")
    return f"{base}/{name}.{fmt}" if fmt in ("parquet", "csv") else f"{base}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema."""
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(base_dir, name, fmt))
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(table_path(base_dir, name, fmt))
    return reader.format(fmt).load(table_path(base_dir, name, fmt))


class MarketTables:
    """Lazy access to the nine tables below one folder."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name, self.fmt)
        return self._frames[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "MarketTables":
        """Wrap frames that are already built (unit tests, streaming batches)."""
        obj = cls(spark, "", "memory")
        obj._frames.update(frames)
        return obj


def read_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> MarketTables:
    return MarketTables(spark, base_dir, fmt)
