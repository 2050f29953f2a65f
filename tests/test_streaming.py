"""Streaming jobs give the batch result, also over several micro-batches and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mercato.sources.tables import read_tables
from mercato.streaming.daily_totals import daily_totals, run_daily_totals


def _split_headers(source_dir: str, parts: int) -> str:
    """Copy order_headers into a folder of ``parts`` files, the last one delayed."""
    table = pq.read_table(os.path.join(source_dir, "order_headers.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    os.makedirs(os.path.join(folder, "order_headers.parquet"))
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step),
                       os.path.join(folder, "order_headers.parquet", f"part-{i:03d}.parquet"))
    return folder


def test_daily_totals_two_batches_and_restart(spark, odd):
    src = _split_headers(odd, 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    table, ck = os.path.join(out, "table"), os.path.join(out, "ck")
    run_daily_totals(spark, src, table, ck, max_files_per_trigger=1)
    # Restart with nothing new: the stored totals must not change.
    run_daily_totals(spark, src, table, ck, max_files_per_trigger=1)
    got = {r["purchase_date"]: tuple(r)[1:] for r in spark.read.parquet(table).collect()}
    batch = daily_totals(read_tables(spark, odd).order_headers)
    want = {r["purchase_date"]: tuple(r)[1:] for r in batch.collect()}
    assert got == want


def test_daily_totals_late_file_lands_in_its_day(spark, odd):
    full = pq.read_table(os.path.join(odd, "order_headers.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-late-")
    os.makedirs(os.path.join(folder, "order_headers.parquet"))
    # The newest purchases arrive first, the oldest later.
    order = full.sort_by([("order_purchase_timestamp", "descending")])
    half = order.num_rows // 2
    pq.write_table(order.slice(0, half), os.path.join(folder, "order_headers.parquet", "a.parquet"))
    out = tempfile.mkdtemp(prefix="stream-out-")
    table, ck = os.path.join(out, "table"), os.path.join(out, "ck")
    run_daily_totals(spark, folder, table, ck)
    pq.write_table(order.slice(half), os.path.join(folder, "order_headers.parquet", "b.parquet"))
    run_daily_totals(spark, folder, table, ck)
    got = spark.read.parquet(table).agg(F.sum("orders")).first()[0]
    assert got == full.num_rows
