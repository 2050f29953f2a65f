"""The streamed order facts equal the result over the whole tables, however the rows arrive."""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from mercato.streaming.order_facts import FACT_SCHEMA, PERIOD, STREAM_FACT_ORDERS_SQL, refresh_fact_orders
from tests.frames import assert_same, duck

STREAMS = ("order_headers", "order_items", "order_payments", "order_reviews")


def arrivals(source_dir, seed):
    """Every stream table in shuffled pieces of uneven size."""
    rng = np.random.default_rng(seed)
    pieces = []
    for name in STREAMS:
        table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
        table = table.take(rng.permutation(table.num_rows))
        cuts = np.sort(rng.integers(0, table.num_rows, 3))
        pieces += [(name, table.slice(a, b - a)) for a, b in zip([0, *cuts], [*cuts, table.num_rows])]
    return [pieces[i] for i in rng.permutation(len(pieces))]


@pytest.mark.parametrize("seed, refreshes, files_per_batch", [(1, 1, None), (2, 3, 1), (3, 5, 2)])
def test_any_arrival_gives_the_batch_result(spark, odd, tmp_path, seed, refreshes, files_per_batch):
    for name in ("customers", "sellers"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), tmp_path)
    for name in STREAMS:
        (tmp_path / f"{name}.parquet").mkdir()
    pieces = arrivals(odd, seed)
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    for refresh in range(refreshes):
        for i, (name, piece) in enumerate(pieces):
            if i % refreshes == refresh:
                pq.write_table(piece, tmp_path / f"{name}.parquet" / f"{i}.parquet")
        refresh_fact_orders(spark, str(tmp_path), table, progress, files_per_batch)
    refresh_fact_orders(spark, str(tmp_path), table, progress)  # a restart without new rows
    stored = spark.read.schema(f"{FACT_SCHEMA}, {PERIOD} string").parquet(table).drop(PERIOD)
    assert_same(stored, duck(odd), STREAM_FACT_ORDERS_SQL)
