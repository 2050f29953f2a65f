"""Results on small made-up rows whose right values are easy to state."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato import session
from mercato.functions.columns import rounded_ratio
from mercato.plans import segments
from mercato.sources.schemas import TABLE_NAMES
from mercato.streaming.daily_totals import run_daily_totals


def copy_tables(source_dir: str, **changed: pa.Table) -> str:
    """A folder with the tables of ``source_dir``, some of them replaced."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in TABLE_NAMES:
        table = changed[name] if name in changed else pq.read_table(f"{source_dir}/{name}.parquet")
        os.makedirs(f"{folder}/{name}.parquet")
        pq.write_table(table, f"{folder}/{name}.parquet/a.parquet")
    return folder


@pytest.mark.parametrize("total, count, mean", [(400496, 100000, 4.0), (9, 2, 4.5), (801, 200, 4.01), (0, 3, 0.0), (0, 0, None)])
def test_means_are_rounded_once(spark, total, count, mean):
    row = spark.range(1).select(rounded_ratio(F.lit(total), F.lit(count)).alias("mean")).first()
    assert row["mean"] == mean


def test_value_on_a_bin_edge_belongs_to_the_upper_bin(spark, sf0001):
    import decimal
    values = [decimal.Decimal(v) for v in ("18.60", "18.68", "19.60")]
    orders = pq.read_table(f"{sf0001}/order_headers.parquet").slice(0, 3)
    items = pq.read_table(f"{sf0001}/order_items.parquet").slice(0, 3)
    items = items.set_column(items.schema.get_field_index("order_id"), "order_id", orders["order_id"])
    items = items.set_column(items.schema.get_field_index("price"), "price", pa.array(values, items["price"].type))
    rows = segments.order_value_histogram(spark, copy_tables(sf0001, order_headers=orders, order_items=items)).collect()
    assert sum(r["orders"] for r in rows) == 3
    upper = next(r for r in rows if r["bin_start"] <= 18.68 < r["bin_end"])
    assert upper["orders"] == 1


def test_old_files_are_still_streamed(spark, sf0001):
    headers = pq.read_table(f"{sf0001}/order_headers.parquet")
    half = headers.num_rows // 2
    folder = copy_tables(sf0001, order_headers=headers.slice(0, half))
    out = tempfile.mkdtemp(prefix="stream-out-")
    run_daily_totals(spark, folder, f"{out}/table", f"{out}/progress")
    late = f"{folder}/order_headers.parquet/b.parquet"
    pq.write_table(headers.slice(half), late)
    month_ago = time.time() - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    run_daily_totals(spark, folder, f"{out}/table", f"{out}/progress")
    assert spark.read.parquet(f"{out}/table").agg(F.sum("orders")).first()[0] == headers.num_rows


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            get = staticmethod(lambda key, default=None: default)

    with pytest.raises(ValueError):
        session.work_root(Session())
    Context.getCheckpointDir = lambda self: "hdfs://store/work/"
    assert session.work_root(Session()) == "hdfs://store/work"
