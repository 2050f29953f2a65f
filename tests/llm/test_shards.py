"""Shards hold every document once, in nearly equal bytes, whatever a few texts weigh."""

import random

import pytest
from pyspark.sql import functions as F

from mercato.llm.sharding import shard_documents, write_shards


def check(found, rows, shards):
    assert sorted((r["doc_id"], r["text"]) for r in found) == sorted((i, t or "") for i, t in rows)
    for shard in {r["shard"] for r in found}:
        own = [r["slot"] for r in found if r["shard"] == shard]
        assert 0 <= shard < shards and sorted(own) == list(range(len(own)))
    assert all(r["size"] == len(r["text"].encode()) + 1 for r in found)


def test_balance_with_a_hot_text_and_long_ones(spark):
    rng = random.Random(5)
    rows = [(i, "same words everywhere") for i in range(3000)]
    rows += [(i, "ä" * rng.randrange(200)) for i in range(3000, 8990)]
    rows += [(i, f"{i} " * 4000) for i in range(8990, 9000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    check(found, rows, 7)
    load = [sum(r["size"] for r in found if r["shard"] == shard) for shard in range(7)]
    assert max(load) - min(load) < 0.02 * sum(load) / 7
    copies = [r["shard"] for r in found if r["text"] == rows[0][1]]
    assert len(set(copies)) > 1  # too many for one range
    assert len({r["shard"] for r in found if r["text"] == "ä" * 7}) == 1


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a"), (1, "a"), (None, "b"), (None, None), (2, "")]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shard_documents(docs, 3).collect()
    assert len(found) == len(rows) and sorted(r["text"] for r in found) == sorted(t or "" for _, t in rows)


def test_written_shards_keep_columns(spark, tmp_path):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(9).alias("shard"),
                                  (F.col("id") * 2).alias("key"), F.lit("en").alias("lang"))
    path = str(tmp_path / "shards")
    write_shards(docs, path, 4)
    stored = spark.read.parquet(path)
    assert stored.where("key = 2 * doc_id and lang = 'en' and shard < 4").select("doc_id").distinct().count() == 50
