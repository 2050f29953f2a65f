"""Shards of nearly equal size: sampled splitters cut the key space into ranges, which are dealt to shards."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, id_and_text

# Ranges per shard; beyond RANGE_BYTES a range, the input's size sets their number.
RANGES = 64
RANGE_BYTES = 1 << 30
# Sampled keys per range.
SAMPLES = 16
# The leading bits of a key come from the text, so that copies lie side by side; the others tell copies apart.
COPY_BITS = 24
# Rounds of cutting that leave copies of a text together.
WHOLE_ROUNDS = 2


def _key() -> Column:
    text = F.shiftleft(F.shiftright(F.xxhash64("text"), COPY_BITS), COPY_BITS)
    return text.bitwiseOR(F.pmod(F.xxhash64("doc_id"), F.lit(1 << COPY_BITS)))


def _range_of(splitters: np.ndarray):
    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))
    return range_of("key")


def _sample_keys(step: float):
    """Every key as often as multiples of ``step`` fall into its bytes, laid end to end from a hashed place."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, size = batch["key"].to_numpy(), batch["size"].to_numpy()
            # The key's low half is as good as random and the same in every run.
            luck = ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) / 2.0 ** 53
            yield pa.record_batch([pa.array(np.repeat(key, (size / step + luck).astype(np.int64)))], ["sampled"])
    return sample


def _boundaries(samples: np.ndarray, ranges: int) -> np.ndarray:
    """First keys of about ``ranges`` ranges that hold equally many samples; a key that fills several stays alone."""
    samples = np.sort(samples)
    picked = samples[(np.arange(1, ranges) * len(samples)) // ranges] if len(samples) else samples
    often = picked[1:][picked[1:] == picked[:-1]]
    return np.unique(np.concatenate([picked, often + 1]))


def _deal(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every range: the largest first, each to the shard with the fewest bytes so far."""
    load = [(0, shard) for shard in range(shards)]
    out = np.zeros(len(sizes), np.int32)
    for i in np.argsort(-sizes, kind="stable").tolist():
        held, out[i] = load[0]
        heapq.heapreplace(load, (held + int(sizes[i]), int(out[i])))
    return out


def shard_documents(docs: DataFrame, shards: int, *more: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes.

    A document's size is its UTF-8 length plus one.  Keys are drawn with
    probability in proportion to size, and their quantiles cut the key space
    into many more ranges than there are shards.  Ranges are measured; one with
    over twice its share is cut anew by samples of its own, until all are small
    or hold a single key.  Whole ranges then go to the emptiest shard, largest
    first, which evens out what sampling left uneven.  Copies of a text have
    neighbouring keys and share a range, and so a shard, unless they overfill it:
    a text that a third of all documents share is divided like any other range.

    The driver holds samples and totals per range only: ``RANGES`` ranges a
    shard, or one per gigabyte of a larger input.  Rows are numbered range by
    range, so no task sorts a whole shard.

    Returns per input row ``doc_id``, ``text``, the columns ``more`` of ``docs``,
    ``size``, ``shard`` and ``slot`` (place in the shard, from 0 without gaps).  A
    null text is empty.  Rows that repeat both id and text stay together.  An
    empty table gives no rows.
    """
    texts = id_and_text(docs, id_col, text_col, F.struct(F.lit(0), *more).alias("carried"))
    texts = texts.withColumn("size", F.octet_length("text").cast("long") + 1).withColumn("key", _key())
    with Workspace(docs.sparkSession, "sharding") as work:
        keys = work.store(texts.select("key", "size"))
        total = keys.agg(F.sum("size")).first()[0] or 0
        wanted = max(RANGES * shards, total // RANGE_BYTES)
        share = total / wanted
        overfull, splitters, step = keys, np.zeros(0, np.int64), share / SAMPLES
        for turn in count():
            sampled = overfull.mapInArrow(_sample_keys(step or 1), "sampled long").toArrow()
            drawn = sampled["sampled"].to_numpy()
            cuts = _boundaries(drawn, max(len(drawn) // SAMPLES, 2))
            if turn < WHOLE_ROUNDS:
                cuts = cuts >> COPY_BITS << COPY_BITS
            splitters = np.union1d(splitters, cuts)
            measured = work.store(keys.groupBy(_range_of(splitters).alias("range")).agg(
                F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), F.min("key").alias("low"),
                F.max("key").alias("high")))
            large = measured.where((F.col("bytes") > 2 * share) & (F.col("low") < F.col("high"))).select("range")
            if large.isEmpty():
                break
            overfull = keys.withColumn("range", _range_of(splitters)).join(large, "range", "left_semi").select("key", "size")
            step /= 4
        ranges = measured.orderBy("range").toArrow()
    number, rows = ranges["range"].to_numpy(), ranges["rows"].to_numpy()
    shard_of, first = np.zeros(len(splitters) + 1, np.int32), np.zeros(len(splitters) + 1, np.int64)
    shard_of[number] = _deal(ranges["bytes"].to_numpy(), shards)
    for shard in range(shards):
        own = number[shard_of[number] == shard]
        held = rows[shard_of[number] == shard]
        first[own] = np.cumsum(held) - held

    @F.arrow_udf("struct<shard: int, first: long>")
    def place(range_: pa.Array) -> pa.Array:
        at = range_.to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([pa.array(shard_of[at]), pa.array(first[at])], ["shard", "first"])

    order = Window.partitionBy("range").orderBy("key", "doc_id")
    numbered = texts.withColumn("range", _range_of(splitters)).withColumn("in_range", F.row_number().over(order) - 1)
    return numbered.withColumn("place", place("range")).select(
        "doc_id", "text", *[F.col("carried")[name].alias(name) for name in more], "size", F.col("place.shard").alias("shard"), (F.col("place.first") + F.col("in_range")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write documents with all their columns as Parquet to one folder per shard, ``<path>/shard=<n>``.

    Columns named ``size``, ``shard`` or ``slot`` give way to those of the shards.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text", "size", "shard", "slot")]
    shard_documents(docs, shards, *others).write.partitionBy("shard").parquet(path)
