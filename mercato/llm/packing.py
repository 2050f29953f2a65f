"""Packing of tokenised documents into sequences of a fixed length by best fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, id_and_text
from mercato.llm.tokens import encoder, read_tokenizer
from mercato.operators.prefix import dense_positions

# Bins filled to this share are finished and not packed further.
NEARLY_FULL = 0.995
# Bins that one task packs in a merge round.
GROUP_BINS = 100_000
# A round in groups that saves less than this share of the bins is the last of its kind.
LEAST_GAIN = 0.005


def encode_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, append ``end_id`` and cut what is longer than ``size`` into pieces.

    Returns per piece ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length`` and ``ids`` (unsigned 32-bit little-endian).  Null texts count as empty:
    one piece that holds the end only.
    """
    definition = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for counts, ids in encoder(definition).encode(batch["text"]):
                ends = np.cumsum(counts)
                with_end = np.insert(ids, ends, end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // size)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(size, counts[doc] - start)
                offsets = np.concatenate([[0], np.cumsum(length * 4)])
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [
                    None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(with_end)])
                yield pa.record_batch([batch["doc_id"].take(pa.array(row + doc)), pa.array(piece, pa.int32()),
                                       pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                       data.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])
                row += len(counts)

    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest first, each into the fullest bin that still holds it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(size + 1)]  # open bins by free space
    free = 0  # bit i is set where room[i] has a bin
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_ = room[space].pop()
            if not room[space]:
                free ^= 1 << space
        else:
            space, bin_ = size, opened
            opened += 1
        bins[item], offsets[item] = bin_, size - space
        left = space - length
        if left:
            room[left].append(bin_)
            free |= 1 << left
    return bins, offsets


def _pack_partition(size: int):
    """Pack the rows of one partition; numbers its bins apart from those of other partitions."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if filled:
            table = pa.Table.from_batches(filled)
            bins, offsets = best_fit(table["length"].to_numpy(), size)
            base = table["part"][0].as_py() << 33
            yield from (table.drop_columns(["part"]).append_column("bin", pa.array(bins + base))
                        .append_column("offset", pa.array(offsets)).to_batches())
    return pack


def _merge_bins(size: int, step: int):
    """Pack the bins of one group as items; new bins get negative numbers that no other round or group uses."""
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        inner, offsets = best_fit(table["length"].to_numpy(), size)
        base = -((step << 52) + (key[0].as_py() << 28) + 1)
        return pa.table({"old": table["top"], "new": base - inner, "by": offsets, "length": table["length"]})
    return merge


def best_fit_counts(counts: dict[int, int], size: int) -> np.ndarray:
    """``best_fit`` for any number of items, given how many there are of each length.

    Items are numbered from 0, longest first.  Returns rows (first item, first bin,
    offset): from there on, each following item lies in the following bin at that offset.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # runs of equal open bins by free space
    runs, item, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left, space = counts[length], length
        while left and space <= size:
            if not room[space]:
                space += 1
                continue
            first, bins = room[space].pop()
            used = min(left, bins)
            runs.append((item, first, size - space))
            if used < bins:
                room[space].append((first + used, bins - used))
            room[space - length].append((first, used))
            item, left = item + used, left - used
            space = length  # the bins filled just now may be the fullest that still fit
        each = size // length
        whole, rest = divmod(left, each)
        for layer in range(each):
            if count := whole + (layer < rest):
                runs.append((item, opened, layer * length))
                item += count
        room[size - each * length].append((opened, whole)) if whole else None
        room[size - rest * length].append((opened + whole, 1)) if rest else None
        opened += whole + (rest > 0)
    return np.array(runs, np.int64).reshape(-1, 3)


def _merge_lengths(bins: DataFrame, size: int, step: int) -> DataFrame:
    """Pack all bins as items in one best fit, however many there are: only their lengths are gathered."""
    counts = {row["length"]: row["count"] for row in bins.groupBy("length").count().collect()}
    runs = best_fit_counts(counts, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item = batch["position"].to_numpy() - 1
            first, into, offset = runs[np.searchsorted(runs[:, 0], item, "right") - 1].T
            yield pa.record_batch([batch["top"], pa.array(-((step << 52) + 1) - (into + item - first)), pa.array(offset),
                                   batch["length"]], ["old", "new", "by", "length"])

    numbered = dense_positions(bins.select("top", "length"), [F.desc("length"), F.asc("top")])
    return numbered.mapInArrow(place, "old long, new long, by long, length long")


def pack_sequences(items: DataFrame, size: int = 2048) -> DataFrame:
    """Place items of ``length`` 1 to ``size`` into as few sequences of ``size`` as best fit finds.

    Every partition packs its own items.  Bins that are nearly full are done;
    the others are dealt into groups of bounded size and packed again as items,
    round by round, until one group is left.  Where rounds stop saving while there
    still are several, a last best fit over the lengths of all bins ends them.
    Only lengths take part, never the items' contents, and no item is left out.

    ``items`` is read from storage more than once, so it should be a stored
    table.  Returns its columns with ``sequence_id`` and ``offset``; offsets in
    a sequence have no gaps.
    """
    schema = items.schema.simpleString()[len("struct<"):-1]
    with Workspace(items.sparkSession, "packing") as work:
        placed = work.store(items.withColumn("part", F.spark_partition_id().cast("long"))
                            .mapInArrow(_pack_partition(size), f"{schema},bin:long,offset:long"))
        current = (placed.groupBy("bin").agg(F.sum("length").alias("length")).where(F.col("length") < NEARLY_FULL * size)
                   .select("bin", F.col("bin").alias("top"), F.lit(0).cast("long").alias("shift"), "length"))
        current = work.store(current)
        moves = current.drop("length")
        bins, step, stalled = current.count(), 0, False
        while bins > 1:
            groups = 1 if stalled else -(-bins // GROUP_BINS)
            step += 1
            merged = work.store(
                _merge_lengths(current, size, step) if stalled else
                current.withColumn("group", F.pmod(F.xxhash64("top", F.lit(step)), F.lit(groups)))
                .groupBy("group").applyInArrow(_merge_bins(size, step), "old long, new long, by long, length long"))
            moves = work.store(
                moves.join(merged.drop("length"), F.col("top") == F.col("old"), "left")
                .select("bin", F.coalesce("new", "top").alias("top"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift")))
            current = work.store(merged.groupBy(F.col("new").alias("top")).agg(F.sum("length").alias("length")))
            before, bins = bins, current.count()
            if groups == 1:
                break
            stalled = bins > (1 - LEAST_GAIN) * before
            current = current.where(F.col("length") < NEARLY_FULL * size)
            bins = current.count()
        return work.keep(placed.join(moves, "bin", "left").select(
            *items.columns, F.coalesce("top", "bin").alias("sequence_id"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")))
