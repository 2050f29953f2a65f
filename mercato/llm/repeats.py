"""Repeated passages: winnowed seeds find them, window by window comparison extends them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.letters import LETTER, column, letters
from mercato.llm.storage import Workspace, id_and_text
from mercato.llm.words import Block, blocks, windows

NO_ID = np.iinfo(np.int64).max


class Passages:
    """Windows of ``length`` words of documents, each with the seed that winnowing picks in it.

    A seed is the smallest hash among the word n-grams of a window.  Equal
    windows have equal seeds, so joining on seeds misses no repeated window.
    """

    def __init__(self, length: int):
        self.length = length
        self.gram = length // 2 + 1

    def of(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, hash and seed of every window that lies in one document."""
        every = windows(block.hashes, self.length)
        start = np.flatnonzero(block.doc[:len(every)] == block.doc[self.length - 1:])
        seed = windows(block.hashes, self.gram)
        for step in range(1, self.length - self.gram + 1):
            if step == 1:
                least = seed.copy()
            np.minimum(least[:-step], seed[step:], out=least[:-step])
        return start, every[start], least[start]


def _ordered(table: pa.Table) -> tuple[np.ndarray, Iterator[Block]]:
    """Ids in ascending order and the texts in that order."""
    table = table.sort_by("doc_id")
    return table["doc_id"].to_numpy(), blocks(table["text"])


def _span(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values with the smallest and largest id of each; ids ascend."""
    order = np.argsort(values, kind="stable")
    values, ids = values[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    last = np.append(first[1:], len(values))[:len(first)] - 1
    return values[first], ids[first], ids[last]


def _seeds(passages: Passages, targets: int):
    def seeds(key: tuple, table: pa.Table) -> pa.Table:
        ids, found = _ordered(table)
        parts = [(seed, ids[block.row + block.doc[start]]) for block in found for start, _, seed in [passages.of(block)]]
        seed, low, high = _span(*(np.concatenate(x) for x in zip(*parts)))
        return pa.table(letters(key[0].as_py(), seed, targets, low, high), schema=LETTER)
    return seeds


def _answer_seeds(key: tuple, table: pa.Table) -> pa.Table:
    """Tell every source which of its seeds also occur in another document."""
    seed, rows = column(table, "c0", np.uint64)
    low, high = column(table, "c1", np.int64)[0], column(table, "c2", np.int64)[0]
    _, which = np.unique(seed, return_inverse=True)
    least, most = np.full(which.max() + 1, NO_ID), np.full(which.max() + 1, -NO_ID)
    np.minimum.at(least, which, low)
    np.maximum.at(most, which, high)
    shared = (least < most)[which]
    ends = np.cumsum(rows)
    return pa.table({"source": table["source"], "c0": [seed[a:b][shared[a:b]].tobytes() for a, b in zip(ends - rows, ends)],
                     "c1": [b""] * len(rows)}, schema=pa.schema([LETTER.field(i) for i in (1, 2, 3)]))


def _answer_windows(key: tuple, table: pa.Table) -> pa.Table:
    """Tell every source the smallest id for each of its windows that a smaller id also has."""
    window, rows = column(table, "c0", np.uint64)
    low, high = column(table, "c1", np.int64)[0], column(table, "c2", np.int64)[0]
    _, which = np.unique(window, return_inverse=True)
    least = np.full(which.max() + 1, NO_ID)
    np.minimum.at(least, which, low)
    least = least[which]
    repeated = least < high
    ends = np.cumsum(rows)
    cut = [(slice(a, b), repeated[a:b]) for a, b in zip(ends - rows, ends)]
    return pa.table({"source": table["source"], "c0": [window[s][r].tobytes() for s, r in cut],
                     "c1": [least[s][r].tobytes() for s, r in cut]}, schema=pa.schema([LETTER.field(i) for i in (1, 2, 3)]))


def _extend(passages: Passages, targets: int):
    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Follow each shared seed to both sides: every window around it is compared as a whole."""
        if not table.num_rows:
            return LETTER.empty_table()
        ids, found = _ordered(table)
        shared = np.unique(column(answers, "c0", np.uint64)[0])
        parts = []
        for block in found:
            start, window, seed = passages.of(block)
            near = np.isin(seed, shared)
            parts.append((window[near], ids[block.row + block.doc[start[near]]]))
        window, low, high = _span(*(np.concatenate(x) for x in zip(*parts)))
        return pa.table(letters(key[0].as_py(), window, targets, low, high), schema=LETTER)
    return extend


RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("repeats", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("text", pa.string())])


def _join_words(block: Block, kept: np.ndarray) -> pa.Array:
    """Per row its kept words, joined by one space."""
    chosen = np.flatnonzero(kept)
    doc = block.doc[chosen]
    later = np.concatenate([[False], doc[1:] == doc[:-1]])[:len(doc)]
    data, change = block.data.copy(), np.zeros(len(block.data) + 1, np.int8)
    begins = block.starts[chosen] - later  # the white-space byte before a word becomes its space
    data[begins[later]] = 32
    np.add.at(change, begins, 1)
    np.add.at(change, block.ends[chosen], -1)
    size = np.bincount(doc, weights=block.ends[chosen] - begins, minlength=block.rows)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    text = data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _remove(passages: Passages):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return RESULT.empty_table()
        ids, found = _ordered(table)
        known, least = column(answers, "c0", np.uint64)[0], column(answers, "c1", np.int64)[0]
        order = np.argsort(known)
        known, least = known[order], least[order]
        out = []
        for block in found:
            start, window, _ = passages.of(block)
            change = np.zeros(len(block.hashes) + 1, np.int32)
            if len(known):
                place = np.minimum(np.searchsorted(known, window), len(known) - 1)
                hit = start[(known[place] == window) & (least[place] < ids[block.row + block.doc[start]])]
                change[hit] += 1
                change[hit + passages.length] -= 1
            covered = np.cumsum(change[:-1]) > 0
            # Adjacent covered words of one document form one maximal repeat.
            new = np.concatenate([[True], (covered[1:] != covered[:-1]) | (block.doc[1:] != block.doc[:-1])])[:len(covered)]
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(covered))[:len(begin)]
            begin, end = begin[covered[begin]], end[covered[begin]]
            doc = block.doc[begin]
            spans = pa.StructArray.from_arrays([pa.array(begin - block.first[doc]), pa.array(end - block.first[doc])],
                                               ["start", "end"])
            offsets = pa.array(np.searchsorted(doc, np.arange(block.rows + 1)).astype(np.int32))
            own = ids[block.row:block.row + block.rows]
            out.append(pa.table([pa.array(own, mask=own == NO_ID), pa.array(block.counts()),
                                 pa.ListArray.from_arrays(offsets, spans), _join_words(block, ~covered)], schema=RESULT))
        return pa.concat_tables(out)
    return remove


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """Remove passages of ``length`` or more words that also occur in a document with a smaller id.

    Documents are dealt into blocks.  A block asks, once per distinct seed,
    which of its seeds other documents share; then, around shared seeds only,
    which windows start in a smaller document.  Questions are dealt by hash and
    answered with one entry per block, so a passage that a third of all
    documents share costs no more than one entry for each block.  Windows that
    match side by side are joined into maximal repeats.

    Returns per input row ``doc_id``, ``n_words``, ``repeats`` (word positions,
    end exclusive) and ``text`` (the words that stay, joined by one space).
    Repeats are judged on the input, and within one document they stay.  Null
    texts have no words.  Ids are integers; a row without one counts as the last.
    """
    spark = docs.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    passages = Passages(length)
    texts = id_and_text(docs, id_col, text_col).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), "text",
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(2 * groups)).cast("int").alias("source"))
    letter, answer = "target int, source int, c0 binary, c1 binary, c2 binary", "source int, c0 binary, c1 binary"
    with Workspace(spark, "repeats") as work:
        shared = work.store(texts.groupBy("source").applyInArrow(_seeds(passages, groups), letter)
                            .groupBy("target").applyInArrow(_answer_seeds, answer))
        known = work.store(texts.groupBy("source").cogroup(shared.groupBy("source"))
                           .applyInArrow(_extend(passages, groups), letter)
                           .groupBy("target").applyInArrow(_answer_windows, answer))
        answers = work.keep(known)
    return texts.groupBy("source").cogroup(answers.groupBy("source")).applyInArrow(
        _remove(passages), "doc_id long, n_words long, repeats array<struct<start: long, end: long>>, text string")
