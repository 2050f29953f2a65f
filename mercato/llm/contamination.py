"""Benchmark items inside documents: MinHash containment search by item size, then an exact check."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import id_and_text
from mercato.llm.words import Block, blocks, shingle_sets, windows

# An item with 80 % of its shingles in a window has a similarity of at least 0.4
# with it, so that 24 coordinates all miss it with probability 4e-6.
COORDINATES = 24
SIZE_STEP = 2 ** 0.5
PARTS = 4
# Items searched for in one pass over the documents.
ITEM_BLOCK = 20_000
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(
    1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TOP = np.uint64(48)


def _shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every shingle of the block's rows, its row, and where the shingles of each row begin."""
    count = block.counts()
    grams = np.zeros(len(block.hashes), np.uint64)
    full = windows(block.hashes, size)
    grams[:len(full)] = full
    place = np.arange(len(grams))
    valid = place + size <= block.first[block.doc + 1]
    for row in np.flatnonzero((count > 0) & (count < size)).tolist():
        a, b = block.first[row], block.first[row + 1]
        grams[a] = windows(block.hashes[a:b], int(b - a))[0] ^ np.uint64(b - a)
        valid[a] = True
    doc = block.doc[valid]
    return grams[valid], doc, np.searchsorted(doc, np.arange(block.rows + 1))


class ItemIndex:
    """MinHash values of items, apart for each class of sizes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        size = np.array([len(s) for s in sets])
        level = np.ceil(np.log(np.maximum(size, 1)) / np.log(SIZE_STEP) - 1e-9).astype(int)
        self.classes = []
        for one in np.unique(level[size > 0]).tolist():
            items = np.flatnonzero((level == one) & (size > 0))
            flat = np.concatenate([sets[i] for i in items])
            starts = np.cumsum(size[items]) - size[items]
            tables = []
            for factor in _FACTORS:
                least = np.minimum.reduceat(flat * factor, starts)
                order = np.argsort(least)
                seen = np.zeros(1 << 16, bool)
                seen[least >> _TOP] = True
                tables.append((seen, least[order], items[order]))
            self.classes.append((-(-int(size[items].max()) // PARTS), tables))

    def candidates(self, grams: np.ndarray, doc: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a row and an item that agree in a coordinate of some window."""
        found: set[tuple[int, int]] = set()
        if not len(grams):
            return found
        for i, factor in enumerate(_FACTORS):
            hashed = grams * factor
            for step, tables in self.classes:
                seen, values, items = tables[i]
                part = np.minimum.reduceat(hashed, np.arange(0, len(hashed), step))
                # A window has one part more than the longest item fills.
                least = part.copy()
                for k in range(1, PARTS + 1):
                    np.minimum(least[:-k], part[k:], out=least[:-k])
                hits = np.flatnonzero(seen[least >> _TOP])
                low, high = np.searchsorted(values, least[hits]), np.searchsorted(values, least[hits], "right")
                for window, a, b in zip(hits[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
                    begin, end = window * step, min((window + PARTS + 1) * step, len(doc)) - 1
                    found.update((row, item) for row in range(doc[begin], doc[end] + 1) for item in items[a:b].tolist())
        return found


class ShortItems:
    """Hashes of the items with fewer words than a shingle, apart for each number of words."""

    def __init__(self, sets: list[np.ndarray], words: np.ndarray, size: int):
        self.tables = []
        for n in range(1, size):
            items = np.flatnonzero(words == n)
            if len(items):
                values = np.concatenate([sets[i] for i in items])
                order = np.argsort(values)
                self.tables.append((n, values[order], items[order]))

    def inside(self, block: Block) -> Iterator[tuple[int, int]]:
        """Pairs of a row and an item whose words follow each other in the row."""
        for n, values, items in self.tables:
            grams = windows(block.hashes, n) ^ np.uint64(n)
            doc = block.doc[:len(grams)]
            low, high = np.searchsorted(values, grams), np.searchsorted(values, grams, "right")
            hits = (low < high) & (np.arange(len(grams)) + n <= block.first[doc + 1])
            for row, a, b in np.unique(np.column_stack([doc, low, high])[hits], axis=0).tolist():
                yield from ((row, item) for item in items[a:b].tolist())


def _search(index: ItemIndex, short: ShortItems, names: pa.Array, size: int, share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, parts = [], [], []
            for block in blocks(batch["text"], lower=True):
                grams, doc, first = _shingles(block, size)
                known: dict[int, np.ndarray] = {}
                for row, item in sorted(index.candidates(grams, doc)):
                    if row not in known:
                        known = {row: np.unique(grams[first[row]:first[row + 1]])}
                    part = np.isin(index.sets[item], known[row], assume_unique=True).mean()
                    if part >= share:
                        rows.append(block.row + row)
                        items.append(item)
                        parts.append(part)
                for row, item in short.inside(block):
                    rows.append(block.row + row)
                    items.append(item)
                    parts.append(1.0)
            yield pa.record_batch([batch["doc_id"].take(pa.array(rows, pa.int64())),
                                   names.take(pa.array(items, pa.int64())), pa.array(parts, pa.float64())],
                                  ["doc_id", "item_id", "containment"])
    return search


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", shingle: int = 5, share: float = 0.8) -> DataFrame:
    """Find items whose shingles of ``shingle`` words lie in a document to at least ``share``.

    Items are grouped by size.  For each group, windows a little longer than its
    items run over all documents; a window and an item that agree in a MinHash
    coordinate are a candidate, so an item in a very long document is found as
    easily as in a short one.  Candidates are checked on all shingles of the
    whole document.  Items are searched for in blocks of ``ITEM_BLOCK`` per pass,
    so what each task holds of them is bounded.

    Returns ``doc_id``, ``item_id`` and ``containment`` per pair found, repeated
    rows included.  A-Z count as a-z.  Items and texts that are null or have no
    words match nothing.  An item with fewer words than ``shingle`` is found where
    all its words follow each other.
    """
    items = id_and_text(items, item_col, item_text_col)
    texts = id_and_text(docs, id_col, text_col)
    passes = max(1, -(-items.count() // ITEM_BLOCK))
    id_type, item_type = (t.schema["doc_id"].dataType.simpleString() for t in (texts, items))
    found = []
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(passes)) == number).toArrow()
        sets = list(shingle_sets(block["text"], shingle))
        words = np.concatenate([np.zeros(0, int), *[part.counts() for part in blocks(block["text"], lower=True)]])
        index = ItemIndex([own if n >= shingle else own[:0] for own, n in zip(sets, words)])
        short = ShortItems(sets, words, shingle)
        names = block["doc_id"].combine_chunks()
        found.append(texts.mapInArrow(_search(index, short, names, shingle, share),
                                      f"doc_id {id_type}, item_id {item_type}, containment double"))
    return reduce(DataFrame.unionAll, found)
