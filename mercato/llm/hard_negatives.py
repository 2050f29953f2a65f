"""Hard negatives of embeddings, found with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace

# Rows that the codebooks are fitted on.
SAMPLE_ROWS = 4096
# Centres per half of the vector; their pairs are the cells of an index.
CENTRES = 6
# Rows that one index covers, and anchors that are sent to all rows at a time.
INDEX_ROWS, ANCHOR_BLOCK = 16_384, 4096
CANDIDATES = "anchor_id long, positive_id long, other_id long, positive_score long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("other_id", pa.int64()),
                   ("positive_score", pa.int64()), ("score", pa.int64())])


def _codebook(half: np.ndarray, centres: int, rounds: int = 8) -> np.ndarray:
    """Centres of one half of the sampled vectors (Lloyd's algorithm from evenly spaced rows)."""
    book = half[np.linspace(0, len(half) - 1, centres).astype(int)].astype(float)
    for _ in range(rounds):
        nearest = _nearest(half, book)
        size = np.bincount(nearest, minlength=centres)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, half)
        book[size > 0] = sums[size > 0] / size[size > 0, None]
    return book


def _nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book ** 2).sum(1) - 2 * half @ book.T, axis=1)


class MultiIndex:
    """Rows in the cells that two codebooks form, one for each half of the vector."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        cut = vectors.shape[1] // 2
        self.books, centres = books, len(books[0])
        halves = vectors[:, :cut], vectors[:, cut:]
        codes = [_nearest(half, book) for half, book in zip(halves, self.books)]
        # The radius of a half-cell bounds how far its rows lie from its centre.
        self.radii = [np.zeros(centres), np.zeros(centres)]
        for half, book, code, radius in zip(halves, self.books, codes, self.radii):
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(1)))
        cell = codes[0] * centres + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(centres ** 2 + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Non-empty cells with a bound on the scores inside, highest bound first.

        The bound of a cell is the sum of one bound for each half.  Both lists of
        half-bounds are sorted, and a heap walks their sums like a multi-way merge.
        """
        cut, ranked = len(self.books[0][0]), []
        for half, book, radius in zip((anchor[:cut], anchor[cut:]), self.books, self.radii):
            bound = book @ half + np.sqrt(half @ half) * radius
            order = np.argsort(-bound)
            ranked.append((bound[order].tolist(), order.tolist()))
        (first, codes), (second, others) = ranked
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            at = codes[i] * len(codes) + others[j]
            if self.starts[at] < self.starts[at + 1]:
                # Rounding must not exclude a row that just reaches the bound.
                yield -bound + 1e-9 * abs(bound) + 1e-6, slice(self.starts[at], self.starts[at + 1])
            if j + 1 < len(others):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(codes):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))


class Best:
    """The ``size`` highest scores so far, ties by smaller id."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores = size, np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if self.full:
            near = scores >= self.scores[-1]
            ids, scores = ids[near], scores[near]
        if len(ids):
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
            order = np.lexsort((ids, -scores))[:self.size]
            self.ids, self.scores = ids[order], scores[order]

    @property
    def full(self) -> bool:
        return len(self.ids) == self.size

    def certified(self, bound: float) -> bool:
        """No row with a score of up to ``bound`` can enter any more."""
        return self.full and self.scores[-1] > bound


def _positives(index: MultiIndex, anchor: tuple, limit: int) -> list[tuple]:
    anchor_id, label, vector = anchor
    best = Best(limit)
    for bound, cell in index.cells(vector):
        if best.certified(bound):
            break
        same = np.flatnonzero((index.labels[cell] == label) & (index.ids[cell] != anchor_id))
        best.add(index.ids[cell][same], index.vectors[cell][same] @ vector)
    return [(anchor_id, None, other, None, int(score)) for other, score in zip(best.ids.tolist(), best.scores)]


def _negatives(index: MultiIndex, anchor: tuple, limit: int, percent: int) -> list[tuple]:
    """Per positive the best rows of other labels in the window from ``percent`` of its score up to it."""
    anchor_id, label, vector, positives = anchor
    windows = [(positive, score, Best(limit)) for positive, score in positives if score >= 0]
    todo = windows
    for bound, cell in index.cells(vector):
        todo = [w for w in todo if 100 * bound >= percent * w[1] and not w[2].certified(bound)]
        if not todo:
            break
        scores = index.vectors[cell] @ vector
        near = (index.labels[cell] != label) & (100 * scores >= percent * min(w[1] for w in todo))
        ids, scores = index.ids[cell][near], scores[near]
        for _, score, best in todo if len(ids) else ():
            inside = (percent * score <= 100 * scores) & (scores <= score)
            best.add(ids[inside], scores[inside])
    return [(anchor_id, positive, other, score, int(found)) for positive, score, best in windows
            for other, found in zip(best.ids.tolist(), best.scores)]


def _search(books: list[np.ndarray], anchors: list[tuple], find, *limits: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def answer() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            vectors = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(table.num_rows, -1)
            index = MultiIndex(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors, books)
            found = [row for anchor in anchors for row in find(index, anchor, *limits)]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [()] * 5, FOUND)], schema=FOUND)

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= INDEX_ROWS:
                yield answer()
                held, rows = [], 0
        if rows:
            yield answer()
    return search


def _first(candidates: DataFrame, limit: int, *group: str) -> DataFrame:
    """The best candidates of each group with their rank; every index sends no more than ``limit`` of them."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "other_id")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def _vector(row) -> np.ndarray:
    return np.frombuffer(row["vector"])


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    A component x counts as floor(``scale`` * x), and a score is the integer
    inner product with the anchor.  The ``positives`` best rows with the anchor's
    label are its positives.  A negative's score lies between ``percent`` % of
    the positive's score and that score itself; the ``negatives`` best are
    returned.  Higher scores come first, then smaller ids.

    Anchors are sent in blocks of fixed size to all rows.  There, each task
    indexes its rows: two codebooks, one per half of the vector, form cells, and
    an anchor visits them by falling bound on the score, which is the sum of two
    half-bounds that include the half-cells' radii.  It stops when the bounds
    prove that no unvisited row can enter a window, so results are exact.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id or label, or
    whose vector is null, empty or has a component that is null or not finite,
    take no part; a shorter vector counts as filled up with zeros.  Rows with
    the anchor's id are never its partners; other repeated rows count each time.
    Scores are exact up to 2**53.
    """
    x = F.col("vector")
    whole = F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v.cast("double")).cast("double"))
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = (rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
              .withColumn("vector", whole))
    spark = rows.sparkSession
    with Workspace(spark, "hard-negatives") as work:
        dims = usable.agg(F.max(F.size("vector"))).first()[0] or 1

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = [np.pad(v, (0, dims - len(v))).tobytes() for v in
                           (np.array(v, float) for v in batch["vector"].to_pylist())]
                yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(vectors, pa.binary()), batch["is_anchor"]],
                                      ["vec_id", "label", "vector", "is_anchor"])

        table = work.store(usable.mapInArrow(packed, "vec_id long, label long, vector binary, is_anchor boolean"))
        sample = table.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()
        sample = np.array([_vector(row) for row in sample]).reshape(-1, dims)
        cut, centres = dims // 2, min(CENTRES, len(sample))
        books = [_codebook(half, centres) for half in (sample[:, :cut], sample[:, cut:])] if centres else []
        data = table.drop("is_anchor").coalesce(-(-max(table.count(), 1) // INDEX_ROWS))
        asked = table.where("is_anchor").select("vec_id", "label", "vector").dropDuplicates(["vec_id"])
        blocks = -(-asked.count() // ANCHOR_BLOCK)
        found = [work.store(spark.createDataFrame([], RESULT))]
        for block in range(blocks):
            own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
            asking = {row["vec_id"]: (row["vec_id"], row["label"], _vector(row)) for row in own}
            near = data.mapInArrow(_search(books, list(asking.values()), _positives, positives), CANDIDATES)
            partners = defaultdict(list)
            for row in _first(near, positives, "anchor_id").collect():
                partners[row["anchor_id"]].append((row["other_id"], row["score"]))
            asking = [(*asking[anchor], nearest) for anchor, nearest in partners.items()]
            others = data.mapInArrow(_search(books, asking, _negatives, negatives, percent), CANDIDATES)
            found.append(work.store(_first(others, negatives, "anchor_id", "positive_id").select(
                "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))))
        return work.keep(reduce(DataFrame.unionAll, found))
