"""Mined negatives against scores of all pairs, on rows with clusters, copies and gaps."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, vector string"


def by_all_pairs(rows, positives, negatives, percent):
    rows = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, label, v, _ in rows
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, own, a in rows:
        if anchor % 10:
            continue
        ranked = sorted((-int(v @ a), i, label) for i, label, v in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:positives]:
            window = [r for r in ranked if r[2] != own and percent * -score <= 100 * -r[0] <= 100 * -score]
            found += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(window[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("index_rows", [64, 16_384])
def test_equals_all_pairs(spark, monkeypatch, index_rows):
    monkeypatch.setattr(hn, "INDEX_ROWS", index_rows)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 8] + 0.1 * rng.normal(size=6)).tolist(), "x") for i in range(600)]
    rows[40:80] = [(i, i % 3, rows[40][2], "x") for i in range(40, 80)]  # one vector with many copies
    rows += [(600, None, rows[0][2], "x"), (610, 1, None, "x"), (620, 1, [], "x"), (630, 1, [float("nan")] * 6, "x"),
             (640, 1, [None] * 6, "x"), (650, 1, [float("-inf")] * 6, "x")]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 4, 3, 70)
    want = by_all_pairs(rows, 4, 3, 70)
    assert len(want) > 300 and sorted(tuple(r) for r in found.collect()) == want


def test_cells_come_in_falling_order_and_hold_their_bounds():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(500, 8))
    books = [hn._codebook(half, 5) for half in (vectors[:, :4], vectors[:, 4:])]
    index = hn.MultiIndex(np.arange(500), np.zeros(500), vectors, books)
    anchor = rng.normal(size=8)
    visited = list(index.cells(anchor))
    assert sum(cell.stop - cell.start for _, cell in visited) == 500
    assert [b for b, _ in visited] == sorted((b for b, _ in visited), reverse=True)
    assert all((index.vectors[cell] @ anchor).max() <= bound for bound, cell in visited)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0], "x")], [(0, None, None, None)], [(0, 1, [1.0], "x"), (0, 1, [1.0, 2.0], "x")]])
def test_no_partners(spark, rows):
    assert hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect() == []
