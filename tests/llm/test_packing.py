"""Best fit over lengths, and merge rounds that stall, against packing item by item and the least possible."""

import random
from collections import Counter

import numpy as np

from mercato.llm import packing


def least_bins(lengths, size):
    """The least number of bins, by trying every place for every item."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + lengths[i] <= size:
                place(i + 1, [*bins[:b], bins[b] + lengths[i], *bins[b + 1:]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


def test_best_fit_is_near_the_least():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 8))]
        found = packing.best_fit(np.array(lengths), 20)[0].max() + 1
        assert found <= 11 / 9 * least_bins(lengths, 20) + 6 / 9


def test_best_fit_by_counts():
    rng = random.Random(2)
    for _ in range(300):
        size = rng.randint(1, 40)
        lengths = sorted((rng.randint(1, size) for _ in range(rng.randint(1, 120))), reverse=True)
        runs = packing.best_fit_counts(Counter(lengths), size)
        run = runs[np.searchsorted(runs[:, 0], np.arange(len(lengths)), "right") - 1]
        bins = run[:, 1] + np.arange(len(lengths)) - run[:, 0]
        for b in range(bins.max() + 1):
            inside = sorted((run[i, 2], lengths[i]) for i in np.flatnonzero(bins == b))
            ends = np.cumsum([length for _, length in inside])
            assert [at for at, _ in inside] == [0, *ends[:-1]] and ends[-1] <= size
        assert bins.max() + 1 <= 1.1 * (packing.best_fit(np.array(lengths), size)[0].max() + 1)


def test_all_underfull_bins_meet_when_groups_stall(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BINS", 10)
    monkeypatch.setattr(packing, "LEAST_GAIN", 0.9)
    rng = random.Random(3)
    lengths = [rng.choice([55, 45, 30, 60]) for _ in range(400)]
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long").repartition(40).checkpoint()
    rows = packing.pack_sequences(items, 100).collect()
    assert sorted(r["item"] for r in rows) == list(range(400))
    for sequence in {r["sequence_id"] for r in rows}:
        inside = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        ends = np.cumsum([length for _, length in inside])
        assert [at for at, _ in inside] == [0, *ends[:-1]] and ends[-1] <= 100
    whole = packing.best_fit(np.array(lengths), 100)[0].max() + 1
    assert len({r["sequence_id"] for r in rows}) <= 1.1 * whole
