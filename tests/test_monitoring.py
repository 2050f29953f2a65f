"""Checks of the late-risk model against counting by hand."""

import os
import random
import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from mercato.modeling.split import time_split
from mercato.operators.evaluation import exact_auc, grouped_auc
from mercato.plans import model


def pair_auc(rows):
    late, rest = ([s for s, y in rows if y == want] for want in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in late for b in rest)
    return wins / (len(late) * len(rest)) if late and rest else None


def test_grouped_auc_counts_pairs(spark):
    rng = random.Random(2)
    rows = [(g, rng.randrange(12) / 10, int(rng.random() < 0.3)) for g in "abcd" for _ in range(150)]
    rows += [("only late", 0.5, 1), ("only on time", 0.5, 0)]
    scored = spark.createDataFrame(rows, "g string, score double, label int")
    found = {r["g"]: r["auc"] for r in grouped_auc(scored, "g").collect()}
    want = {g: pair_auc([(s, y) for h, s, y in rows if h == g]) for g in found}
    assert len(found) == 6 and found == pytest.approx(want)
    assert exact_auc(scored.where("g = 'a'")).first()["auc"] == pytest.approx(want["a"])


def test_time_split(spark):
    start = datetime(2022, 1, 1)
    rows = [(f"o{i:02d}", start + timedelta(days=(i * 7 % 29) // 2)) for i in range(29)]
    found = time_split(spark.createDataFrame(rows, "order_id string, at timestamp_ntz"), "at").where("is_past = 1").collect()
    assert sorted(r["order_id"] for r in found) == sorted(r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]))[:23])


def least_squares_rising(pairs):
    """Isotonic regression by pooling neighbours: score -> value."""
    blocks = []
    for score in sorted({s for s, _ in pairs}):
        own = [y for s, y in pairs if s == score]
        blocks.append([sum(own), len(own), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, size, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + size, blocks[-1][2] + scores]
    return {s: total / size for total, size, scores in blocks for s in scores}


def test_unchanged_tables_are_scored_once(spark, sf0001, tmp_path):
    source = str(tmp_path / "tables")
    shutil.copytree(sf0001, source)
    root = model.load_run(spark, source).path("scores")
    first = model.score_delivered_orders(spark, source).count()
    model.risk_band_counts(spark, source).collect()
    assert len(os.listdir(root)) == 1
    orders = f"{source}/order_headers.parquet"
    part = pq.read_table(orders).slice(0, 100)
    os.chmod(orders, 0o644)
    pq.write_table(part, orders)
    assert model.score_delivered_orders(spark, source).count() < first and len(os.listdir(root)) == 2
