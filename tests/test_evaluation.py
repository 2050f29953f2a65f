"""Score evaluation against brute-force computations on small made-up scores."""

import random

import pytest

from mercato.operators import evaluation as ev
from mercato.operators.prefix import rank_desc, running_totals
from mercato.operators.stats import exact_quantiles, grouped_quantiles


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label int")


def _random_rows(seed, n=60):
    rng = random.Random(seed)
    # Scores on a coarse grid so that ties occur; made up for the test.
    return [(rng.choice([i / 20 for i in range(21)]), rng.randint(0, 1)) for _ in range(n)]


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_matches_pair_count(spark, seed):
    rows = _random_rows(seed)
    got = ev.exact_auc(_scored(spark, rows)).first()["auc"]
    assert got == pytest.approx(brute_auc(rows), abs=1e-12)


def test_auc_null_when_one_class(spark):
    assert ev.exact_auc(_scored(spark, [(0.1, 1), (0.4, 1)])).first()["auc"] is None


def test_roc_and_pr_points(spark):
    rows = _random_rows(7)
    pos = sum(y for _, y in rows)
    neg = len(rows) - pos
    scores = sorted({s for s, _ in rows}, reverse=True)
    roc = ev.roc_curve(_scored(spark, rows)).collect()
    assert (roc[0]["point_order"], roc[0]["fpr"], roc[0]["tpr"]) == (0, 0.0, 0.0)
    assert [r["score"] for r in roc[1:]] == scores
    for r in roc[1:]:
        s = r["score"]
        assert r["tpr"] == pytest.approx(sum(1 for x, y in rows if x >= s and y == 1) / pos)
        assert r["fpr"] == pytest.approx(sum(1 for x, y in rows if x >= s and y == 0) / neg)
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)
    pr = ev.pr_curve(_scored(spark, rows)).collect()
    assert [r["point_order"] for r in pr] == list(range(len(scores) + 1))
    for r, s in zip(pr, scores):
        above = [(x, y) for x, y in rows if x >= s]
        assert r["precision"] == pytest.approx(sum(y for _, y in above) / len(above))
        assert r["recall"] == pytest.approx(sum(y for _, y in above) / pos)
    assert (pr[-1]["score"], pr[-1]["recall"], pr[-1]["precision"]) == (None, 0.0, 1.0)


def test_threshold_sweep_brute_force(spark):
    rng = random.Random(11)
    # Scores exactly on and next to the thresholds, made up for the test.
    rows = [(round(rng.choice([0.2, 0.29, 0.3, 0.5, 0.81, 0.8099999, 0.19, 0.57, 1.0, 0.0]), 7),
             rng.randint(0, 1)) for _ in range(80)]
    out = ev.threshold_sweep(_scored(spark, rows)).collect()
    assert len(out) == 62
    for i, r in enumerate(out):
        t = (20 + i) / 100.0
        assert r["threshold"] == t
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        fn = sum(1 for s, y in rows if s < t and y == 1)
        assert (r["tp"], r["fp"], r["fn"]) == (tp, fp, fn)
        assert r["precision"] == pytest.approx(tp / max(tp + fp, 1))
        assert r["recall"] == pytest.approx(tp / max(tp + fn, 1))
        assert r["business_score"] == 5 * tp - fp - 3 * fn
    best = ev.best_threshold(ev.threshold_sweep(_scored(spark, rows))).first()
    top = max(out, key=lambda r: (r["business_score"], -r["threshold"]))
    assert best["threshold"] == top["threshold"]


def test_risk_bands_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.2,), (0.2001,), (0.4,), (0.6,), (0.8,), (0.81,), (1.0,)],
                               "late_risk_score double")
    got = {r["risk_band"]: r["orders"] for r in ev.risk_band_counts(df).collect()}
    assert got == {"Very Low": 2, "Low": 2, "Medium": 1, "High": 1, "Very High": 2}


def test_confusion_matrix_keeps_empty_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "late_delivery int, late_risk_flag int")
    got = [(r["actual"], r["predicted"], r["orders"]) for r in ev.confusion_matrix(df).collect()]
    assert got == [(0, 0, 0), (0, 1, 1), (1, 0, 0), (1, 1, 2)]


def test_running_totals_match_sequential_sum(spark):
    rows = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, w long")
    from pyspark.sql import functions as F
    got = {r["k"]: r["w_cum"] for r in running_totals(df, [F.desc("k")], ["w"], partitions=7).collect()}
    acc = 0
    for k, w in sorted(rows, reverse=True):
        acc += w
        assert got[k] == acc


def test_rank_desc_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 7.0), ("c", 5.0), ("d", None), ("e", 1.0)], "s string, v double")
    got = {r["s"]: r["r"] for r in rank_desc(df, "v", "r").collect()}
    assert got == {"b": 1, "a": 2, "c": 2, "e": 4, "d": 5}


def test_quantiles_match_linear_interpolation(spark):
    import numpy as np
    rng = random.Random(5)
    vals = [rng.randint(0, 30) / 2 for _ in range(101)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75]).first()
    clean = [v for v in vals if v is not None]
    for i, p in enumerate([0.25, 0.5, 0.75]):
        assert q[f"q{i}"] == pytest.approx(float(np.quantile(clean, p)))
    long = spark.createDataFrame([("a", v) for v in clean] + [("b", 1.0), ("b", 4.0)], "g string, v double")
    got = {r["g"]: r["q0"] for r in grouped_quantiles(long, "g", "v", [0.5]).collect()}
    assert got["a"] == pytest.approx(float(np.median(clean)))
    assert got["b"] == pytest.approx(2.5)


def test_running_totals_over_shuffled_input_match_sequential_sum(spark):
    # Enough distinct keys behind a shuffle that the range bounds come from a
    # sample of rows whose order varies from run to run.
    from pyspark.sql import functions as F
    n = 60_000
    base = spark.range(n * 3).select((F.col("id") % n).alias("k"), (F.col("id") % 7).alias("w"))
    counts = base.groupBy("k").agg(F.sum("w").alias("w"))
    expected = {}
    acc = 0
    weights = {}
    for i in range(n * 3):
        weights[i % n] = weights.get(i % n, 0) + i % 7
    for k in sorted(weights):
        acc += weights[k]
        expected[k] = acc
    want = spark.createDataFrame(sorted(expected.items()), "k long, want long")
    for _ in range(3):
        got = running_totals(counts, [F.asc("k")], ["w"], partitions=8).join(want, "k", "full")
        assert got.filter(~F.col("w_cum").eqNullSafe(F.col("want"))).count() == 0


def test_exact_auc_is_repeatable_on_many_distinct_scores(spark):
    from pyspark.sql import functions as F
    rows = 40_000
    scored = (spark.range(rows).repartition(8)
              .select(F.rand(3).alias("score"), (F.rand(5) < 0.3).cast("int").alias("label")))
    pdf = scored.toPandas()
    r = pdf["score"].rank()
    pos = int((pdf["label"] == 1).sum())
    neg = len(pdf) - pos
    brute = (r[pdf["label"] == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    stored = spark.createDataFrame(pdf).repartition(8)
    for _ in range(3):
        assert ev.exact_auc(stored, "score", "label").first()["auc"] == pytest.approx(brute, abs=1e-12)


def test_calibration_table_matches_brute_force(spark):
    # Made-up scores: band edges, a null score, a null outcome and an empty band (0.6, 0.8].
    rows = [(0.05, 0), (0.2, 1), (0.21, 0), (0.39, 1), (0.4, 0), (0.55, 1), (0.55, 1),
            (0.81, 1), (1.0, 0), (None, 1), (0.3, None)]
    df = spark.createDataFrame(rows, "late_risk_score double, late_delivery int")
    got = {r["risk_band"]: r for r in ev.calibration_table(df).collect()}
    assert [r["band_order"] for r in ev.calibration_table(df).collect()] == [1, 2, 3, 4, 5]
    bands = {"Very Low": (0.0, 0.2), "Low": (0.2, 0.4), "Medium": (0.4, 0.6), "High": (0.6, 0.8),
             "Very High": (0.8, 1.0)}
    for name, (lo, hi) in bands.items():
        inside = [(s, y) for s, y in rows if s is not None and y is not None
                  and (s >= lo if name == "Very Low" else s > lo) and s <= hi]
        r = got[name]
        assert r["orders"] == len(inside)
        if not inside:
            assert r["mean_predicted"] is None and r["observed_rate"] is None and r["gap"] is None
            continue
        mean_p = sum(s for s, _ in inside) / len(inside)
        rate = sum(y for _, y in inside) / len(inside)
        assert r["mean_predicted"] == pytest.approx(mean_p)
        assert r["observed_rate"] == pytest.approx(rate)
        assert r["gap"] == pytest.approx(rate - mean_p)
