"""Late-delivery model: split, preprocessing, training artefacts and scoring rules."""

import math
import shutil

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from mercato.modeling import preprocess as pp
from mercato.modeling import train as training
from mercato.modeling.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from mercato.modeling.split import stratified_split
from mercato.plans import model as m
from tests.frames import assert_same, duck


def test_split_sizes_exact_and_stable(spark, sf001):
    assert_same(m.model_split(spark, sf001), duck(sf001), m.MODEL_SPLIT_SQL)
    df = spark.createDataFrame([(f"o{i:04d}", int(i % 7 == 0)) for i in range(503)], "order_id string, label int")
    a = {r["order_id"]: r["is_test"] for r in stratified_split(df).collect()}
    b = {r["order_id"]: r["is_test"] for r in stratified_split(df.repartition(5)).collect()}
    assert a == b
    for label in (0, 1):
        ids = [i for i in range(503) if int(i % 7 == 0) == label]
        assert sum(a[f"o{i:04d}"] for i in ids) == math.floor(len(ids) * 20 / 100)


def test_features_one_row_per_delivered_order(spark, sf001):
    feats = m.model_features(spark, sf001)
    assert feats.columns == ["order_id", "label", *FEATURES]
    delivered = spark.read.parquet(f"{sf001}/order_headers.parquet").filter("order_status = 'delivered'").count()
    assert feats.count() == delivered == feats.select("order_id").distinct().count()


def test_unseen_and_null_categories_become_zero_vectors(spark):
    cols = ", ".join([f"{c} double" for c in NUMERIC_FEATURES] + [f"{c} string" for c in CATEGORICAL_FEATURES])
    nums = [float(i) for i in range(len(NUMERIC_FEATURES))]
    train = spark.createDataFrame([tuple(nums) + ("A", "X", "toys"), tuple(nums) + ("B", "X", "toys"),
                                   tuple(nums) + ("A", None, "games")], cols)
    prep = pp.fit_prep(train)
    assert prep.modes["customer_state"] == "A" and prep.modes["seller_state"] == "X"
    model = pp.fit_prep_model(train, prep)
    probe = spark.createDataFrame([tuple(nums) + ("ZZ", "X", "toys")], cols)
    vec = model.transform(probe).select(vector_to_array(pp.FEATURES_VECTOR).alias("v")).first()["v"]
    names = pp.vector_feature_names(model)
    assert len(vec) == len(names)
    state_slots = [v for n, v in zip(names, vec) if n.startswith("customer_state_")]
    assert state_slots and all(v == 0.0 for v in state_slots)
    # Constant numeric columns (zero spread) are scaled by 1, not divided by zero.
    assert all(v == 0.0 for v in vec[: len(NUMERIC_FEATURES)])


def test_learners_get_even_parts_of_bounded_size(spark, tmp_path):
    spark.range(5000).selectExpr("concat('o', id) AS order_id").coalesce(1).write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    cores = spark.sparkContext.defaultParallelism
    assert training.in_even_parts(stored, 5000).collect() == stored.collect()
    assert training.in_even_parts(stored, 5000, task_rows=4999).rdd.getNumPartitions() == max(2, cores)
    dealt = training.in_even_parts(stored, 5000, task_rows=100).withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in dealt.groupBy("part").count().collect()]
    assert sum(sizes) == 5000 and len(sizes) == max(50, cores) and max(sizes) < 200
    again = training.in_even_parts(stored.repartition(7), 5000, task_rows=100).withColumn("part", F.spark_partition_id())
    assert dealt.collect() == again.collect()


@pytest.mark.parametrize("job", ["feature_medians", "feature_scaling_stats", "feature_category_modes", "feature_onehot_index"])
def test_preprocessing_is_reported_without_training(spark, sf0001, tmp_path, monkeypatch, job):
    source = f"{tmp_path}/market"
    shutil.copytree(sf0001, source)

    def train(*_):
        raise AssertionError("no model is needed")
    monkeypatch.setattr(training, "train_late_risk", train)
    found = getattr(m, job)(spark, source).collect()
    monkeypatch.undo()
    assert found and found == getattr(m, job)(spark, source).collect()


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    return m.late_risk_model_train(spark, sf0001).first(), sf0001


def test_training_metrics_row(spark, trained):
    metrics, _ = trained
    assert metrics["model_selected"] in ("RandomForest", "LogisticRegression")
    assert metrics["selected_auc"] == max(metrics["rf_auc"], metrics["logit_auc"])
    assert (metrics["model_selected"] == "RandomForest") == (metrics["rf_auc"] >= metrics["logit_auc"])
    assert 0.0 <= metrics["selected_auc"] <= 1.0
    assert 0.2 <= metrics["optimal_threshold"] <= 0.81


def test_scores_and_derived_tables(spark, trained):
    metrics, src = trained
    scores = m.score_delivered_orders(spark, src)
    delivered = spark.read.parquet(f"{src}/order_headers.parquet").filter("order_status = 'delivered'").count()
    assert scores.count() == delivered
    bad = scores.filter((F.col("late_risk_score") < 0) | (F.col("late_risk_score") > 1)
                        | ((F.col("late_risk_score") >= metrics["optimal_threshold"]).cast("int")
                           != F.col("late_risk_flag"))).count()
    assert bad == 0
    sweep = m.threshold_sweep(spark, src).collect()
    assert len(sweep) == 62 and len({r["tp"] + r["fn"] for r in sweep}) == 1
    best = m.best_threshold(spark, src).first()
    assert best["threshold"] == metrics["optimal_threshold"]
    assert sum(r["orders"] for r in m.risk_band_counts(spark, src).collect()) == delivered
    assert sum(r["orders"] for r in m.late_confusion_matrix(spark, src).collect()) == delivered
    held_out = scores.filter("is_test = 1")
    calib = m.model_calibration(spark, src).collect()
    assert [r["band_order"] for r in calib] == [1, 2, 3, 4, 5]
    assert sum(r["orders"] for r in calib) == held_out.count()
    late = sum(r["orders"] * r["observed_rate"] for r in calib if r["orders"])
    assert late == pytest.approx(held_out.filter("late_delivery = 1").count())
    auc = {r["model"]: r for r in m.model_auc(spark, src).collect()}
    assert auc["RandomForest"]["auc"] == pytest.approx(metrics["rf_auc"])
    assert sum(r["selected"] for r in auc.values()) == 1
    queue = m.sla_risk_queue(spark, src).collect()
    assert [r["queue_rank"] for r in queue] == list(range(1, len(queue) + 1))
    assert len(queue) == scores.filter("late_risk_flag = 1").count()
    facts = m.mart_fact_risk_scores(spark, src)
    assert facts.filter("risk_score < 0 OR risk_score > 100").count() == 0
    imp = m.feature_importance(spark, src).collect()
    if metrics["model_selected"] == "RandomForest":
        assert 0 < len(imp) <= 20 and [r["rank"] for r in imp] == list(range(1, len(imp) + 1))
    else:
        assert imp == []


def test_preprocessing_tables_from_training_rows(spark, trained):
    _, src = trained
    med = m.feature_medians(spark, src).collect()
    assert {r["feature"] for r in med} == set(NUMERIC_FEATURES)
    scaling = m.feature_scaling_stats(spark, src).collect()
    assert all(r["std"] is None or r["std"] >= 0 for r in scaling)
    modes = m.feature_category_modes(spark, src).collect()
    assert {r["feature"] for r in modes} == set(CATEGORICAL_FEATURES)
    idx = m.feature_onehot_index(spark, src).collect()
    for c in CATEGORICAL_FEATURES:
        got = [r["index"] for r in idx if r["feature"] == c]
        assert got == list(range(len(got)))
