"""Training, selection, threshold tuning and scoring of the late-delivery model.

``train_late_risk`` runs the whole training job and stores every artefact
below one folder (a "run"); ``load_run`` returns the stored run, training
first when there is none.  Scoring, curves and reports then use the stored
artefacts instead of training again.
"""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.modeling import preprocess as pp
from mercato.modeling.features import (CATEGORICAL_FEATURES, FEATURE_TABLES, LABEL, NUMERIC_FEATURES, delivered_labels,
                                      feature_table)
from mercato.modeling.split import stratified_split
from mercato.operators.evaluation import best_threshold, exact_auc, threshold_sweep
from mercato.sources import files
from mercato.sources.sinks import output_dir, write_json_document, write_table
from mercato.sources.tables import read_tables, table_path

# Forest settings.  Keeping each row's node id cached (checkpointed every 10
# levels below the shared work folder) and giving each pass more memory for
# node statistics means fewer, cheaper passes over the training rows.
RF_PARAMS = dict(numTrees=250, maxDepth=12, minInstancesPerNode=3, featureSubsetStrategy="sqrt",
                 seed=42, subsamplingRate=1.0, maxBins=32, cacheNodeIds=True, checkpointInterval=10,
                 maxMemoryInMB=1024)
# Rows that a task of the learners takes: a forest of 250 trees keeps 4 to 5 kB of each.
TASK_ROWS = 100_000
LOGIT_MAX_ITER = 1000
CURRENT_RUN = "_CURRENT"
PREPARED = "_PREPARED"
FOREST = "RandomForest"

log = logging.getLogger(__name__)


@contextmanager
def _step(name: str):
    start = time.perf_counter()
    yield
    log.info("late-risk training: %s took %.2fs", name, time.perf_counter() - start)


@dataclass
class Run:
    root: str
    metrics: dict

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"


def run_root(spark: SparkSession, source_dir: str) -> str:
    return output_dir(spark, source_dir, "late_risk")


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """The model's probability of the positive class as ``score``."""
    out = model.transform(df)
    # A model fitted on on-time orders only knows no second class.
    return out.withColumn("score", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))


def balanced_weights(train: DataFrame) -> DataFrame:
    """weight = n / (2 * n_class): both classes carry the same total weight."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_nc"))
    n = counts.select(F.sum("_nc")).scalar()
    return (train.join(F.broadcast(counts), LABEL)  # one row per class
            .withColumn("class_weight", (n / (2.0 * F.col("_nc"))).cast("double")).drop("_nc"))


def fit_forest(matrix: DataFrame) -> RandomForestClassificationModel:
    """The forest on stored rows of features, label and ``class_weight``."""
    return RandomForestClassifier(labelCol=LABEL, featuresCol=pp.FEATURES_VECTOR, weightCol="class_weight",
                                  **RF_PARAMS).fit(matrix)


def fit_logit(matrix: DataFrame, rows: int) -> LogisticRegressionModel:
    """The class-balanced logistic regression on ``rows`` stored rows.

    A penalty of C = 1 on a weighted sum of losses equals ``regParam`` = 1 / sum(weights)
    on their weighted mean, and balanced weights sum to the number of rows.
    """
    return LogisticRegression(labelCol=LABEL, featuresCol=pp.FEATURES_VECTOR, weightCol="class_weight",
                              maxIter=LOGIT_MAX_ITER, regParam=1.0 / max(rows, 1),
                              elasticNetParam=0.0, standardization=False).fit(matrix)


def in_even_parts(stored: DataFrame, rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` stored rows in parts of about ``task_rows``, and at least one part for every core; as stored if one task can take all.

    Files are small beside what a learner keeps of their rows, so the parts in which
    Spark reads files would be few and would grow with the table.  A part's rows and
    their order follow from ``order_id``, and so do the forest's samples.
    """
    if rows <= task_rows:
        return stored
    parts = max(stored.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / task_rows))
    return stored.repartition(parts, "order_id").sortWithinPartitions("order_id")


def training_matrix(prep_model: PipelineModel, train: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Store what the learners read (the assembled vector, the label and the class weight); the rows and their number."""
    weighted = balanced_weights(prep_model.transform(train))
    write_table(weighted.select("order_id", LABEL, "class_weight", pp.FEATURES_VECTOR), path)
    stored = train.sparkSession.read.parquet(path)
    rows = stored.count()
    return in_even_parts(stored, rows), rows


def fit_again(name: str, train: DataFrame, path: str) -> PipelineModel:
    """A model of the kind ``name`` on other training rows, its preprocessing included; ``path`` holds its matrix."""
    prep_model = pp.fit_prep_model(train, pp.fit_prep(train))
    matrix, rows = training_matrix(prep_model, train, path)
    classifier = fit_forest(matrix) if name == FOREST else fit_logit(matrix, rows)
    return PipelineModel(stages=prep_model.stages + [classifier])


def prepare_training(spark: SparkSession, source_dir: str, root: str) -> tuple[DataFrame, pp.FittedPrep]:
    """Store below ``root`` the features with split membership and the fill and scale values fitted on training rows."""
    t = read_tables(spark, source_dir)
    # The split needs only ids and labels of delivered orders, read from the
    # order headers; it is stored, then joined to the features, and the
    # features with split membership are stored once: every later pass reads
    # the files instead of recomputing the joins.
    with _step("split"):
        write_table(stratified_split(delivered_labels(t.order_headers)), f"{root}/split")
    split = spark.read.parquet(f"{root}/split")
    with _step("features"):
        write_table(feature_table(t).join(split.select("order_id", "is_test"), "order_id"), f"{root}/features")
    table = spark.read.parquet(f"{root}/features")
    with _step("preprocessing fit"):
        prep = pp.fit_prep(table.filter(F.col("is_test") == 0))
        # The fitted values are a few numbers per feature: store them as collected.
        for part, df in pp.prep_tables(spark, prep).items():
            write_table(df, f"{root}/prep/{part}")
    return table, prep


def train_late_risk(spark: SparkSession, source_dir: str) -> Run:
    """Fit both classifiers, pick the better by exact test AUC, tune the threshold, store all.

    Every run has a folder of its own.  The marker that names the current run
    is switched last, so a run that breaks off leaves the previous one in use.
    """
    root = f"{run_root(spark, source_dir)}/run-{uuid.uuid4().hex}"
    table, prep = prepare_training(spark, source_dir, root)
    train = table.filter(F.col("is_test") == 0)
    test = table.filter(F.col("is_test") == 1)
    with _step("encoding fit"):
        prep_model = pp.fit_prep_model(train, prep)

    with _step("training matrix"):
        matrix, n_train = training_matrix(prep_model, train, f"{root}/train_matrix")
    with _step("random forest"):
        rf = fit_forest(matrix)
    with _step("logistic regression"):
        logit = fit_logit(matrix, n_train)

    rf_model = PipelineModel(stages=prep_model.stages + [rf])
    logit_model = PipelineModel(stages=prep_model.stages + [logit])
    test_scores = (predict(rf_model, test).select("order_id", LABEL, F.col("score").alias("rf_score"))
                   .join(predict(logit_model, test).select("order_id", F.col("score").alias("logit_score")),
                         "order_id"))
    with _step("test scores"):
        write_table(test_scores, f"{root}/test_scores")
    test_scores = spark.read.parquet(f"{root}/test_scores")

    with _step("auc"):
        rf_auc = exact_auc(test_scores, "rf_score", LABEL).first()["auc"]
        logit_auc = exact_auc(test_scores, "logit_score", LABEL).first()["auc"]
    use_rf = (rf_auc if rf_auc is not None else -1.0) >= (logit_auc if logit_auc is not None else -1.0)
    selected, name = (rf_model, FOREST) if use_rf else (logit_model, "LogisticRegression")
    score_col = "rf_score" if use_rf else "logit_score"
    with _step("save model"):
        selected.write().overwrite().save(f"{root}/model")

    sweep = threshold_sweep(test_scores, score_col, LABEL)
    with _step("threshold sweep"):
        write_table(sweep, f"{root}/thresholds")
    sweep = spark.read.parquet(f"{root}/thresholds")
    best = best_threshold(sweep).first()

    names = pp.vector_feature_names(prep_model)
    if use_rf:
        imp = rf.featureImportances.toArray().tolist()
        rows = [(n, float(v)) for n, v in zip(names, imp)]
    else:
        rows = []
    imp_df = spark.createDataFrame(rows, "feature string, importance double")
    write_table(imp_df, f"{root}/importance")

    metrics = {
        "model_selected": name,
        "rf_auc": rf_auc,
        "logit_auc": logit_auc,
        "selected_auc": max(x for x in (rf_auc, logit_auc) if x is not None) if (rf_auc or logit_auc) else None,
        "optimal_threshold": best["threshold"],
        "optimal_precision": best["precision"],
        "optimal_recall": best["recall"],
    }
    write_json_document(metrics_frame(spark, metrics), f"{root}/metrics.json")

    files.write_text(spark, f"{run_root(spark, source_dir)}/{CURRENT_RUN}", json.dumps({"root": root, "metrics": metrics}))
    return Run(root, metrics)


METRICS_SCHEMA = ("model_selected string, rf_auc double, logit_auc double, selected_auc double, "
                  "optimal_threshold double, optimal_precision double, optimal_recall double")
METRIC_KEYS = ("model_selected", "rf_auc", "logit_auc", "selected_auc", "optimal_threshold",
               "optimal_precision", "optimal_recall")


def metrics_frame(spark: SparkSession, metrics: dict) -> DataFrame:
    return spark.createDataFrame([tuple(metrics[k] for k in METRIC_KEYS)], METRICS_SCHEMA)


def load_run(spark: SparkSession, source_dir: str) -> Run:
    """The stored run of this folder; trains only if there is none yet.

    New input files do not start a training: ``train_late_risk`` replaces the run.
    """
    text = files.read_text(spark, f"{run_root(spark, source_dir)}/{CURRENT_RUN}")
    return Run(**json.loads(text)) if text else train_late_risk(spark, source_dir)


def load_preparation(spark: SparkSession, source_dir: str) -> str:
    """The folder with the features and the fitted fill and scale values of the stored run.

    No classifier takes part in them, so where there is no run yet, they are
    prepared from the tables as they are now and nothing is trained.
    """
    text = files.read_text(spark, f"{run_root(spark, source_dir)}/{CURRENT_RUN}")
    if text:
        return json.loads(text)["root"]
    state = files.fingerprint(spark, [table_path(source_dir, name) for name in FEATURE_TABLES])
    root = f"{run_root(spark, source_dir)}/prepared-{state}"
    if not files.exists(spark, f"{root}/{PREPARED}"):
        prepare_training(spark, source_dir, root)
        files.write_text(spark, f"{root}/{PREPARED}", state)
    return root


def load_model(run: Run) -> PipelineModel:
    return PipelineModel.load(run.path("model"))


def score_frame(model: PipelineModel, features: DataFrame, threshold: float, *more: Column) -> DataFrame:
    """Score feature rows with a stored model and flag those at or above ``threshold``; keep the columns ``more``."""
    return predict(model, features).select(
        "order_id", *more, F.col("score").alias("late_risk_score"),
        (F.col("score") >= F.lit(threshold)).cast("int").alias("late_risk_flag"))


__all__ = ["CATEGORICAL_FEATURES", "NUMERIC_FEATURES", "Run", "load_model", "load_preparation", "load_run",
           "metrics_frame", "score_frame", "train_late_risk"]
