"""Jobs of the late-delivery risk model.

``late_risk_model_train`` trains and stores a run; the other jobs read the
stored run of the same input folder and train first only when there is none.
Jobs that report on the preprocessing alone never train.
Orders are scored as the tables are now, with the stored model and threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.modeling.features import CATEGORICAL_FEATURES, LABEL, delivered_labels, feature_table
from mercato.modeling.scores import current_scores
from mercato.modeling.split import stratified_split
from mercato.modeling.train import METRICS_SCHEMA, load_preparation, load_run, metrics_frame, train_late_risk
from mercato.operators import evaluation as ev
from mercato.operators.prefix import dense_positions
from mercato.sources.sinks import output_dir, write_and_read, write_json_document
from mercato.sources.tables import read_tables

RISK_LEVELS = (("Low", 0.4), ("Medium", 0.6))  # below 0.4 Low, below 0.6 Medium, else High


def late_risk_model_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train both classifiers, choose by held-out AUC, tune the threshold; one metrics row."""
    run = train_late_risk(spark, source_dir)
    return spark.read.schema(METRICS_SCHEMA).json(run.path("metrics.json"))


def model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The selected model's name, AUCs and tuned threshold metrics, stored as a JSON document."""
    run = load_run(spark, source_dir)
    path = output_dir(spark, source_dir, "model_metrics.json")
    write_json_document(metrics_frame(spark, run.metrics), path)
    return spark.read.schema(METRICS_SCHEMA).json(path)


def model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered order: the label and the 21 model features."""
    return feature_table(read_tables(spark, source_dir))


def model_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the stratified 80/20 split membership and report class-by-split counts."""
    t = read_tables(spark, source_dir)
    membership = write_and_read(stratified_split(delivered_labels(t.order_headers)),
                                output_dir(spark, source_dir, "model_split"))
    return (membership.groupBy("label", F.when(F.col("is_test") == 1, "test").otherwise("train").alias("split"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("label", "split"))


MODEL_SPLIT_SQL = """
WITH d AS (SELECT CASE WHEN order_delivered_customer_date IS NOT NULL
                        AND order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS label
           FROM order_headers WHERE order_status = 'delivered'),
n AS (SELECT label, count(*) AS n FROM d GROUP BY label)
SELECT label::INTEGER AS label, 'test' AS split, floor(n * 20 / 100)::BIGINT AS rows FROM n
UNION ALL SELECT label::INTEGER, 'train', (n - floor(n * 20 / 100))::BIGINT FROM n
ORDER BY 1, 2
"""


def feature_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median of each numeric feature over the training rows (as fitted by the stored run)."""
    return spark.read.parquet(f"{load_preparation(spark, source_dir)}/prep/medians").orderBy("feature")


def feature_scaling_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and population standard deviation of each median-filled numeric feature."""
    return spark.read.parquet(f"{load_preparation(spark, source_dir)}/prep/scaling").orderBy("feature")


def feature_category_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent value of each categorical feature over training rows."""
    return spark.read.parquet(f"{load_preparation(spark, source_dir)}/prep/modes").orderBy("feature")


def onehot_index(train: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """One-hot column index per categorical value: by training frequency, then value.

    Values are the mode-filled training values; any other value maps to no
    column (all zeros).  Each feature has few distinct values, so ranking
    them within the feature is a small window.
    """
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(modes.get(c))).alias("value"))
        for c in CATEGORICAL_FEATURES])))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("training_rows"))
    w = Window.partitionBy("feature").orderBy(F.desc("training_rows"), F.asc("value"))
    return (counts.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("index"),
                          "training_rows")
            .orderBy("feature", "index"))


def feature_onehot_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot column index per categorical value over the stored run's training rows."""
    root = load_preparation(spark, source_dir)
    train = spark.read.parquet(f"{root}/features").filter(F.col("is_test") == 0)
    modes = {r["feature"]: r["mode"] for r in spark.read.parquet(f"{root}/prep/modes").collect()}
    return onehot_index(train, modes)


def score_delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered order scored by the selected model, flagged at the tuned threshold; the table is stored."""
    return current_scores(spark, source_dir)


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts and business score of the selected model at the 62 thresholds."""
    run = load_run(spark, source_dir)
    return spark.read.parquet(run.path("thresholds")).orderBy("threshold")


def best_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sweep row with the highest business score (smallest threshold on ties)."""
    run = load_run(spark, source_dir)
    return ev.best_threshold(spark.read.parquet(run.path("thresholds")))


def _selected_test_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    run = load_run(spark, source_dir)
    col = "rf_score" if run.metrics["model_selected"] == "RandomForest" else "logit_score"
    return spark.read.parquet(run.path("test_scores")).select(F.col(col).alias("score"), LABEL)


def model_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact test-set ROC-AUC of both models and which one is selected."""
    run = load_run(spark, source_dir)
    ts = spark.read.parquet(run.path("test_scores"))
    rf = ev.exact_auc(ts, "rf_score", LABEL).select(F.lit("RandomForest").alias("model"), "auc")
    lr = ev.exact_auc(ts, "logit_score", LABEL).select(F.lit("LogisticRegression").alias("model"), "auc")
    chosen = run.metrics["model_selected"]
    return rf.unionByName(lr).select("model", "auc", (F.col("model") == chosen).cast("int").alias("selected"))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC points of the selected model on the test rows."""
    return ev.roc_curve(_selected_test_scores(spark, source_dir))


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision-recall points of the selected model on the test rows."""
    return ev.pr_curve(_selected_test_scores(spark, source_dir))


def feature_importance(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """Top forest features by impurity importance (no rows when the logistic model is selected)."""
    run = load_run(spark, source_dir)
    imp = spark.read.parquet(run.path("importance"))
    top_rows = imp.orderBy(F.desc("importance"), F.asc("feature")).limit(top)
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))  # at most ``top`` rows
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def risk_band_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored delivered orders per band of predicted late risk, all five bands."""
    return ev.risk_band_counts(current_scores(spark, source_dir))


def model_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reliability of the selected model on held-out orders: mean predicted risk and late rate per band.

    Only the test rows are used, so the table shows how far the risk scale
    behind the bands and the threshold can be trusted on orders the model
    has not seen.
    """
    return ev.calibration_table(current_scores(spark, source_dir).filter(F.col("is_test") == 1))


def late_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual versus predicted lateness at the tuned threshold, over all scored orders."""
    return ev.confusion_matrix(current_scores(spark, source_dir))


def sla_risk_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged delivered orders ranked by risk for follow-up; the queue is stored."""
    t = read_tables(spark, source_dir)
    flagged = (current_scores(spark, source_dir).filter(F.col("late_risk_flag") == 1)
               .select("order_id", "late_risk_score")
               .join(t.order_headers.select("order_id", "order_purchase_timestamp",
                                            "order_estimated_delivery_date"), "order_id"))
    ranked = dense_positions(flagged, [F.desc("late_risk_score"), F.asc("order_id")], "queue_rank")
    queue = ranked.select("order_id", "late_risk_score", F.col("queue_rank").cast("int").alias("queue_rank"),
                          "order_purchase_timestamp", "order_estimated_delivery_date")
    return write_and_read(queue, output_dir(spark, source_dir, "sla_risk_queue")).orderBy("queue_rank")


def risk_band(p: F.Column) -> F.Column:
    (low, lo_cut), (mid, mid_cut) = RISK_LEVELS
    return F.when(p < lo_cut, F.lit(low)).when(p < mid_cut, F.lit(mid)).otherwise(F.lit("High"))


def risk_score_facts(scores: DataFrame) -> DataFrame:
    p = F.col("late_risk_score")
    return scores.select("order_id", p.alias("late_probability"),
                         F.round(p * 100).cast("int").alias("risk_score"),
                         risk_band(p).alias("risk_band"))


def mart_fact_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk score fact: probability, integer score and Low/Medium/High band per scored order."""
    return risk_score_facts(current_scores(spark, source_dir))
