"""Evaluation of a binary score against a 0/1 label.

Inputs are frames with a ``score`` (double) and a ``label`` (0/1) column.
Rows are first reduced to one row per distinct score (a map-side combined
aggregation); global orderings over those use ``running_totals`` instead of
a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.prefix import running_totals

THRESHOLD_STEPS = 62  # thresholds 0.20, 0.21, ..., 0.81
THRESHOLD_BASE = 20   # threshold i is (THRESHOLD_BASE + i) / 100


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct (non-null) score."""
    return (scored.select(F.col(score).alias("score"), F.col(label).cast("long").alias("label"))
            .filter(F.col("score").isNotNull())
            .groupBy("score")
            .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"),
                 F.lit(1).cast("long").alias("one")))


def exact_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row with ``auc``: P(positive scores above negative), ties count one half.

    Exact: each positive at score s beats the negatives below s and ties with
    the negatives at s, counted per distinct score.  Null when a class is absent.
    """
    counts = score_counts(scored, score, label)
    ranked = running_totals(counts, [F.asc("score")], ["neg"])
    below = F.col("neg_cum") - F.col("neg")
    agg = ranked.agg(F.sum(F.col("pos") * (below + F.col("neg") * 0.5)).alias("wins"),
                     F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return agg.select(F.try_divide(F.col("wins").cast("double"),
                                   F.nullif(F.col("p") * F.col("n"), F.lit(0)).cast("double"))
                      .alias("auc"))


def grouped_auc(scored: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """``auc`` as in ``exact_auc`` for every value of ``group``, all in one pass.

    Distinct (group, score) pairs are counted and numbered in that order.  The
    negatives before a group are taken off once, in the sum over its positives.
    """
    y = F.col(label).cast("long")
    counts = (scored.filter(F.col(score).isNotNull()).groupBy(group, F.col(score).alias("score"))
              .agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg")))
    ranked = running_totals(counts, [F.asc(group), F.asc("score")], ["neg"])
    whole = "decimal(38,0)"
    # Counted in halves, so that ties stay whole numbers.
    beaten = F.col("pos").cast(whole) * (2 * F.col("neg_cum") - F.col("neg"))
    per_group = ranked.groupBy(group).agg(F.sum(beaten).alias("beaten"), F.min(F.col("neg_cum") - F.col("neg")).alias("before"),
                                          F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    wins = F.col("beaten").cast("double") - 2.0 * F.col("before") * F.col("p")
    return per_group.select(group, F.try_divide(wins, 2.0 * F.col("p") * F.col("n")).alias("auc"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points: (0,0) first, then one point per distinct score, descending."""
    counts = score_counts(scored, score, label)
    ranked = running_totals(counts, [F.desc("score")], ["pos", "neg", "one"])
    p = counts.select(F.sum("pos").cast("double")).scalar()
    n = counts.select(F.sum("neg").cast("double")).scalar()
    pts = ranked.select(F.col("one_cum").cast("int").alias("point_order"), "score",
                        F.try_divide(F.col("neg_cum").cast("double"), n).alias("fpr"),
                        F.try_divide(F.col("pos_cum").cast("double"), p).alias("tpr"))
    origin = scored.sparkSession.range(1).select(
        F.lit(0).alias("point_order"), F.lit(None).cast("double").alias("score"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts).orderBy("point_order")


def pr_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision-recall points per distinct score, descending, then (recall 0, precision 1)."""
    counts = score_counts(scored, score, label)
    ranked = running_totals(counts, [F.desc("score")], ["pos", "neg", "one"])
    p = counts.select(F.sum("pos").cast("double")).scalar()
    distinct_scores = counts.select(F.count(F.lit(1)).cast("int")).scalar()
    pts = ranked.select(
        (F.col("one_cum") - 1).cast("int").alias("point_order"), "score",
        (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).cast("double").alias("precision"),
        F.try_divide(F.col("pos_cum").cast("double"), p).alias("recall"))
    tail = scored.sparkSession.range(1).select(
        F.coalesce(distinct_scores, F.lit(0)).alias("point_order"),
        F.lit(None).cast("double").alias("score"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"))
    return pts.unionByName(tail).orderBy("point_order")


def threshold_index(score_col) -> "F.Column":
    """Index i of the largest threshold (20 + i)/100 that is <= score, -1 if none.

    ``floor(score * 100)`` can be one off through floating-point rounding,
    so the candidate is corrected by comparing with the exact threshold
    values, which are computed the same way as in the grid.
    """
    cand = F.least(F.greatest(F.floor(score_col * 100).cast("int") - THRESHOLD_BASE, F.lit(-1)),
                   F.lit(THRESHOLD_STEPS - 1))
    up = cand + 1
    fixed = (F.when((up <= THRESHOLD_STEPS - 1) & (score_col >= (up + THRESHOLD_BASE) / 100.0), up)
             .when((cand >= 0) & (score_col < (cand + THRESHOLD_BASE) / 100.0), cand - 1)
             .otherwise(cand))
    return fixed


def threshold_sweep(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Confusion counts, precision, recall and business score at each of 62 thresholds.

    Each row falls into the bucket of the highest threshold it reaches; one
    aggregation gives at most 63 bucket rows, and a cumulative sum over
    those from the top yields, for each threshold, the rows scoring at or
    above it.  The data is read once and never ordered globally.
    """
    spark = scored.sparkSession
    buckets = (scored.select(threshold_index(F.col(score)).alias("i"),
                             F.col(label).cast("long").alias("label"))
               .groupBy("i").agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")))
    grid = spark.range(THRESHOLD_STEPS).select(F.col("id").cast("int").alias("i"))
    above = Window.orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = buckets.select(F.coalesce(F.sum("pos"), F.lit(0))).scalar()
    per_t = (grid.join(buckets, "i", "left")  # both sides have at most 63 rows
             .select("i", F.sum(F.coalesce("pos", F.lit(0))).over(above).alias("tp"),
                     F.sum(F.coalesce("neg", F.lit(0))).over(above).alias("fp")))
    tp, fp = F.col("tp").cast("long"), F.col("fp").cast("long")
    fn = (p - tp).cast("long")
    return (per_t.select(
        ((F.col("i") + THRESHOLD_BASE) / 100.0).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        fn.alias("fn"),
        (tp / F.greatest(tp + fp, F.lit(1))).cast("double").alias("precision"),
        (tp / F.greatest(tp + fn, F.lit(1))).cast("double").alias("recall"),
        (5 * tp - fp - 3 * fn).cast("long").alias("business_score"))
        .orderBy("threshold"))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the largest business score, smallest threshold on ties."""
    return sweep.orderBy(F.desc("business_score"), F.asc("threshold")).limit(1)


RISK_BANDS = (
    # label, lower bound (exclusive except the first, which is inclusive), upper bound (inclusive)
    ("Very Low", 0.0, 0.2),
    ("Low", 0.2, 0.4),
    ("Medium", 0.4, 0.6),
    ("High", 0.6, 0.8),
    ("Very High", 0.8, 1.0),
)


def risk_band_order(s: Column) -> Column:
    """Position 1..5 of a risk in ``RISK_BANDS``; null outside [0, 1] or when the risk is null."""
    band = F.lit(None).cast("int")
    for k, (_, lo, hi) in reversed(list(enumerate(RISK_BANDS, start=1))):
        cond = ((s >= lo) if k == 1 else (s > lo)) & (s <= hi)
        band = F.when(cond, F.lit(k)).otherwise(band)
    return band


def _band_spine(spark) -> DataFrame:
    """All five bands with their order and label."""
    names = F.element_at(F.array(*[F.lit(b[0]) for b in RISK_BANDS]), F.col("band_order"))
    return (spark.range(1, len(RISK_BANDS) + 1)
            .select(F.col("id").cast("int").alias("band_order"))
            .select("band_order", names.alias("risk_band")))


def risk_band_counts(scores: DataFrame, score: str = "late_risk_score") -> DataFrame:
    """Scored rows per band of predicted risk; all five bands, empty ones with 0."""
    counts = scores.select(risk_band_order(F.col(score)).alias("band_order")).groupBy("band_order").agg(
        F.count(F.lit(1)).alias("orders"))
    return (_band_spine(scores.sparkSession).join(counts, "band_order", "left")
            .select("band_order", "risk_band", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy("band_order"))


def calibration_table(scores: DataFrame, score: str = "late_risk_score",
                      actual: str = "late_delivery") -> DataFrame:
    """Mean predicted risk against the observed rate per risk band (a reliability table).

    One row per band, empty bands included with 0 rows and null means.
    ``gap`` = observed rate - mean predicted risk: positive where the model
    under-predicts lateness.  Rows with a null score or outcome are left out.
    One map-side combined aggregation; the result has five rows.
    """
    s = F.col(score).cast("double")
    y = F.col(actual).cast("double")
    per_band = (scores.filter(s.isNotNull() & y.isNotNull())
                .groupBy(risk_band_order(s).alias("band_order"))
                .agg(F.count(F.lit(1)).alias("orders"), F.avg(s).alias("mean_predicted"),
                     F.avg(y).alias("observed_rate")))
    return (_band_spine(scores.sparkSession).join(per_band, "band_order", "left")
            .select("band_order", "risk_band", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    "mean_predicted", "observed_rate",
                    (F.col("observed_rate") - F.col("mean_predicted")).alias("gap"))
            .orderBy("band_order"))


def confusion_matrix(scored: DataFrame, actual: str = "late_delivery",
                     predicted: str = "late_risk_flag") -> DataFrame:
    """Counts per (actual, predicted) in {0,1}^2, empty cells with 0."""
    spark = scored.sparkSession
    counts = (scored.groupBy(F.col(actual).cast("int").alias("actual"),
                             F.col(predicted).cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("orders")))
    cells = spark.range(4).select((F.col("id") / 2).cast("int").alias("actual"),
                                  (F.col("id") % 2).cast("int").alias("predicted"))
    return (cells.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy("actual", "predicted"))
