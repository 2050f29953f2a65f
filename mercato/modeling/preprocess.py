"""Preprocessing fitted on training rows: median fill, scaling, mode fill, one-hot.

The fitted numbers are computed with plain aggregations (exact medians
through ``grouped_quantiles``, mean and population standard deviation,
``mode``) and frozen into a ``SQLTransformer`` statement, so the whole
preprocessing is part of one saved ``PipelineModel``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.modeling.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from mercato.operators.stats import grouped_quantiles

SCALED = "{}__z"
FILLED = "{}__f"
INDEXED = "{}__i"
ONEHOT = "{}__oh"
FEATURES_VECTOR = "features"


@dataclass
class FittedPrep:
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    modes: dict[str, str | None]
    mode_values: dict[str, int]


def feature_medians(train: DataFrame) -> DataFrame:
    """Exact median (mean of the two middle values for even counts) per numeric feature."""
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in NUMERIC_FEATURES])))
    return grouped_quantiles(long, "feature", "value", [0.5]).select(
        "feature", F.col("q0").alias("median"))


def scaling_stats(train: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Mean and population std of each median-filled numeric feature, long form."""
    filled = {c: F.coalesce(F.col(c), F.lit(medians.get(c))) for c in NUMERIC_FEATURES}
    agg = train.agg(*[F.avg(e).alias(f"m_{c}") for c, e in filled.items()],
                    *[F.stddev_pop(e).alias(f"s_{c}") for c, e in filled.items()])
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                     F.col(f"s_{c}").alias("std")) for c in NUMERIC_FEATURES]
    return agg.select(F.inline(F.array(*rows)))


def category_modes(train: DataFrame) -> DataFrame:
    """Most frequent value (smallest on ties, nulls ignored) per categorical feature."""
    agg = train.agg(*[F.mode(c, True).alias(c) for c in CATEGORICAL_FEATURES],
                    *[F.count(c).alias(f"n_{c}") for c in CATEGORICAL_FEATURES])
    rows = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("mode"), F.col(f"n_{c}").alias("values"))
            for c in CATEGORICAL_FEATURES]
    return agg.select(F.inline(F.array(*rows)))


def fit_prep(train: DataFrame) -> FittedPrep:
    """Compute the fill and scale parameters; only a few numbers per feature reach the driver."""
    med = {r["feature"]: r["median"] for r in feature_medians(train).collect()}
    sc = scaling_stats(train, med).collect()
    mode_rows = category_modes(train).collect()
    return FittedPrep(medians=med, means={r["feature"]: r["mean"] for r in sc},
                      stds={r["feature"]: r["std"] for r in sc},
                      modes={r["feature"]: r["mode"] for r in mode_rows},
                      mode_values={r["feature"]: r["values"] for r in mode_rows})


def prep_tables(spark, p: FittedPrep) -> dict[str, DataFrame]:
    """The fitted values as small tables (medians, scaling, modes)."""
    return {
        "medians": spark.createDataFrame([(c, p.medians.get(c)) for c in NUMERIC_FEATURES],
                                         "feature string, median double"),
        "scaling": spark.createDataFrame([(c, p.means.get(c), p.stds.get(c)) for c in NUMERIC_FEATURES],
                                         "feature string, mean double, std double"),
        "modes": spark.createDataFrame([(c, p.modes.get(c), p.mode_values.get(c)) for c in CATEGORICAL_FEATURES],
                                       "feature string, mode string, values bigint"),
    }


def _num(v: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else repr(float(v)) + "D"


def _str(v: str | None) -> str:
    return "CAST(NULL AS STRING)" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def prep_statement(p: FittedPrep) -> str:
    """SQL of the fill-and-scale step; a zero standard deviation scales by 1."""
    parts = []
    for c in NUMERIC_FEATURES:
        sd = p.stds.get(c)
        sd = 1.0 if not sd else sd
        parts.append(f"(coalesce(`{c}`, {_num(p.medians.get(c))}) - {_num(p.means.get(c))}) / "
                     f"{_num(sd)} AS `{SCALED.format(c)}`")
    for c in CATEGORICAL_FEATURES:
        parts.append(f"coalesce(`{c}`, {_str(p.modes.get(c))}) AS `{FILLED.format(c)}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def prep_stages(p: FittedPrep) -> list:
    cats = list(CATEGORICAL_FEATURES)
    return [
        SQLTransformer(statement=prep_statement(p)),
        StringIndexer(inputCols=[FILLED.format(c) for c in cats],
                      outputCols=[INDEXED.format(c) for c in cats],
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        # The indexer's extra slot for unseen values is the last one, and
        # dropLast removes it: an unseen value becomes the all-zero vector.
        OneHotEncoder(inputCols=[INDEXED.format(c) for c in cats],
                      outputCols=[ONEHOT.format(c) for c in cats], dropLast=True),
        VectorAssembler(inputCols=[SCALED.format(c) for c in NUMERIC_FEATURES]
                        + [ONEHOT.format(c) for c in cats], outputCol=FEATURES_VECTOR),
    ]


def fit_prep_model(train: DataFrame, p: FittedPrep) -> PipelineModel:
    return Pipeline(stages=prep_stages(p)).fit(train)


def onehot_labels(prep_model: PipelineModel) -> dict[str, list[str]]:
    """Category values of each one-hot block, in column order."""
    indexer = next(s for s in prep_model.stages if s.__class__.__name__ == "StringIndexerModel")
    return dict(zip(CATEGORICAL_FEATURES, [list(x) for x in indexer.labelsArray]))


def vector_feature_names(prep_model: PipelineModel) -> list[str]:
    """Name of every slot of the assembled vector: numeric names, then '<feature>_<value>'."""
    names = list(NUMERIC_FEATURES)
    for c, labels in onehot_labels(prep_model).items():
        names += [f"{c}_{v}" for v in labels]
    return names
