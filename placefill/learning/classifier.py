"""Logistic regression on hashed string features.

Each example has ``traits``, an array of feature strings such as 'same_postcode', and a boolean ``label``, which
is null for unlabelled examples.
"""

import logging
import math
from collections.abc import Iterable, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import ElementwiseProduct, HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    lit,
    log,
    pmod,
    transform,
    unwrap_udt,
    when,
    xxhash64,
    zeroifnull,
)

from placefill.session import run_concurrently
from placefill.sources.scratch import materialize, new_scratch_path

NUM_FOLDS = 4

# All features are kept and hashed into this many buckets, so the model needs no vocabulary.
NUM_FEATURES = 1 << 16

# Candidate L2 regularization strengths. Higher values reduce the influence of rare features.
REG_PARAMS = (1e-3, 1e-2, 1e-1)

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-3
_EXAMPLES_PER_TASK = 200_000

_log = logging.getLogger("placefill")


def categorical_feature(name: str, value: Column) -> Column:
    """Return an array with the single feature 'name=value', or an empty array if the value is null."""
    return when(
        value.isNotNull(), array(concat(lit(f"{name}="), value.cast("string")))
    ).otherwise(array())


def traits(name: str, values: Column) -> Column:
    """Return one 'name=value' feature per array element, or an empty array if the input is null."""
    return coalesce(
        transform(values, lambda value: concat(lit(f"{name}="), value.cast("string"))),
        array(),
    )


def threshold_features(name: str, value: Column, thresholds: Sequence[float]) -> Column:
    """Return one feature per threshold the value meets, which lets a linear model fit a nonlinear effect."""
    num_met = sum((value >= threshold).cast("int") for threshold in thresholds)
    return F.slice(
        lit([f"{name}>={threshold}" for threshold in sorted(thresholds)]),
        1,
        zeroifnull(num_met),
    )


def fit(
    examples: DataFrame, group_col: str, penalties: Sequence[float] = REG_PARAMS
) -> PipelineModel:
    """Fit a model on the labelled examples, tuning the L2 penalty on a validation fold split by ``group_col``."""
    encoder, counted = _encode_examples(_with_folds(examples, group_col))
    penalty = _select_best_reg_param(
        penalties, _fold_losses(counted, penalties, [(0,)]).values()
    )
    return PipelineModel([*encoder.stages, _fit_model(counted, penalty)])


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace ``traits`` with ``score``, the predicted probability of a positive label."""
    hashing_tf, selector, lr_model = model.stages
    # The selector scans all selected features for every row. Map the weights back to hash indices for direct lookup.
    weights = np.zeros(hashing_tf.getNumFeatures())
    weights[selector.selectedFeatures] = lr_model.coefficients.toArray()
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="hashed", outputCol="weighed"
    )
    margin = aggregate(
        unwrap_udt("weighed")["values"], lit(0.0), lambda acc, weight: acc + weight
    )
    probability = (1 - 1 / (1 + exp(margin + lr_model.intercept))).alias("score")
    return (
        scaler.transform(hashing_tf.transform(examples))
        .select(*examples.columns, probability)
        .drop("traits")
    )


def cross_fit(
    examples: DataFrame, group_col: str, penalties: Sequence[float] = REG_PARAMS
) -> tuple[DataFrame, PipelineModel]:
    """Return out-of-fold scores, with folds split by ``group_col``, and a final model fitted on all labels.

    A fold's labels are also excluded from tuning its penalty: folds are paired, tuning models hold out a pair,
    and each fold uses the penalty that performs best on the other fold in its pair. The scores therefore reflect
    performance on new examples without optimistic bias.
    """
    examples_with_folds = materialize(_with_folds(examples, group_col))
    encoder, counted = _encode_examples(examples_with_folds)
    losses = _fold_losses(
        counted, penalties, [(fold, fold + 1) for fold in range(0, NUM_FOLDS, 2)]
    )
    fit_tasks = [
        partial(_fit_model, counted, _select_best_reg_param(penalties, losses.values()))
    ]
    for fold in range(NUM_FOLDS):
        fit_tasks.append(
            partial(
                _fit_model,
                counted.filter(col("_fold") != fold),
                _select_best_reg_param(penalties, [losses[fold ^ 1]]),
            )
        )
    final_model, *fold_models = (
        PipelineModel([*encoder.stages, model])
        for model in run_concurrently(counted.sparkSession, fit_tasks)
    )
    scored_folds = (
        score(model, examples_with_folds.filter(col("_fold") == fold))
        for fold, model in enumerate(fold_models)
    )
    return reduce(DataFrame.union, scored_folds).drop("_fold"), final_model


def quality(scored: DataFrame, label_col: str) -> dict[str, float | None]:
    """Return label counts, accuracy and ROC AUC for the labelled rows. Undefined metrics are None."""
    labelled = scored.dropna(subset=label_col).select(
        "score", col(label_col).cast("double").alias("label")
    )
    is_correct = (col("score") >= 0.5) == (col("label") == 1)
    totals = labelled.agg(
        count("*"), count_if(col("label") == 1), avg(is_correct.cast("int"))
    )
    row_count, positive_count, accuracy = totals.first()
    roc_auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
        if 0 < positive_count < row_count
        else None
    )
    return {
        "labelled": row_count,
        "positives": positive_count,
        "held_out_accuracy": accuracy,
        "held_out_roc_area": roc_auc,
    }


def _with_folds(examples: DataFrame, group_col: str) -> DataFrame:
    return examples.withColumn("_fold", pmod(xxhash64(group_col), lit(NUM_FOLDS)))


def _encode_examples(examples: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Return the fitted feature encoder and the encoded labelled examples, deduplicated with a ``count`` weight.

    Every training iteration transfers all weights between driver and executors, so unused features are dropped.
    """
    spark = examples.sparkSession
    # A pseudo-count of 0.5 per class, outside all folds, keeps training well-defined with no labels or only one class.
    prior = spark.range(4, numPartitions=1).selectExpr(
        "array(string(id div 2))", "id % 2 = 0", "-1", "0.25D"
    )
    counted = materialize(
        examples.dropna(subset="label")
        .groupBy("traits", "label", "_fold")
        .count()
        .union(prior)
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="hashed", numFeatures=NUM_FEATURES, binary=True
    )
    selector = VarianceThresholdSelector(featuresCol="hashed", outputCol="features")
    encoder = Pipeline(stages=[hashing_tf, selector]).fit(counted)
    scratch_path = new_scratch_path(spark, "examples")
    encoder.transform(counted).selectExpr(
        "features", "double(label)", "_fold", "count"
    ).write.parquet(scratch_path)
    # Use a new session: a model is serialized to the executors along with its training data's session, which fails
    # if that session has used an Observation.
    return encoder, spark.newSession().read.parquet(scratch_path).coalesce(
        math.ceil(counted.count() / _EXAMPLES_PER_TASK)
    )


def _fold_losses(
    counted: DataFrame,
    penalties: Sequence[float],
    held_out_groups: Sequence[tuple[int, ...]],
) -> dict[int, list[float]]:
    """Return the log loss under each penalty for every fold in the held-out groups."""

    def run_trial(folds: tuple[int, ...], penalty: float) -> dict[int, float]:
        is_held_out = col("_fold").isin(*folds)
        scored = _fit_model(counted.filter(~is_held_out), penalty).transform(
            counted.filter(is_held_out)
        )
        label_probability = vector_to_array("probability")[col("label").cast("int")]
        return dict(
            scored.groupBy("_fold")
            .agg(F.sum(-col("count") * log(label_probability + 1e-12)))
            .collect()
        )

    trials = [(folds, penalty) for folds in held_out_groups for penalty in penalties]
    results = dict(
        zip(
            trials,
            run_concurrently(
                counted.sparkSession, (partial(run_trial, *trial) for trial in trials)
            ),
        )
    )
    return {
        fold: [results[folds, reg_param].get(fold, 0) for reg_param in penalties]
        for folds in held_out_groups
        for fold in folds
    }


def _select_best_reg_param(
    penalties: Sequence[float], fold_losses: Iterable[Sequence[float]]
) -> float:
    return min(zip(map(sum, zip(*fold_losses)), penalties))[1]


def _fit_model(counted: DataFrame, penalty: float) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(counted)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        _log.warning(
            "A model with the penalty %s has not converged in %d steps",
            penalty,
            _MAX_ITERATIONS,
        )
    return model
