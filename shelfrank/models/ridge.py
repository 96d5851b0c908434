"""Cross-fitted ridge regression that gives every row an out-of-fold prediction.

A single pass accumulates the normal equations per fold. Each fold's model is then solved from the
other folds' sums, so fitting all models takes one scan instead of one scan per model.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.sql import literal
from shelfrank.sources.schemas import (
    DOUBLE,
    DOUBLE_ARRAY,
    INT,
    schema,
    create_small_dataframe,
)

NUM_FOLDS = 10
# Fold for rows excluded from training. Its model is trained on all other folds.
UNSEEN_FOLD = NUM_FOLDS

_L2_PENALTY = 1.0
# Estimates are clipped to this many standard deviations from the training mean.
_MAX_DEVIATIONS = 5
_MODEL_SCHEMA = schema(
    fold=INT,
    intercept=DOUBLE,
    weights=DOUBLE_ARRAY,
    least_estimate=DOUBLE,
    greatest_estimate=DOUBLE,
)


def log_inputs(columns: Sequence[str]) -> list[str]:
    """Return two SQL features per column: its logarithm and an indicator for missing or non-positive values."""
    return [
        expr
        for column in columns
        for expr in (f"coalesce(ln({column}), 0D)", f"IF({column} > 0, 0D, 1D)")
    ]


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram_by_fold: dict[int, np.ndarray] = {}
    for batch in batches:
        terms = batch["terms"].flatten().to_numpy().reshape(batch.num_rows, -1)
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            rows = terms[folds == fold]
            gram_by_fold[fold] = gram_by_fold.get(fold, 0) + rows.T @ rows
    for fold, gram in gram_by_fold.items():
        cells = np.arange(gram.size, dtype=np.int32)
        yield pa.record_batch(
            [np.full_like(cells, fold), cells, gram.ravel()], ["fold", "cell", "total"]
        )


def _solve(gram: np.ndarray) -> tuple:
    """Compute the intercept, weights and clipping bounds from the Gram matrix of (1, inputs..., target)."""
    row_count = gram[0, 0]
    means = gram[0, 1:] / row_count
    covariance = gram[1:, 1:] / row_count - np.outer(means, means)
    variances = np.maximum(np.diag(covariance), 0)
    penalty = np.diag(_L2_PENALTY * variances[:-1] / row_count + 1e-6)
    weights = np.linalg.solve(covariance[:-1, :-1] + penalty, covariance[:-1, -1])
    clip_margin = _MAX_DEVIATIONS * np.sqrt(variances[-1])
    return (
        means[-1] - weights @ means[:-1],
        weights.tolist(),
        means[-1] - clip_margin,
        means[-1] + clip_margin,
    )


def fit_folds(examples: DataFrame) -> DataFrame:
    """Fit one model per fold from `fold`, `inputs` and `target`, skipping folds with no out-of-fold rows."""
    terms = examples.filter("target IS NOT NULL").selectExpr(
        "fold", "concat(array(1D), inputs, array(target)) AS terms"
    )
    partial_sums = terms.mapInArrow(_partial_sums, "fold int, cell int, total double")
    cells = partial_sums.groupBy("fold", "cell").sum("total").collect()
    dim = round(max((cell + 1 for _, cell, _ in cells), default=1) ** 0.5)
    sums = np.zeros((NUM_FOLDS + 1, dim * dim))
    for fold, cell, total in cells:
        sums[fold, cell] = total
    train_grams = {
        fold: np.delete(sums, fold, axis=0).sum(axis=0).reshape(dim, dim)
        for fold in range(NUM_FOLDS + 1)
    }
    models = [(fold, *_solve(gram)) for fold, gram in train_grams.items() if gram[0, 0]]
    return create_small_dataframe(examples.sparkSession, models, _MODEL_SCHEMA)


def with_estimates(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Add each row's out-of-fold `estimate`, or null if its fold has no model."""
    prediction_expr = "aggregate(zip_with(inputs, weights, (x, weight) -> x * weight), intercept, (sum, term) -> sum + term)"
    broadcast_models = models.hint("broadcast")
    return examples.join(broadcast_models, "fold", "left").selectExpr(
        *examples.columns,
        f"least(greatest({prediction_expr}, least_estimate), greatest_estimate) AS estimate",
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Compute the median absolute error of the estimates and of a baseline that always predicts the median."""
    labeled_df = estimates.filter("target IS NOT NULL")
    median_target = labeled_df.selectExpr("approx_percentile(target, 0.5)").first()[0]
    return labeled_df.selectExpr(
        "count(*) AS rows",
        "approx_percentile(abs(target - estimate), 0.5) AS median_error",
        f"approx_percentile(abs(target - {literal(median_target)}), 0.5) AS baseline_error",
    )
