"""Forecast whether a product's price will drop at its next observation."""

from math import ceil

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfrank.functions.sql import to_columns, literal, alias_exprs
from shelfrank.operators.history import PRODUCT_HISTORY_WINDOW

# Features use only the current and earlier rows of the same product, to avoid leakage.
_FEATURE_EXPRS = {
    "above_low": f"level - min(level) OVER ({PRODUCT_HISTORY_WINDOW})",
    "above_mean": f"level - avg(level) OVER ({PRODUCT_HISTORY_WINDOW})",
    "below_high": f"max(level) OVER ({PRODUCT_HISTORY_WINDOW}) - level",
    "above_recent_low": f"level - min(level) OVER ({PRODUCT_HISTORY_WINDOW} ROWS 8 PRECEDING)",
    "above_recent_mean": f"level - avg(level) OVER ({PRODUCT_HISTORY_WINDOW} ROWS 8 PRECEDING)",
    "below_recent_high": f"max(level) OVER ({PRODUCT_HISTORY_WINDOW} ROWS 8 PRECEDING) - level",
    "last_move": f"coalesce(last(nullif(move, 0), TRUE) OVER ({PRODUCT_HISTORY_WINDOW}), 0)",
    "steady_for": f"age - coalesce(max(IF(move <> 0, age, NULL)) OVER ({PRODUCT_HISTORY_WINDOW}), 1)",
    "drop_rate": f"(count_if(move < 0) OVER ({PRODUCT_HISTORY_WINDOW}) + 1) / (age + 7)",
    "log_price": "level",
}
_DEFAULT_PROBABILITY = 0.5
_PROBABILITY_BINS = 10_000
_EXAMPLES_PER_TASK = 400_000


def build_examples(prices: DataFrame) -> DataFrame:
    """Build one example per positive price, with features, a `dropped` label and the time the label became known."""
    price_changes = prices.filter("price > 0").selectExpr(
        "product_id",
        "snapshot_ts",
        "price",
        "ln(price) AS level",
        f"ln(price) - lag(ln(price)) OVER ({PRODUCT_HISTORY_WINDOW}) AS move",
        f"row_number() OVER ({PRODUCT_HISTORY_WINDOW}) AS age",
    )
    return price_changes.selectExpr(
        "product_id",
        "snapshot_ts",
        "price",
        f"lead(price) OVER ({PRODUCT_HISTORY_WINDOW}) < price AS dropped",
        f"lead(snapshot_ts) OVER ({PRODUCT_HISTORY_WINDOW}) AS known_ts",
        *alias_exprs({name: f"float({expr})" for name, expr in _FEATURE_EXPRS.items()}),
    )


def _assemble_features(examples: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(_FEATURE_EXPRS), outputCol="features"
    ).transform(examples)


def _repartition_for_training(train_df: DataFrame, row_count: int) -> DataFrame:
    """Limit partition size: a forest caches each as one block, many times its stored size, and reads it per tree level."""
    if row_count <= _EXAMPLES_PER_TASK:
        return train_df
    key_columns = ["product_id", "snapshot_ts"]
    num_partitions = max(
        ceil(row_count / _EXAMPLES_PER_TASK),
        train_df.sparkSession.sparkContext.defaultParallelism,
    )
    return train_df.repartition(num_partitions, *key_columns).sortWithinPartitions(
        key_columns
    )


def fit(
    examples: DataFrame, cutoff_ts: int | None
) -> RandomForestRegressionModel | None:
    """Train a random forest on the labels known before the cutoff, or return None if there are none.

    The leaves average 0/1 labels, so predictions are probabilities.
    """
    train_df = examples.filter(f"known_ts < {literal(cutoff_ts)}").selectExpr(
        "*", "double(dropped) AS label"
    )
    if not (row_count := train_df.count()):
        return None
    forest = RandomForestRegressor(
        numTrees=8,
        maxDepth=7,
        minInstancesPerNode=50,
        featureSubsetStrategy="0.6",
        seed=0,
    )
    return forest.fit(
        _assemble_features(_repartition_for_training(train_df, row_count))
    )


def forecast(
    examples: DataFrame, model: RandomForestRegressionModel | None
) -> DataFrame:
    """Predict `drop_chance` for each example, using the default probability if there is no model."""
    if model is None:
        predictions = examples.withColumn("prediction", lit(_DEFAULT_PROBABILITY))
    else:
        predictions = model.transform(_assemble_features(examples))
    return predictions.selectExpr(
        "product_id", "snapshot_ts", "price", "dropped", "prediction AS drop_chance"
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute ROC AUC and the Brier score over forecasts with a known outcome."""
    bins = (
        forecasts.filter("dropped IS NOT NULL")
        .groupBy(F.expr(f"int(drop_chance * {_PROBABILITY_BINS}) AS band"))
        .agg(
            *to_columns(
                "count_if(dropped) AS drops",
                "count_if(NOT dropped) AS holds",
                "sum(pow(drop_chance - int(dropped), 2)) AS loss",
            )
        )
    )
    return bins.selectExpr(
        "*", "sum(holds) OVER (ORDER BY band) - holds / 2 AS holds_below"
    ).selectExpr(
        "coalesce(sum(drops + holds), 0) AS rows",
        "sum(drops) / sum(drops + holds) AS drop_share",
        "try_divide(sum(drops * holds_below), double(sum(drops)) * sum(holds)) AS roc_area",
        "sum(loss) / sum(drops + holds) AS brier_score",
    )
