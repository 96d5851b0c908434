"""Jobs that train a model, save it with its evaluation metrics, and generate predictions."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import literal
from shelfrank.functions.times import SECONDS_PER_DAY
from shelfrank.models import drop_forecast, estimates, ridge
from shelfrank.models.segments import segment_market
from shelfrank.plans.inputs import catalog, read_spec_sheets, typed
from shelfrank.plans.past import read_archived_prices
from shelfrank.session import run_in_parallel, checkpoint_reliably
from shelfrank.sources.workspace import Workspace

SEGMENT_FEATURES = ("price", "cpu_benchmark", "ram_gb", "screen_in", "weight_kg")


def _cross_fit_and_predict(
    workspace: Workspace, model_name: str, examples: DataFrame
) -> DataFrame:
    """Fit and save per-fold models, add an `estimate` using the reloaded models, and save the held-out error."""
    models = workspace.save(f"{model_name}_models", ridge.fit_folds(examples))
    predictions = checkpoint_reliably(
        ridge.with_estimates(examples, models).drop("inputs")
    )
    workspace.save(f"{model_name}_quality", ridge.held_out_error(predictions))
    return predictions


def fair_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict fair prices from specs using models trained on other products. A ratio below 1 means underpriced."""
    workspace = Workspace(spark, data_dir, out_dir)
    columns = ["product_id", "price", *estimates.PRICE_INPUTS]
    products = checkpoint_reliably(
        catalog(workspace, columns, "price > 0", need_sheet=True)
    )
    return _cross_fit_and_predict(
        workspace, "fair_price", estimates.price_examples(products)
    ).selectExpr(
        "product_id",
        "price",
        f"coalesce(exp(estimate), {literal(estimates.FALLBACK_PRICE)}) AS fair_price",
        "price / fair_price AS price_ratio",
    )


def estimate_cpu_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate CPU scores from cores, clock rates and power, so a failed lookup need not default to zero."""
    workspace = Workspace(spark, data_dir, out_dir)
    columns = ["product_id", "processeur", "cpu_benchmark", *estimates.CPU_INPUTS]
    processors = checkpoint_reliably(
        typed(workspace, read_spec_sheets(workspace), columns)
    )
    predictions = _cross_fit_and_predict(
        workspace, "cpu_score", estimates.cpu_examples(processors)
    )
    return predictions.selectExpr(
        "product_id", "known_score", "exp(estimate) AS estimated_score"
    )


def market_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 6
) -> DataFrame:
    """Cluster products by price, performance and size, numbered cheapest first, and save the centroids and scaling."""
    workspace = Workspace(spark, data_dir, out_dir)
    products = checkpoint_reliably(
        catalog(workspace, ["product_id", *SEGMENT_FEATURES], "price > 0")
    )
    valid_products = products.filter(
        " AND ".join(f"{feature} > 0" for feature in SEGMENT_FEATURES)
    )
    segmentation = segment_market(valid_products, SEGMENT_FEATURES, segments)
    workspace.save("segment_model", segmentation.model)
    return segmentation.assignments


def price_drop_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, test_days: int = 28
) -> DataFrame:
    """Predict the probability of a drop after each recent price, using a model trained on earlier data.

    The quality report includes the path of the saved model.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    prices = read_archived_prices(workspace)
    examples, cutoff_ts = run_in_parallel(
        spark,
        lambda: checkpoint_reliably(drop_forecast.build_examples(prices)),
        lambda: prices.selectExpr(
            f"max(snapshot_ts) - {test_days * SECONDS_PER_DAY}"
        ).first()[0],
    )
    model = drop_forecast.fit(examples, cutoff_ts)
    model_path = None
    if model is not None:
        model_path = workspace.path(f"drop_forecast_models/{uuid.uuid4().hex}")
        model.save(model_path)
    forecasts = drop_forecast.forecast(
        examples.filter(f"snapshot_ts >= {literal(cutoff_ts)}"), model
    )
    report = drop_forecast.evaluate_forecasts(forecasts).selectExpr(
        "*", f"string({literal(model_path)}) AS model_path"
    )
    return workspace.save("drop_forecasts", forecasts, drop_forecast_quality=report)
