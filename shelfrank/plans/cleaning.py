"""Jobs that build the typed feature table and its subsets, and check the quality of the raw spec text."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.spec_text import (
    CHASSIS_FEATURES,
    PROCESSOR_FEATURES,
    STORAGE_FEATURES,
)
from shelfrank.functions.sql import literal
from shelfrank.operators import repair
from shelfrank.operators.chips import CPU, GPU
from shelfrank.operators.explain import summary_cards
from shelfrank.operators.features import field_quality, find_unparseable_values
from shelfrank.operators.spelling import suggest_names
from shelfrank.plans.inputs import (
    CATALOG_INPUTS,
    FEATURE_TABLE,
    catalog,
    read_spec_sheets,
    typed,
)
from shelfrank.sources.schemas import CATALOG_SCHEMA
from shelfrank.sources.workspace import Workspace


def sheet_features(workspace: Workspace, *columns: str) -> DataFrame:
    """Return the given feature columns for every stored spec sheet, including unlisted products."""
    return typed(workspace, read_spec_sheets(workspace), ["product_id", *columns])


def clean_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature table used for all scoring, plus a report of unparseable values in listed products.

    Later jobs with the same output directory reuse this table as long as its inputs are unchanged.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.check(*CATALOG_INPUTS)
    listed_sheets = read_spec_sheets(workspace).join(
        workspace.current("current_listing"), "product_id", "left_semi"
    )
    fingerprint = workspace.stamp(*CATALOG_INPUTS)
    features = catalog(workspace, CATALOG_SCHEMA.names)
    return workspace.save(
        FEATURE_TABLE,
        features,
        fingerprint,
        catalog_problems=find_unparseable_values(listed_sheets),
    )


def processor_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the cores, clock rates, power, memory, chip scores and short chip names for every sheet."""
    return sheet_features(Workspace(spark, data_dir, out_dir), *PROCESSOR_FEATURES)


def storage_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the drive sizes, disk speed, hybrid flag and USB-C capabilities for every sheet."""
    return sheet_features(Workspace(spark, data_dir, out_dir), *STORAGE_FEATURES)


def chassis_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the screen and chassis dimensions, weight and screen-to-body ratio for every sheet."""
    return sheet_features(Workspace(spark, data_dir, out_dir), *CHASSIS_FEATURES)


def product_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the summary card text for every listed product."""
    return summary_cards(
        catalog(Workspace(spark, data_dir, out_dir), CATALOG_SCHEMA.names)
    )


def spec_quality_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable spec values and write counts per field.

    A spike in a field's count signals a format change on the source site.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    sheets = read_spec_sheets(workspace)
    return workspace.save(
        "unreadable_specs",
        find_unparseable_values(sheets),
        spec_field_quality=field_quality(sheets),
    )


def repair_spec_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose corrected numeric values for malformed spec text, alongside the strictly parsed values."""
    return repair.propose_repairs(read_spec_sheets(Workspace(spark, data_dir, out_dir)))


def repaired_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the feature table with the corrections from `repair_spec_values` applied, ready for scoring."""
    workspace = Workspace(spark, data_dir, out_dir)
    return repair.apply_repairs(
        catalog(workspace, CATALOG_SCHEMA.names),
        repair.propose_repairs(read_spec_sheets(workspace)),
    )


def chip_name_suggestions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return chip names with no match in the score tables, each with the closest known spelling."""
    workspace = Workspace(spark, data_dir, out_dir)
    map_entries = ", ".join(
        f"{literal(chip.kind)}, {chip.sheet_column}" for chip in (CPU, GPU)
    )
    chip_names = workspace.current("spec_sheets").selectExpr(
        f"explode(map({map_entries})) AS (kind, chip_name)"
    )
    cpu_scores, gpu_scores = (
        workspace.current(chip.table).selectExpr(literal(chip.kind), "*")
        for chip in (CPU, GPU)
    )
    return suggest_names(
        chip_names, cpu_scores.union(gpu_scores).toDF("kind", "chip_name", "score")
    )
