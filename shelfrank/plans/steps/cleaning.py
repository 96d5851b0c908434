"""Cleaning steps that parse raw spec text into features."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.cleaning import sheet_features
from shelfrank.sources.workspace import Workspace


def benchmark_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each spec sheet's raw chip names to their stored benchmark scores."""
    workspace = Workspace(spark, data_dir, out_dir)
    return sheet_features(
        workspace,
        "processeur",
        "cpu_benchmark",
        "puce_graphique_dediee",
        "gpu_benchmark",
    )


def fill_defaults(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the text features that rules match against, with missing values filled with ''."""
    return sheet_features(
        Workspace(spark, data_dir, out_dir), "storage", "type_c", "material"
    )


def cpu_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cores and the lowest and highest clock rate, from text such as '4 x 2.4 à 3.1 GHz'."""
    return sheet_features(
        Workspace(spark, data_dir, out_dir),
        "frequence",
        "cores",
        "min_freq",
        "max_freq",
    )


def per_core_benchmark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Divide the CPU benchmark score by the number of cores."""
    return sheet_features(
        Workspace(spark, data_dir, out_dir),
        "cpu_benchmark",
        "cores",
        "single_core_benchmark",
    )


def leading_quantities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse TDP, RAM and resolution width from the first token of each field, ignoring units."""
    workspace = Workspace(spark, data_dir, out_dir)
    return sheet_features(
        workspace,
        "pdt_max",
        "tdp_w",
        "memoire_ram",
        "ram_gb",
        "resolution",
        "res_width",
    )


def hybrid_drive_flag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag whether the hard disk has an SSD cache."""
    return sheet_features(Workspace(spark, data_dir, out_dir), "stockage", "sshd")


def hdd_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the capacity and speed of the first hard disk, or 0 if there is none."""
    return sheet_features(
        Workspace(spark, data_dir, out_dir), "stockage", "hdd_size", "hdd_speed"
    )


def ssd_capacity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the capacity of the first SSD, or 0 if there is none."""
    return sheet_features(Workspace(spark, data_dir, out_dir), "stockage", "ssd_size")


def screen_diagonal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the screen diagonal in inches."""
    return sheet_features(Workspace(spark, data_dir, out_dir), "taille", "screen_in")


def body_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the body width and depth in mm."""
    return sheet_features(
        Workspace(spark, data_dir, out_dir), "dimensions", "width", "depth"
    )


def height_range_max(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the maximum body height, defaulting to 0 if it is missing."""
    return sheet_features(Workspace(spark, data_dir, out_dir), "dimensions", "height")


def screen_geometry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the screen width and height in mm from the diagonal, assuming a 16:9 aspect ratio."""
    return sheet_features(
        Workspace(spark, data_dir, out_dir),
        "screen_in",
        "screen_size_h",
        "screen_size_v",
    )


def screen_to_body(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the ratio of screen area to body footprint."""
    return sheet_features(
        Workspace(spark, data_dir, out_dir),
        "screen_in",
        "width",
        "depth",
        "screen_to_body",
    )


def weight_to_kg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize the weight to kilograms from a source value in kilograms or grams."""
    return sheet_features(Workspace(spark, data_dir, out_dir), "poids", "weight_kg")


def usb_c_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the capabilities of the last listed USB-C port."""
    return sheet_features(Workspace(spark, data_dir, out_dir), "usb", "type_c")


def date_parts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the release date into day, month and year, without checking that it is a valid date."""
    return sheet_features(
        Workspace(spark, data_dir, out_dir), "date_sortie", "day", "month", "year"
    )


def component_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shorten the CPU and GPU names for display."""
    workspace = Workspace(spark, data_dir, out_dir)
    return sheet_features(
        workspace, "processeur", "cpu_label", "puce_graphique_dediee", "gpu_label"
    )
