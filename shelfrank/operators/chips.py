"""Look up CPU and GPU benchmark scores and join them to spec sheets."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfrank.functions.extractors import extract_score_cells
from shelfrank.functions.sql import literal
from shelfrank.functions.text import (
    parse_integer,
    replace_matches,
    trim_whitespace,
    remove_substrings,
)
from shelfrank.operators.pages import (
    get_latest_fetches,
    filter_successful_fetches,
    with_attempt_counts,
)


class Chip(NamedTuple):
    """A chip type's spec sheet column, score table and score table columns."""

    kind: str
    sheet_column: str
    table: str
    name: str
    score: str


CPU = Chip("cpu", "processeur", "cpu_scores", "cpu_name", "cpu_benchmark")
GPU = Chip("gpu", "puce_graphique_dediee", "gpu_scores", "gpu_name", "gpu_benchmark")

BENCHMARK_SITE = "http://chips.example"

# Dual GPUs score 20% higher. The listed models are benchmarked as desktop cards, so their scores are cut by 10%.
_DUAL_FACTOR = 1.2
_DESKTOP_FACTOR = 0.9
_DESKTOP_MODELS = ("1050", "1060", "1070", "1080")

_GPU_MODEL = remove_substrings(GPU.name, "GT ", "\t")


def distinct_chip_names(sheets: DataFrame, chip: Chip) -> DataFrame:
    """Return the distinct chip names as spelled on the sheets, replacing null with ''."""
    return sheets.selectExpr(
        f"coalesce({chip.sheet_column}, '') AS {chip.name}"
    ).distinct()


def with_lookup_url(
    names: DataFrame, chip: Chip, site: str = BENCHMARK_SITE
) -> DataFrame:
    """Add each chip's benchmark page URL, omitting the memory size from GPU names."""
    query = (
        chip.name
        if chip == CPU
        else replace_matches(
            remove_substrings(_GPU_MODEL, " (SLI)"), r"\d Go de mémoire vive", ""
        )
    )
    prefix = literal(f"{site}/{chip.kind}?name=")
    return names.selectExpr(
        "*", f"{prefix} || replace({query}, ' ', '+') AS lookup_url"
    )


def extract_benchmark_scores(
    sheets: DataFrame, fetches: DataFrame, chip: Chip, site: str = BENCHMARK_SITE
) -> DataFrame:
    """Return the raw (`measured`) and adjusted benchmark scores per chip name, or 0 if none is found."""
    chip_fetches = fetches.filter(f"startswith(url, {literal(f'{site}/{chip.kind}?')})")
    score_cell = "cells.first_cell" if chip == CPU else "cells.last_cell"
    cells = get_latest_fetches(
        filter_successful_fetches(chip_fetches).withColumn(
            "cells", extract_score_cells(fetches.sparkSession)
        ),
        ["cells"],
    )
    raw_scores = cells.selectExpr(
        "url AS lookup_url", f"{parse_integer(score_cell, 'BIGINT')} AS figure"
    )
    dual_factor = f"IF(contains({_GPU_MODEL}, '(SLI)'), {literal(_DUAL_FACTOR)}, 1)"
    desktop_factor = f"IF({_GPU_MODEL} RLIKE '{'|'.join(_DESKTOP_MODELS)}', {literal(_DESKTOP_FACTOR)}, 1)"
    adjusted_score = (
        "measured"
        if chip == CPU
        else f"coalesce(try_cast(measured * {dual_factor} * {desktop_factor} AS BIGINT), 0)"
    )
    return (
        with_lookup_url(distinct_chip_names(sheets, chip), chip, site)
        .join(raw_scores, "lookup_url", "left")
        .selectExpr(
            chip.name,
            "lookup_url",
            "coalesce(figure, 0) AS measured",
            f"{adjusted_score} AS {chip.score}",
        )
    )


def missing_benchmark_pages(
    sheets: DataFrame, fetches: DataFrame, site: str = BENCHMARK_SITE
) -> DataFrame:
    """Return the `url`, `kind`, dependent `sheets` count and `attempts` of required pages with no successful fetch."""
    cpu_urls, gpu_urls = (
        with_lookup_url(
            sheets.selectExpr(f"{chip.sheet_column} AS {chip.name}"), chip, site
        )
        .filter(f"{trim_whitespace(chip.name)} <> ''")
        .selectExpr("lookup_url AS url", f"{literal(chip.kind)} AS kind")
        for chip in (CPU, GPU)
    )
    required_pages = (
        cpu_urls.unionByName(gpu_urls)
        .groupBy("url", "kind")
        .count()
        .withColumnRenamed("count", "sheets")
    )
    return with_attempt_counts(
        required_pages.join(fetches.filter("html IS NOT NULL"), "url", "left_anti"),
        fetches,
        ["url"],
    )


def with_benchmark_score(sheets: DataFrame, scores: DataFrame, chip: Chip) -> DataFrame:
    """Left join benchmark scores on the exact chip name. A null name gets a null score.

    No broadcast hint is used: Spark auto-broadcasts the score table because its files are small,
    and can fall back to a join with skew handling if they ever grow too large.
    """
    score_lookup = scores.selectExpr(f"{chip.name} AS {chip.sheet_column}", chip.score)
    return sheets.join(score_lookup, chip.sheet_column, "left")
