"""Fuzzy matching for misspelled chip names that have no match in the score table.

Two edits can affect at most two of three disjoint chunks of a name, so a close candidate must
contain at least one of them. Joining on each name's three rarest chunks finds every such candidate
without a cross join, even though most names start with the same manufacturer.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import struct
from shelfrank.functions.text import replace_matches, trim_whitespace
from shelfrank.operators.ordering import top_n
from shelfrank.session import checkpoint_reliably

MAX_DISTANCE = 2
_CHUNK_LENGTH = 4
_NUM_CHUNKS = MAX_DISTANCE + 1


def _normalize_name(column: str) -> str:
    """Build SQL to lowercase a name, collapse whitespace and pad it so short names have enough chunks.

    Appending the same padding to two names does not change their edit distance.
    """
    normalized = replace_matches(f"lower({trim_whitespace(column)})", r"(?U)\s+", " ")
    return f"{normalized} || repeat('#', {_CHUNK_LENGTH * _NUM_CHUNKS})"


def _with_chunks(
    df: DataFrame, column: str, step: int, position_column: str
) -> DataFrame:
    with_positions = df.selectExpr(
        "*",
        f"explode(sequence(1, length({column}) - {_CHUNK_LENGTH - 1}, {step})) AS {position_column}",
    )
    return with_positions.selectExpr(
        "*", f"substr({column}, {position_column}, {_CHUNK_LENGTH}) AS chunk"
    )


def suggest_names(chip_names: DataFrame, chip_scores: DataFrame) -> DataFrame:
    """Suggest matches for `chip_names` (kind, chip_name) missing from `chip_scores` (kind, chip_name, score).

    Each unmatched name is returned with its `products` count and the closest known name that has a score.
    """
    unmatched = checkpoint_reliably(
        chip_names.groupBy("kind", "chip_name")
        .agg(expr("count(*) AS products"))
        .filter(f"{trim_whitespace('chip_name')} <> ''")
        .join(chip_scores, ["kind", "chip_name"], "left_anti")
        .selectExpr("*", f"{_normalize_name('chip_name')} AS written")
    )
    candidates = chip_scores.filter("score > 0").selectExpr(
        "kind",
        "chip_name AS suggested_name",
        "score AS suggested_score",
        f"{_normalize_name('chip_name')} AS meant",
    )
    chunk_index = _with_chunks(candidates, "meant", 1, "meant_at")
    frequencies = chunk_index.groupBy("kind", "chunk").count()
    chunks = _with_chunks(unmatched, "written", _CHUNK_LENGTH, "written_at").join(
        frequencies, ["kind", "chunk"], "left"
    )
    rarest_chunks = top_n(
        chunks,
        ["kind", "chip_name"],
        ["coalesce(count, 0)", "written_at"],
        _NUM_CHUNKS,
        "rarity",
    )
    suggestion = struct(
        distance="distance",
        suggested_name="suggested_name",
        suggested_score="suggested_score",
    )
    best_matches = (
        rarest_chunks.join(chunk_index, ["kind", "chunk"])
        .filter(f"abs(written_at - meant_at) <= {MAX_DISTANCE}")
        .selectExpr("*", f"levenshtein(written, meant, {MAX_DISTANCE}) AS distance")
        .groupBy("kind", "chip_name")
        .agg(expr(f"min({suggestion}) FILTER (WHERE distance >= 0) AS best"))
    )
    return unmatched.join(best_matches, ["kind", "chip_name"], "left").selectExpr(
        "kind",
        "chip_name",
        "products",
        "best.suggested_name",
        "best.suggested_score",
        "best.distance",
    )
