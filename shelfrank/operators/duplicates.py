"""Exact similarity join that finds all pairs of spec sheets with a Jaccard similarity of at least 0.8.

Identical sheets are deduplicated first. A qualifying pair differs in at most three columns, so at
least three of the six column groups match exactly (the pigeonhole filter of Arasu, Ganti and
Kaushik, 2006), and each combination of three groups forms a bucket key. Small buckets are compared
pairwise. Sheets in oversized buckets are instead joined on signatures built by deleting a few
values. Only qualifying pairs share such a join key, so the cost scales with the output size.
"""

from itertools import combinations

from pyspark.sql import DataFrame

from shelfrank.functions.sql import array, to_columns
from shelfrank.functions.text import folded
from shelfrank.operators.joins import skew_safe_join
from shelfrank.session import checkpoint_reliably

MIN_FACTS = 12
MAX_DIRECT_BUCKET = 64
_COPIES_PER_SHARD = 256

# A similarity of 0.8 requires at least this many shared values for each value that is not shared.
_MIN_SHARED_TO_DIFFERENT_RATIO = 4
_MAX_DIFFERENT_COLUMNS = 3

# Each group has a high-cardinality column, so every combination of three groups is selective.
_COLUMN_GROUPS = (
    ("reference", "anti_reflets", "type_de_dalle"),
    ("dimensions", "pdt_max", "memoire_ram"),
    ("date_sortie", "resolution", "puce_graphique_dediee"),
    ("processeur", "composition", "taille"),
    ("poids", "frequence", "stockage"),
    ("prix_public", "usb", "marque"),
)
_COLUMNS = [column for group in _COLUMN_GROUPS for column in group]


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join of `df` broadcasts neither side.

    Spark estimates sizes from the compressed sheets, ignoring arrays and explodes, so its estimates are far too low.
    """
    return df.hint("merge")


def _assign_buckets(sheets: DataFrame) -> DataFrame:
    buckets = array(
        f"xxhash64({index}, {', '.join(f'marks[{_COLUMNS.index(column)}]' for group in groups for column in group)})"
        for index, groups in enumerate(
            combinations(_COLUMN_GROUPS, len(_COLUMN_GROUPS) - _MAX_DIFFERENT_COLUMNS)
        )
    )
    return sheets.selectExpr("sheet", f"explode({buckets}) AS bucket")


def _pairs_by_deletion(sheets: DataFrame) -> DataFrame:
    """Find pairs whose values match after few enough deletions to guarantee the similarity threshold."""
    level = sheets.selectExpr(
        "sheet",
        "array_remove(marks, 0L) AS marks",
        "aggregate(marks, 0L, (total, mark) -> total ^ mark) AS rest",
        "0 AS deleted",
        "-1 AS last",
    )
    signatures = level
    for _ in range(_MAX_DIFFERENT_COLUMNS):
        level = (
            level.selectExpr("*", "posexplode(marks) AS (place, mark)")
            .filter("place > last")
            .selectExpr(
                "sheet",
                "marks",
                "rest ^ mark AS rest",
                "deleted + 1 AS deleted",
                "place AS last",
            )
        )
        signatures = signatures.unionByName(level)
    deletion_budget = (
        f"(size(marks) - deleted) DIV {_MIN_SHARED_TO_DIFFERENT_RATIO} - deleted"
    )
    # The side with more deletions emits one row per deletion count allowed on the other side.
    larger = signatures.filter(f"{deletion_budget} >= 0").selectExpr(
        "sheet AS one",
        "rest",
        f"explode(sequence(0, int(least(deleted, {deletion_budget})))) AS deleted",
    )
    smaller = signatures.filter(f"{deletion_budget} >= deleted").selectExpr(
        "sheet AS other", "rest", "deleted"
    )
    matched = _with_shuffle_hint(larger).join(smaller, ["rest", "deleted"])
    return matched.selectExpr("least(one, other) AS a", "greatest(one, other) AS b")


def _candidate_pairs(sheets: DataFrame, max_bucket_size: int) -> DataFrame:
    bucketed = _assign_buckets(sheets)
    shared_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    bucketed = checkpoint_reliably(
        skew_safe_join(_with_shuffle_hint(bucketed), shared_buckets, "bucket", "inner")
    )
    small_buckets = bucketed.filter(f"count <= {max_bucket_size}")
    pairs = (
        small_buckets.selectExpr("bucket", "sheet AS a")
        .join(_with_shuffle_hint(small_buckets), "bucket")
        .selectExpr("a", "sheet AS b")
    )
    large_buckets = bucketed.filter(f"count > {max_bucket_size}")
    if not large_buckets.isEmpty():
        pairs = pairs.unionByName(
            _pairs_by_deletion(
                sheets.join(_with_shuffle_hint(large_buckets), "sheet", "left_semi")
            )
        )
    return pairs.filter("a < b").distinct()


def _find_similar_sheets(sheets: DataFrame, max_bucket_size: int) -> DataFrame:
    def select_side(side: str) -> DataFrame:
        columns = ("facts", "size", "shards")
        return sheets.selectExpr(
            f"sheet AS {side}", *(f"{column} AS {column}_{side}" for column in columns)
        )

    shared_count = " + ".join(
        f"IF(facts_a[{index}] = facts_b[{index}], 1, 0)"
        for index in range(len(_COLUMNS))
    )
    return (
        _candidate_pairs(sheets, max_bucket_size)
        .join(_with_shuffle_hint(select_side("a")), "a")
        .join(_with_shuffle_hint(select_side("b")), "b")
        .selectExpr(
            "a",
            "b",
            "shards_a",
            "shards_b",
            f"{shared_count} AS shared",
            "size_a + size_b - shared AS either",
        )
        .filter(f"shared >= {_MIN_SHARED_TO_DIFFERENT_RATIO} * (either - shared)")
        .selectExpr("* EXCEPT (shared, either)", "shared / either AS similarity")
    )


def near_duplicates(
    spec_sheets: DataFrame, max_bucket_size: int = MAX_DIRECT_BUCKET
) -> DataFrame:
    """Find all product pairs with at least `MIN_FACTS` spec values each and a Jaccard similarity of 0.8 or more."""
    normalized = checkpoint_reliably(
        spec_sheets.selectExpr("product_id", f"{array(map(folded, _COLUMNS))} AS facts")
    )
    eligible = normalized.filter(f"size(array_compact(facts)) >= {MIN_FACTS}")
    sheets = checkpoint_reliably(
        eligible.groupBy("facts")
        .agg(*to_columns("min(product_id) AS sheet", "count(*) AS copies"))
        .selectExpr(
            "*",
            "size(array_compact(facts)) AS size",
            "transform(facts, (fact, place) -> IF(fact IS NULL, 0L, xxhash64(place, fact))) AS marks",
            f"ceil(copies / {_COPIES_PER_SHARD}) AS shards",
        )
    )
    exact_duplicates = sheets.filter("copies > 1").selectExpr(
        "sheet AS a",
        "sheet AS b",
        "shards AS shards_a",
        "shards AS shards_b",
        "1D AS similarity",
    )
    # Shard the products of heavily duplicated sheets to spread pair generation across tasks.
    product_sheets = eligible.join(_with_shuffle_hint(sheets), "facts")
    product_shards = checkpoint_reliably(
        product_sheets.selectExpr(
            "sheet", "pmod(xxhash64(product_id), shards)", "product_id"
        )
    )
    pairs = _find_similar_sheets(sheets, max_bucket_size).unionByName(exact_duplicates)
    for side in "ab":
        sharded = pairs.selectExpr(
            "*", f"explode(sequence(0, shards_{side} - 1)) AS shard_{side}"
        )
        pairs = _with_shuffle_hint(sharded).join(
            product_shards.toDF(side, f"shard_{side}", f"owner_{side}"),
            [side, f"shard_{side}"],
        )
    return pairs.filter("a <> b OR owner_a < owner_b").selectExpr(
        "least(owner_a, owner_b) AS product_a",
        "greatest(owner_a, owner_b) AS product_b",
        "similarity",
    )
