"""Parse product pages into offers and into long- and wide-format spec tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shelfrank.functions.extractors import extract_first_offer, extract_spec_cells
from shelfrank.functions.sql import array, to_columns, literal, quoted, struct
from shelfrank.functions.text import (
    normalize_spec_label,
    normalize_spec_value,
    trim_whitespace,
)
from shelfrank.operators.ordering import newest
from shelfrank.operators.pages import (
    get_latest_fetches,
    filter_successful_fetches,
    with_attempt_counts,
)
from shelfrank.sources.schemas import SPEC_LABELS

# Labels that would collide with a listing column, by either its internal name or its name on the site.
LISTING_LABELS = ("product_id", "url", "image_url", "price", "prix", "snapshot_ts")

# With more inlined lookups, Spark generates a method too large for the JVM to JIT-compile.
_MAX_INLINE_LABELS = 24


def _cells_to_specs(pages: DataFrame) -> DataFrame:
    """Replace `cells` with a `specs` map. For duplicate labels, the last value sorts first and is kept."""
    pair_struct = struct(
        label=normalize_spec_label("cell.raw_label"),
        age="-place",
        value=normalize_spec_value("cell.raw_value"),
    )
    is_last = (
        "pair.label IS NOT NULL AND NOT pair.label <=> get(pairs, place - 1).label"
    )
    entries = f"transform(filter(pairs, (pair, place) -> {is_last}), pair -> (pair.label, pair.value))"
    with_pairs = pages.selectExpr(
        "*", f"sort_array(transform(cells, (cell, place) -> {pair_struct})) AS pairs"
    )
    return with_pairs.selectExpr(
        "* EXCEPT (cells, pairs)", f"map_from_entries({entries}) AS specs"
    )


def parse_sheets(pages: DataFrame) -> DataFrame:
    """Replace `html` with `specs`, a map from normalized label to normalized value.

    Each sheet remains a single row, so converting to wide format needs no pivot or shuffle.
    """
    return _cells_to_specs(
        pages.withColumn("cells", extract_spec_cells(pages.sparkSession)).drop("html")
    )


def get_latest_sheets(
    fetches: DataFrame, target_urls: DataFrame | None = None
) -> DataFrame:
    """Return the `specs` of each URL's latest page, if non-empty, optionally limited to `target_urls`."""
    sheets = parse_sheets(filter_successful_fetches(fetches))
    return (
        get_latest_fetches(sheets, ["specs"], wanted=target_urls)
        .filter("size(specs) > 0")
        .selectExpr("url", "specs")
    )


def explode_specs(sheets: DataFrame) -> DataFrame:
    """Explode `specs` into long format, with one row per `label` and `value` pair."""
    return sheets.selectExpr("* EXCEPT (specs)", "explode(specs) AS (label, value)")


def spec_columns(
    sheets: DataFrame, labels: Mapping[str, str] = SPEC_LABELS
) -> DataFrame:
    """Convert `specs` to wide format. `labels` maps each output column name to its spec label."""
    other_columns = [name for name in sheets.columns if name != "specs"]
    label_literals = list(map(literal, labels.values()))
    if len(label_literals) <= _MAX_INLINE_LABELS:
        value_exprs = [f"try_element_at(specs, {label})" for label in label_literals]
    else:
        lookup_expr = f"transform({array(label_literals)}, wanted -> try_element_at(specs, wanted)) AS specs"
        sheets = sheets.selectExpr(*map(quoted, other_columns), lookup_expr)
        value_exprs = [f"get(specs, {index})" for index in range(len(label_literals))]
    return sheets.selectExpr(*map(quoted, other_columns), *value_exprs).toDF(
        *other_columns, *labels
    )


def discover_labels(sheets: DataFrame) -> list[str]:
    """Return the sorted, distinct labels for the wide schema, excluding any that collide with listing columns."""
    pairs = explode_specs(sheets).filter(
        f"label NOT IN ({', '.join(map(literal, LISTING_LABELS))})"
    )
    return sorted(row.label for row in pairs.select("label").distinct().collect())


def column_profile(wide_specs: DataFrame, labels: list[str]) -> DataFrame:
    """Count the non-null and distinct values in each of the trailing `labels` columns."""
    # Labels are arbitrary text, so reference the columns by position.
    aliases = [f"c{index}" for index in range(len(wide_specs.columns))]
    values_array = (
        f"CAST({array(aliases[len(aliases) - len(labels) :])} AS ARRAY<STRING>)"
    )
    return (
        wide_specs.toDF(*aliases)
        .selectExpr(f"posexplode({values_array}) AS (place, value)")
        .groupBy("place")
        .agg(
            *to_columns(
                "count(value) AS filled", "count(DISTINCT value) AS distinct_values"
            )
        )
        .selectExpr(
            f"string(get({array(map(literal, labels))}, place)) AS label",
            "filled",
            "distinct_values",
        )
    )


def urls_without_specs(
    listing: DataFrame, sheets: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the `kind`, `url` and `attempts` of listed pages that have no spec sheet yet."""
    missing_urls = listing.select("url").distinct().join(sheets, "url", "left_anti")
    return with_attempt_counts(missing_urls, fetches, ["url"]).selectExpr(
        "'detail' AS kind", "url", "attempts"
    )


def with_missing_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing `columns` as null strings, leaving existing columns unchanged."""
    return df.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in columns if name not in df.columns)
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name and deduplicate by product, keeping the entire row from its latest batch."""
    combined, *remaining_batches = (
        batch.selectExpr("*", f"{index} AS batch_no")
        for index, batch in enumerate(batches)
    )
    for batch in remaining_batches:
        combined = combined.unionByName(batch, allowMissingColumns=True)
    columns = [
        name for name in combined.columns if name not in ("product_id", "batch_no")
    ]
    return newest(combined, ["product_id"], ["batch_no"], columns)


def upsert_sheets(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `existing`, replacing matched rows entirely and recording each `merge_action`."""
    columns = [
        name
        for name in dict.fromkeys([*existing.columns, *incoming.columns])
        if name != "product_id"
    ]

    def pack_as_struct(sheets: DataFrame, alias: str) -> DataFrame:
        return with_missing_text_columns(sheets, columns).selectExpr(
            "product_id", f"struct({', '.join(columns)}) AS {alias}"
        )

    merged = pack_as_struct(existing, "old").join(
        pack_as_struct(incoming, "new"), "product_id", "full"
    )
    action = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'updated' END"
    return merged.selectExpr("*", "coalesce(new, old) AS winner").selectExpr(
        "product_id", "winner.*", f"{action} AS merge_action"
    )


def changed_values(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per field that differs between a product's `existing` sheet and its `incoming` specs."""
    fields = array(
        struct(
            field=literal(column),
            old=column,
            new=f"try_element_at(specs, {literal(label)})",
        )
        for column, label in SPEC_LABELS.items()
    )
    return (
        existing.join(incoming, "product_id")
        .selectExpr("product_id", f"inline({fields})")
        .filter("NOT old <=> new")
        .selectExpr(
            "product_id",
            "field",
            f"nullif({trim_whitespace('old')}, '') AS old_value",
            f"nullif({trim_whitespace('new')}, '') AS new_value",
            """CASE WHEN old_value IS NULL THEN 'added'
                    WHEN new_value IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
        )
        .filter("NOT old_value <=> new_value")
    )


def leading_offers(
    fetches: DataFrame, target_urls: DataFrame | None = None
) -> DataFrame:
    """Return the first `seller` and `offer_url`, if any, on each URL's latest page, optionally limited to `target_urls`."""
    parsed = filter_successful_fetches(fetches).withColumn(
        "offer", extract_first_offer(fetches.sparkSession)
    )
    offers = get_latest_fetches(parsed, ["offer"], wanted=target_urls)
    return offers.filter("offer IS NOT NULL").selectExpr("url", "offer.*")
