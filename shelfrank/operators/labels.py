"""Group synonymous spec labels.

Labels are linked in two ways. Their text may match after normalizing accents, punctuation, stop
words, plurals and word order. Or they may have similar distributions of informative values, as two
labels for colour would. Yes, no and bare numbers are uninformative, and any other value is weighted
lower the more evenly it is distributed across labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import array, literal
from shelfrank.functions.text import folded, extract_all_matches, replace_matches
from shelfrank.operators.components import connected_components
from shelfrank.operators.joins import skew_safe_join
from shelfrank.session import checkpoint_reliably

# Accented French letters and their ASCII equivalents; French articles and prepositions.
_ACCENTED = "àâäçéèêëîïôöùûüÿ"
_PLAIN = "aaaceeeeiioouuuy"
_STOP_WORDS = ("d", "de", "des", "du", "en", "l", "la", "le", "les")
_UNINFORMATIVE_VALUE_PATTERN = r"^(?:oui|non|n/c|[\d.,\s]++)\z"

_MIN_SHARED_VALUES = 3
_MOST_FREQUENT_LABEL = "min(struct(-pages, label)).label"


def _match_by_stems(labels: DataFrame) -> DataFrame:
    words = extract_all_matches(
        f"translate(label, '{_ACCENTED}', '{_PLAIN}')", r"[\p{L}\d]+", 0
    )
    singular = replace_matches("word", r"(?<=\p{L}{3})[sx]\z", "")
    stems = f"sort_array(transform(array_except({words}, {array(map(literal, _STOP_WORDS))}), word -> {singular}))"
    stemmed = labels.selectExpr("*", f"{stems} AS stems").filter("size(stems) > 0")
    hubs = stemmed.groupBy("stems").agg(expr(f"{_MOST_FREQUENT_LABEL} AS hub"))
    return (
        stemmed.join(hubs, "stems")
        .filter("label <> hub")
        .selectExpr("label", "hub", "'wording' AS evidence")
    )


def _match_by_value_overlap(
    counts: DataFrame, labels: DataFrame, min_overlap: float
) -> DataFrame:
    """Match labels by weighted value overlap, comparing each only with the most frequent label for each of its values.

    Values are weighted by their effective label count (inverse Simpson index), which an outlier row
    barely affects. Overlap is relative to the label's own weighted values, so it does not decrease
    as the number of synonyms grows.
    """
    shares = counts.join(labels, "label").selectExpr(
        "label", "value", "uses", "uses / pages AS share"
    )
    effective_label_count = "pow(sum(share), 2) / sum(share * share)"
    value_weights = shares.groupBy("value").agg(
        expr("min(struct(-uses, label)).label AS hub"),
        expr(f"1 / (1 + ln({effective_label_count})) AS weight"),
    )
    weighted = checkpoint_reliably(skew_safe_join(shares, value_weights, "value"))
    totals = weighted.groupBy("label").agg(expr("sum(weight * share) AS total"))
    informative = weighted.filter(
        f"value NOT RLIKE {literal(_UNINFORMATIVE_VALUE_PATTERN)}"
    )
    candidates = informative.filter("label <> hub").select("label", "hub").distinct()
    return (
        candidates.join(informative.drop("hub"), "label")
        .join(
            informative.selectExpr("label AS hub", "value", "share AS hub_share"),
            ["hub", "value"],
        )
        .groupBy("label", "hub")
        .agg(
            expr("sum(weight * least(share, hub_share)) AS overlap"),
            expr("count(*) AS shared_values"),
        )
        .join(totals, "label")
        .filter(
            f"overlap >= {literal(min_overlap)} * total AND shared_values >= {_MIN_SHARED_VALUES}"
        )
        .selectExpr("label", "hub", "'values' AS evidence")
    )


def unify_labels(pairs: DataFrame, min_overlap: float = 0.6) -> DataFrame:
    """Map each `label` in a long-format spec table to its canonical `unified_label`, with the match `evidence`.

    The canonical label is the most frequent in its group. `evidence` is null for canonical and unmatched labels.
    """
    counts = checkpoint_reliably(
        pairs.groupBy("label", expr(f"{folded('value')} AS value")).agg(
            expr("count(*) AS uses")
        )
    )
    labels = checkpoint_reliably(
        counts.groupBy("label").agg(expr("sum(uses) AS pages"))
    )
    edges = checkpoint_reliably(
        _match_by_stems(labels).unionByName(
            _match_by_value_overlap(counts, labels, min_overlap)
        )
    )
    roots = connected_components(edges.selectExpr("label AS a", "hub AS b")).toDF(
        "label", "root"
    )
    endpoints = edges.selectExpr(
        "posexplode(array(hub, label)) AS (side, label)", "evidence"
    )
    evidence = endpoints.groupBy("label").agg(
        expr("max(struct(side, evidence)).evidence AS evidence")
    )
    members = checkpoint_reliably(
        labels.join(roots, "label", "left")
        .join(evidence, "label", "left")
        .selectExpr("* EXCEPT (root)", "coalesce(root, label) AS root")
    )
    canonical_labels = members.groupBy("root").agg(
        expr(f"{_MOST_FREQUENT_LABEL} AS unified_label"), expr("count(*) AS wordings")
    )
    return skew_safe_join(members, canonical_labels, "root").selectExpr(
        "label",
        "unified_label",
        "IF(label = unified_label, NULL, evidence) AS evidence",
        "pages",
        "wordings",
    )
