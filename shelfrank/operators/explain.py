"""Score explanations and product summaries, as rows and as text. None of these transformations shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfrank.functions.sql import sum_terms, array, literal, alias_exprs, struct
from shelfrank.functions.text import format_decimal, escape_html, format_integer_part
from shelfrank.operators.scoring import POINTS_PREFIX, rule_names

_SIDE_OPERATORS = {"plus": ">", "minus": "<"}
_SEPARATOR = "' / '"
_MAX_LINE_LENGTH = 100
_ZERO_IF_UNKNOWN = ("cpu_benchmark", "single_core_benchmark", "gpu_benchmark", "height")

_CLOCK_RANGE_SQL = "IF(min_freq IS NULL OR max_freq IS NULL, NULL, format_string('%.1f à %.1f GHz', min_freq, max_freq))"
# Summary card lines, in French to match the site. A line is null if a value it needs is missing.
_CARD_LINES = {
    "title": "concat(brand, ' ', model)",
    "screen_line": f"""concat(
        'Écran de ', {format_decimal("screen_in")}, '" ', panel, IF(anti_glare = 'oui', ' (anti-reflets)', ''))""",
    "resolution_line": "concat('Résolution ', resolution)",
    "cpu_line": f"""concat(
        'Processeur ', cpu_label, ' (', {format_integer_part("cores")}, ' x ', {_CLOCK_RANGE_SQL}, ') - (', cpu_benchmark, ')')""",
    "gpu_line": "concat('Carte graphique: ', gpu_label, ' - (', gpu_benchmark, ')')",
    "ram_line": f"concat('Ram: ', {format_integer_part('ram_gb')}, ' Go')",
    "storage": "storage",
    "price_line": f"concat({format_decimal('price')}, ' € (min ', {format_decimal('price_min')}, ' €)')",
}


def _with_reasons(scored: DataFrame) -> DataFrame:
    """Add `plus` and `minus` arrays of the rules that raise and lower the total, largest contribution first."""
    reasons = array(
        struct(
            weakness=f"-round(abs({POINTS_PREFIX}{rule}), 9)",
            rule_no=str(index),
            rule=literal(rule),
            points=POINTS_PREFIX + rule,
        )
        for index, rule in enumerate(rule_names(scored))
    )
    typed_reasons = f"CAST({reasons} AS ARRAY<STRUCT<weakness: DOUBLE, rule_no: INT, rule: STRING, points: DOUBLE>>)"
    side_exprs = {
        side: f"filter(reasons, r -> r.weakness < 0 AND r.points {op} 0)"
        for side, op in _SIDE_OPERATORS.items()
    }
    return scored.selectExpr("*", f"sort_array({typed_reasons}) AS reasons").selectExpr(
        "* EXCEPT (reasons)", *alias_exprs(side_exprs)
    )


def score_reasons(scored: DataFrame) -> DataFrame:
    """Return one row per product and contributing rule, with its sign (`side`) and rank on that side (`place`)."""
    return (
        _with_reasons(scored)
        .selectExpr(
            "product_id",
            "explode(map('plus', `plus`, 'minus', `minus`)) AS (side, reasons)",
        )
        .selectExpr("product_id", "side", "posexplode(reasons) AS (index, reason)")
        .selectExpr(
            "product_id", "reason.rule", "side", "index + 1 AS place", "reason.points"
        )
    )


def _reason_line_sql(side: str) -> str:
    """Build SQL that appends reasons until the line is too long. Only a line with room left ends in the separator."""
    appended = "line || format_string('%.5s: %.2f', r.rule, r.points)"
    with_separator = (
        f"{appended} || IF(length({appended}) > {_MAX_LINE_LENGTH}, '', {_SEPARATOR})"
    )
    return f"aggregate(`{side}`, '', (line, r) -> IF(line = '' OR endswith(line, {_SEPARATOR}), {with_separator}, line))"


def with_explanation(scored: DataFrame) -> DataFrame:
    """Add `total_line`, `plus_line` and `minus_line`, such as 'heigh: 0.48 / sshd: 0.10 / '."""
    return _with_reasons(scored).selectExpr(
        "* EXCEPT (`plus`, `minus`)",
        "format_string('total: %.2f', total) AS total_line",
        *(f"{_reason_line_sql(side)} AS {side}_line" for side in _SIDE_OPERATORS),
    )


def coverage(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Report which `features` are missing for each product and how many points they still contributed.

    A null scores as average, but a missing value stored as 0 is scored as a real measurement.
    """
    missing_checks = {
        name: (
            f"{name} IS NULL OR {name} = 0"
            if name in _ZERO_IF_UNKNOWN
            else f"{name} IS NULL"
        )
        for name in features
    }
    missing_names = array(
        f"IF({is_missing}, {literal(name)}, NULL)"
        for name, is_missing in missing_checks.items()
    )
    points_from_missing = sum_terms(
        f"IF({is_missing}, {POINTS_PREFIX}{name}, 0)"
        for name, is_missing in missing_checks.items()
    )
    return scored.selectExpr(
        "*", f"array_compact(CAST({missing_names} AS ARRAY<STRING>)) AS gaps"
    ).selectExpr(
        "product_id",
        "total",
        f"1 - try_divide(size(gaps), {len(missing_checks)}) AS coverage",
        "array_join(gaps, ', ') AS unknown_features",
        f"{points_from_missing} AS points_from_unknowns",
    )


def summary_cards(catalog: DataFrame) -> DataFrame:
    """Return the summary card lines and URLs for each product."""
    return catalog.selectExpr(
        "product_id", *alias_exprs(_CARD_LINES), "url", "image_url"
    )


def with_html_card(scored: DataFrame) -> DataFrame:
    """Add the summary card and score explanation as one `html` fragment.

    The content is scraped, so all text is escaped and only HTTP(S) URLs become links.
    """

    def element_sql(tag: str, text: str) -> str:
        return f"'<{tag}>' || {escape_html(text)} || '</{tag}>'"

    def safe_url_sql(column: str) -> str:
        return escape_html(f"IF({column} RLIKE '^https?://', {column}, NULL)")

    title, *lines = _CARD_LINES.values()
    parts = [
        "'<article>'",
        f"""'<img alt="" src="' || {safe_url_sql("image_url")} || '">'""",
        element_sql("h2", f"coalesce({title}, product_id)"),
        "'<ul>'",
        *(element_sql("li", f"nullif({line}, '')") for line in lines),
        "'</ul>'",
        f"""'<a href="' || {safe_url_sql("url")} || '">Fiche complète</a>'""",
        element_sql("pre", r"concat_ws('\n', total_line, plus_line, minus_line)"),
        "'</article>'",
    ]
    return with_explanation(scored).selectExpr(
        "*", f"concat_ws('', {', '.join(parts)}) AS html"
    )
