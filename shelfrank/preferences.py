"""Buyer preferences: price basis, scoring rules and filters."""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from shelfrank.formulas import Formula
from shelfrank.functions.easing import EASINGS, ease
from shelfrank.functions.sql import literal
from shelfrank.functions.text import finite_or_null, number, token_at
from shelfrank.sources.schemas import CATALOG_SCHEMA, TEXT

CHOSEN_PRICE = "chosen_price"

# Predicate selecting the products to score for each price basis. List prices also apply to out-of-stock products.
POPULATION_FILTERS = {
    "price": "price IS NOT NULL",
    "price_min": "price IS NOT NULL",
    "list_price": "TRUE",
}

_COMPARISONS = {"above": ">", "below": "<", "equal": "="}
_NUMBER_KINDS = ("linear", *EASINGS, *_COMPARISONS)
_TEXT_KINDS = ("contains", "one_of")
TEXT_FEATURES = tuple(field.name for field in CATALOG_SCHEMA if field.dataType == TEXT)
_RESERVED_NAMES = (
    *CATALOG_SCHEMA.names,
    CHOSEN_PRICE,
    "specs",
    "spec_points",
    "total",
    "score",
    "position",
)


def _get_feature_error(
    feature: str, label: str | None, *extra_features: str
) -> str | None:
    if label is None:
        return (
            None
            if feature in (*CATALOG_SCHEMA.names, *extra_features)
            else "unknown_feature"
        )
    return (
        None
        if re.fullmatch("[a-z][a-z0-9_]*", feature) and feature not in _RESERVED_NAMES
        else "unusable_name"
    )


@dataclass(frozen=True)
class Rule:
    """One term of a score: `weight` times a function of one feature, or of its z-score if `scaled`.

    `kind` selects the function: 'linear' or an easing; 'above', 'below' or 'equal' against
    `threshold`; 'contains' or 'one_of' against `terms`; or 'formula', any SQL expression with `{x}`
    as a placeholder for the value.

    If `label` is set, the value comes from that scraped spec and `feature` is its alias. Text
    kinds use the raw value; all other kinds parse its first token as a number.
    """

    feature: str
    kind: str
    weight: float | None
    scaled: bool = False
    threshold: float | None = None
    terms: Sequence[str] = ()
    formula: str | None = None
    label: str | None = None

    @property
    def reads_text(self) -> bool:
        """Whether the feature is text, which cannot be scaled."""
        return (
            self.feature in TEXT_FEATURES
            if self.label is None
            else self.kind in _TEXT_KINDS
        )

    def problem(self) -> str | None:
        """Return a validation error code, or None if the rule is valid."""
        if error := _get_feature_error(self.feature, self.label, CHOSEN_PRICE):
            return error
        if self.weight is None or not math.isfinite(self.weight):
            return "missing_weight"
        if self.kind == "formula":
            return None if self.formula else "missing_formula"
        if self.kind not in _NUMBER_KINDS + _TEXT_KINDS:
            return "unknown_kind"
        if (self.kind in _TEXT_KINDS) != self.reads_text:
            return "kind_unfit_for_type"
        if self.kind in _COMPARISONS and (
            self.threshold is None or math.isnan(self.threshold)
        ):
            return "missing_threshold"
        if self.kind in _TEXT_KINDS and not self.terms:
            return "missing_terms"
        return None

    def points(self, value: str) -> str:
        """Build SQL for the rule's points from the SQL expression `value`. Nulls score 0."""
        if self.kind == "formula":
            expr = f"IF({value} IS NULL, NULL, {self.formula.replace('{x}', value)})"
        elif self.kind == "contains":
            expr = " OR ".join(
                f"contains({value}, {literal(term)})" for term in self.terms
            )
        elif self.kind == "one_of":
            expr = f"{value} IN ({', '.join(map(literal, self.terms))})"
        elif self.kind in _COMPARISONS:
            expr = f"double({value}) {_COMPARISONS[self.kind]} {literal(float(self.threshold))}"
        else:
            expr = (
                value if self.kind == "linear" else ease(f"double({value})", self.kind)
            )
        return f"coalesce({literal(float(self.weight))} * double({expr}), 0D)"


# SQL equivalent of `Rule.problem` for the rule table, which supports neither formulas nor labels.
RULE_ROW_ERROR_EXPR = f"""CASE
    WHEN feature NOT IN {(CHOSEN_PRICE, *CATALOG_SCHEMA.names)} THEN 'unknown_feature'
    WHEN {finite_or_null("weight")} IS NULL THEN 'missing_weight'
    WHEN kind NOT IN {_NUMBER_KINDS + _TEXT_KINDS} THEN 'unknown_kind'
    WHEN (kind IN {_TEXT_KINDS}) <> (feature IN {TEXT_FEATURES}) THEN 'kind_unfit_for_type'
    WHEN kind IN {tuple(_COMPARISONS)} AND nanvl(threshold, NULL) IS NULL THEN 'missing_threshold'
    WHEN kind IN {_TEXT_KINDS} AND array_max(terms) IS NULL THEN 'missing_terms' END"""


def rule_row_points_expr(rule: str, numeric_expr: str, text_expr: str) -> str:
    """Build `Rule.points` SQL for a valid rule table row, given its struct and its feature as a number and as text."""
    exprs_by_kind = {
        "linear": numeric_expr,
        "contains": f"exists({rule}.terms, term -> contains({text_expr}, term))",
        **{
            kind: f"{numeric_expr} {op} {rule}.threshold"
            for kind, op in _COMPARISONS.items()
        },
        **{kind: ease(numeric_expr, kind) for kind in EASINGS},
        "one_of": f"array_contains({rule}.terms, {text_expr})",
    }
    cases = " ".join(
        f"WHEN {literal(kind)} THEN double({expr})"
        for kind, expr in exprs_by_kind.items()
    )
    return f"coalesce({rule}.weight * CASE {rule}.kind {cases} END, 0D)"


# Predicate template for each constraint test. At least one value must match; for the last two, none may.
_CONSTRAINT_PREDICATES = {
    "at_least": "{} >= {}",
    "at_most": "{} <= {}",
    "above": "{} > {}",
    "below": "{} < {}",
    "one_of": "{} = {}",
    "contains": "contains({}, {})",
    "none_of": "{} = {}",
    "lacks": "contains({}, {})",
}


@dataclass(frozen=True)
class Constraint:
    """A filter on a catalog feature, or on the scraped spec `label` aliased as `feature`.

    A spec is read as text or as a number, depending on the type of `values`. Nulls pass only
    the 'none_of' and 'lacks' tests.
    """

    feature: str
    test: str
    values: Sequence[str | float]
    label: str | None = None

    @property
    def reads_text(self) -> bool:
        """Whether the feature is compared as text."""
        if self.label is None:
            return self.feature in TEXT_FEATURES
        return any(isinstance(value, str) for value in self.values)

    def problem(self) -> str | None:
        """Return a validation error code, or None if the constraint is valid."""
        if error := _get_feature_error(self.feature, self.label):
            return error
        if self.test not in _CONSTRAINT_PREDICATES:
            return "unknown_test"
        if not self.values or isinstance(self.values, str):
            return "missing_values"
        if any(isinstance(value, str) != self.reads_text for value in self.values):
            return "value_unfit_for_type"
        return None

    def condition(self) -> str:
        """Build a SQL predicate for products that satisfy the constraint."""
        any_match = " OR ".join(
            _CONSTRAINT_PREDICATES[self.test].format(self.feature, literal(value))
            for value in self.values
        )
        return (
            f"({any_match}) IS NOT TRUE"
            if self.test in ("none_of", "lacks")
            else f"({any_match})"
        )


# Feature and predicate template for each filter. A null feature fails every filter except `brand_not`.
_FILTER_PREDICATES = {
    "cpu_above": ("cpu_benchmark", "{} > {}"),
    "gpu_above": ("gpu_benchmark", "{} > {}"),
    "screen_from": ("screen_in", "{} >= {}"),
    "screen_to": ("screen_in", "{} <= {}"),
    "res_from": ("res_width", "{} >= {}"),
    "type_c_pattern": ("type_c", "{} RLIKE {}"),
    "brand_is": ("brand", "{} = {}"),
    "brand_not": ("brand", "{} IS DISTINCT FROM {}"),
    "model_has": ("model", "contains({}, {})"),
    "url_lacks": ("url", "NOT contains({}, {})"),
}
FILTER_NAMES = tuple(_FILTER_PREDICATES)
FILTERED_FEATURES = tuple(
    dict.fromkeys(feature for feature, _ in _FILTER_PREDICATES.values())
)

# Equivalent of `Filters.condition` for a product joined to a profile row. The regex is most expensive, so it goes last.
PROFILE_ROW_CONDITION = " AND ".join(
    f"({name} IS NULL OR {template.format(feature, name)})"
    for name, (feature, template) in sorted(
        _FILTER_PREDICATES.items(), key=lambda entry: entry[0] == "type_c_pattern"
    )
)


@dataclass(frozen=True)
class Filters:
    """Product filters: the built-in ones (disabled when None), custom constraints in `demands`, and `formulas`."""

    cpu_above: int | None = None
    gpu_above: int | None = None
    screen_from: float | None = None
    screen_to: float | None = None
    res_from: int | None = None
    type_c_pattern: str | None = None
    brand_is: str | None = None
    brand_not: str | None = None
    model_has: str | None = None
    url_lacks: str | None = None
    demands: Sequence[Constraint] = ()
    formulas: Sequence[str] = ()

    def checked_formulas(self) -> list[Formula]:
        """Parse and validate the formulas; raises `FormulaError` if any is invalid."""
        if isinstance(self.formulas, str):
            raise ValueError("formulas must be a list of texts.")
        return list(map(Formula, self.formulas))

    def columns(self) -> list[str]:
        """Return the columns referenced by the filters."""
        formula_columns = (
            name for formula in self.checked_formulas() for name in formula.columns
        )
        return list(dict.fromkeys([*self.tests(), *formula_columns]))

    def tests(self) -> dict[str, str]:
        """Return the combined SQL predicate for each filtered feature."""
        conditions: dict[str, list[str]] = {}
        for name, (feature, template) in _FILTER_PREDICATES.items():
            if (value := getattr(self, name)) is not None:
                conditions.setdefault(feature, []).append(
                    template.format(feature, literal(value))
                )
        for constraint in self.demands:
            conditions.setdefault(constraint.feature, []).append(constraint.condition())
        return {
            feature: " AND ".join(predicates)
            for feature, predicates in conditions.items()
        }

    def condition(self) -> str:
        """Combine all filters into one SQL predicate. The formulas' group aggregates must already be available."""
        return " AND ".join(self.steps().values()) or "TRUE"

    def steps(self) -> dict[str, str]:
        """Return the predicates from `tests`, followed by each formula's predicate keyed by its text."""
        return self.tests() | {
            formula.text: formula.condition for formula in self.checked_formulas()
        }


# Default scoring rules. Their order breaks ties between equal contributions when explaining a score.
DEFAULT_RULES = (
    Rule(CHOSEN_PRICE, "linear", -3, scaled=True),
    Rule("single_core_benchmark", "linear", 0.5, scaled=True),
    Rule("cores", "linear", 0.5, scaled=True),
    Rule("ram_gb", "linear", 0.2, scaled=True),
    Rule("gpu_benchmark", "log_asym", 1.5, scaled=True),
    Rule("min_freq", "linear", 0.2, scaled=True),
    Rule("max_freq", "linear", 0.2, scaled=True),
    Rule("tdp_w", "linear", -0.15, scaled=True),
    Rule("hdd_speed", "equal", 0.1, threshold=7200),
    Rule("sshd", "linear", 0.1),
    Rule("ssd_size", "above", 0.1, scaled=True, threshold=0),
    Rule("ssd_size", "sqrt", 0.1, scaled=True),
    Rule("weight_kg", "linear", -0.5, scaled=True),
    Rule("height", "linear", -0.5, scaled=True),
    Rule("screen_in", "below", -3, threshold=13.3),
    Rule("screen_in", "below", -2, threshold=14),
    Rule("screen_in", "above", -3, threshold=15.6),
    Rule("screen_to_body", "linear", 0.2, scaled=True),
    Rule("res_width", "below", -2, threshold=1920),
    Rule("res_width", "above", 0.3, threshold=1920),
    Rule("material", "contains", 0.4, terms=("Aluminium", "Métal")),
    Rule("material", "contains", -0.4, terms=("Plastique",)),
    Rule("type_c", "contains", 0.1, terms=("Gen 1",)),
    Rule("type_c", "contains", 0.2, terms=("Gen 2",)),
    Rule("type_c", "contains", 0.6, terms=("Thunderbolt",)),
    Rule("type_c", "contains", 0.2, terms=("Charging",)),
    Rule("brand", "one_of", 1, terms=("Dell",)),
    Rule("url", "contains", 0, terms=("rog",)),
)

# Default filters: a capable processor, a mid-sized full-HD screen and Thunderbolt.
DEFAULT_FILTERS = Filters(
    cpu_above=3000,
    screen_from=13.3,
    screen_to=15.6,
    res_from=1920,
    type_c_pattern="Thunderbolt",
)


@dataclass(frozen=True)
class Preferences:
    """One buyer's preferences, validated on construction so that typos fail before any job starts."""

    price_basis: str = "price_min"
    rules: Sequence[Rule] = DEFAULT_RULES
    filters: Filters = DEFAULT_FILTERS

    def __post_init__(self) -> None:
        if self.price_basis not in POPULATION_FILTERS:
            raise ValueError(
                f"Unknown price basis {self.price_basis!r}; choose one of {', '.join(POPULATION_FILTERS)}."
            )
        self.filters.checked_formulas()
        definitions = {}
        for criterion in (*self.rules, *self.filters.demands):
            if error := criterion.problem():
                raise ValueError(
                    f"Unusable {type(criterion).__name__.lower()} ({error}): {criterion}"
                )
            if definitions.setdefault(
                criterion.feature, (criterion.label, criterion.reads_text)
            ) != (criterion.label, criterion.reads_text):
                raise ValueError(
                    f"{criterion.feature} names two different readings of the specs."
                )

    def updated(self, settings: Mapping[str, Any]) -> Self:
        """Return a copy with any of `price_basis`, `rules` and `filters` overridden from parsed JSON."""
        overrides = dict(settings)
        if "rules" in overrides:
            overrides["rules"] = tuple(Rule(**rule) for rule in overrides["rules"])
        if "filters" in overrides:
            constraints = tuple(
                Constraint(**constraint)
                for constraint in overrides["filters"].get("demands", ())
            )
            overrides["filters"] = Filters(
                **{**overrides["filters"], "demands": constraints}
            )
        return replace(self, **overrides)

    @property
    def population(self) -> str:
        """SQL predicate selecting the products to score."""
        return POPULATION_FILTERS[self.price_basis]

    def rules_by_feature(self) -> dict[str, list[Rule]]:
        """Group the rules by input column, in order of first appearance."""
        grouped: dict[str, list[Rule]] = {}
        for rule in self.rules:
            grouped.setdefault(
                self.price_basis if rule.feature == CHOSEN_PRICE else rule.feature, []
            ).append(rule)
        return grouped

    def columns(self) -> list[str]:
        """Return the feature columns required for scoring and filtering."""
        required = [
            "product_id",
            "price",
            self.price_basis,
            *self.rules_by_feature(),
            *self.filters.columns(),
        ]
        return list(dict.fromkeys(required))

    def labelled(self) -> list[Rule | Constraint]:
        """Return the rules and constraints that reference a scraped spec."""
        return [
            criterion
            for criterion in (*self.rules, *self.filters.demands)
            if criterion.label is not None
        ]

    def wished_labels(self) -> list[tuple[str, str, str]]:
        """Return (kind, feature or formula text, label) for each spec reference in a rule, constraint or formula."""
        references = [
            (type(criterion).__name__.lower(), criterion.feature, criterion.label)
            for criterion in self.labelled()
        ]
        formulas = self.filters.checked_formulas()
        return references + [
            ("formula", formula.text, label)
            for formula in formulas
            for label in formula.labels.values()
        ]

    def scraped(self) -> dict[str, str]:
        """Map each scraped spec's column name to the SQL that extracts it from the `specs` map."""

        def spec_expr(label: str, as_text: bool = True) -> str:
            text = f"try_element_at(specs, {literal(label)})"
            return text if as_text else number(token_at(text, 0))

        columns = {
            criterion.feature: spec_expr(criterion.label, criterion.reads_text)
            for criterion in self.labelled()
        }
        for formula in self.filters.checked_formulas():
            columns |= {
                name: spec_expr(label) for name, label in formula.labels.items()
            }
        return columns

    def only(self, predicate: Callable[[Rule], bool]) -> Self:
        """Return a copy with only the rules that match `predicate`."""
        return replace(self, rules=tuple(filter(predicate, self.rules)))

    def with_weights(self, feature: str, *weights: float) -> Self:
        """Return a copy with new weights for a feature's rules, one per rule and in rule order."""
        expected = sum(rule.feature == feature for rule in self.rules)
        if len(weights) != expected:
            raise ValueError(
                f"{feature} has {expected} rule(s), but {len(weights)} weight(s) were given."
            )
        remaining = iter(weights)
        rules = (
            replace(rule, weight=next(remaining)) if rule.feature == feature else rule
            for rule in self.rules
        )
        return replace(self, rules=tuple(rules))

    def with_filters(self, **demands: float | str | None) -> Self:
        """Return a copy with the given filters overridden. Pass None to disable a filter."""
        return replace(self, filters=replace(self.filters, **demands))

    def with_formulas(self, *formulas: str) -> Self:
        """Return a copy with the given filter formulas appended."""
        return replace(
            self,
            filters=replace(self.filters, formulas=(*self.filters.formulas, *formulas)),
        )


DEFAULT_PREFERENCES = Preferences()
UNFILTERED_PREFERENCES = Preferences(filters=Filters())

# Preset for a buyer who prefers a multi-year warranty and no touch screen.
CAUTIOUS_PREFERENCES = Preferences(
    rules=(
        *DEFAULT_RULES,
        Rule("garantie", "contains", 0.3, terms=("ans",), label="garantie"),
        Rule("touch_screen", "one_of", -0.2, terms=("oui",), label="écran_tactile"),
    )
)

# Preset for a buyer who needs long battery life. Uses scraped specs that are not catalog features.
TRAVELLER_PREFERENCES = Preferences(
    rules=(
        *DEFAULT_RULES,
        Rule("battery_hours", "linear", 0.5, scaled=True, label="autonomie_max"),
        Rule(
            "lit_keyboard", "one_of", 0.2, terms=("oui",), label="clavier_rétro-éclairé"
        ),
        Rule("warranty", "contains", 0.3, terms=("2 ans", "3 ans"), label="garantie"),
    ),
    filters=Filters(
        demands=(
            Constraint("battery_hours", "at_least", (7,), label="autonomie_max"),
            Constraint("operating_system", "lacks", ("Sans",), label="système"),
            Constraint("brand", "none_of", ("Ombrix", "Tavolune")),
        )
    ),
)
