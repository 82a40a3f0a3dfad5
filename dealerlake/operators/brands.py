"""Material classification driven by the brand rule table, so adding a brand only requires new rows.

Rules with the same brand and type (``MACHINE`` or ``PART``) form a rule set. A rule set matches a material if at
least one condition holds for every field it references. Machine rule sets take precedence over part rule sets, and
ties go to the brand that sorts first.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from dealerlake.functions.expressions import literal, alias_expressions, is_in
from dealerlake.session import collect_config_rows

UNBRANDED = "OTHER"

# Rule types in order of precedence, which matches their alphabetical order.
MACHINE, PART = "MACHINE", "PART"

# The ERP fields that a rule may reference, and the operators that test for equality.
RULE_FIELDS = ("mtart", "matkl", "spart", "meins", "mfrnr")
EQUALITY_OPERATORS = ("EQ", "IN")

_DEFAULT_CLASSIFICATION = {
    "brand": literal(UNBRANDED),
    "item_category": literal(UNBRANDED),
    "is_part": "false",
    "is_machine": "false",
}


def classify_brands(materials: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``brand``, ``item_category``, ``is_part`` and ``is_machine`` to typed material rows.

    The rules are compiled into a single projection, so materials are not shuffled.
    """
    valid_rules = rules.where(
        f"brand <> '' AND {is_in('rule_type', (MACHINE, PART))}"
    ).drop("description")
    return materials.selectExpr(
        "*",
        *alias_expressions(
            _build_classification_exprs(collect_config_rows(valid_rules))
        ),
    )


def filter_by_brand(df: DataFrame, brand: str) -> DataFrame:
    """Return the rows for the given brand."""
    return df.where(f"brand = {literal(brand)}")


def _build_classification_exprs(rules: Sequence[Row]) -> dict[str, str]:
    rule_sets = defaultdict(list)
    for rule in sorted(set(rules)):
        rule_sets[rule.rule_type, rule.brand].append(rule)
    predicates = {
        key: _build_rule_set_predicate(rule_set) for key, rule_set in rule_sets.items()
    }

    when_clauses = defaultdict(str)
    for (rule_type, brand), rule_set in sorted(rule_sets.items()):
        classification = {
            "brand": literal(brand),
            "item_category": literal(min(rule.item_category for rule in rule_set)),
            "is_part": (
                predicates.get((PART, brand), "false")
                if rule_type == MACHINE
                else "true"
            ),
            "is_machine": "true" if rule_type == MACHINE else "false",
        }
        for name, value in classification.items():
            when_clauses[name] += f"WHEN {predicates[rule_type, brand]} THEN {value} "
    return _DEFAULT_CLASSIFICATION | {
        name: f"CASE {clauses}ELSE {_DEFAULT_CLASSIFICATION[name]} END"
        for name, clauses in when_clauses.items()
    }


def _build_rule_set_predicate(rules: Sequence[Row]) -> str:
    by_field = defaultdict(list)
    for rule in rules:
        by_field[rule.rule_field].append(rule)
    return " AND ".join(
        f"({_build_field_predicate(field, conditions)})"
        for field, conditions in by_field.items()
    )


def _build_field_predicate(field: str, conditions: Sequence[Row]) -> str:
    """Build a SQL predicate that is true if any condition on ``field`` holds.

    Rule patterns have no escape character, so backslashes are doubled.
    """
    if field not in RULE_FIELDS:
        return "false"
    values = [
        rule.rule_value
        for rule in conditions
        if rule.rule_operator in EQUALITY_OPERATORS
    ]
    patterns = [
        rule.rule_value.replace("\\", "\\\\")
        for rule in conditions
        if rule.rule_operator == "LIKE"
    ]
    like_predicate = (
        f"{field} LIKE ANY ({', '.join(map(literal, patterns))})"
        if patterns
        else "false"
    )
    return f"{is_in(field, values)} OR {like_predicate}"
