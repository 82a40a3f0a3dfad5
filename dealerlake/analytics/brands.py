"""Impact analysis for proposed brand rule changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.brands import classify_brands
from dealerlake.operators.cleaning import filter_active
from dealerlake.operators.versions import get_first_per_key


def rule_change_impact(
    material_rows: DataFrame,
    old_rules: DataFrame,
    new_rules: DataFrame,
    billing: DataFrame,
) -> DataFrame:
    """Count materials and their non-cancelled billing items by brand and category under the old and new rules.

    ``material_rows`` must be current source rows in one language. Materials are deduplicated by lowest plant code.
    """
    materials = get_first_per_key(material_rows, ["matnr"], ["werks"])
    for prefix, rules in (("old", old_rules), ("new", new_rules)):
        materials = classify_brands(materials, rules).selectExpr(
            *materials.columns,
            f"brand AS {prefix}_brand",
            f"item_category AS {prefix}_category",
        )
    billing_counts = (
        filter_active(billing, "is_cancelled")
        .groupBy(F.col("material_id").alias("matnr"))
        .count()
    )
    return (
        materials.join(billing_counts, "matnr", "left")
        .groupBy("old_brand", "old_category", "new_brand", "new_category")
        .agg(
            F.expr("count(*) AS materials"),
            F.expr("coalesce(sum(count), 0) AS billing_items"),
        )
    )
