"""Customer master data change history and duplicate account detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.parsing import parse_timestamp
from dealerlake.functions.sort_keys import first_id, pack_ids
from dealerlake.operators.graphs import connected_components
from dealerlake.operators.joins import join_dimension
from dealerlake.operators.ranking import add_row_numbers, with_lag_lead

# Shorter numbers are extensions or placeholders, which unrelated businesses share.
MIN_PHONE_DIGITS = 7


def field_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer field from current change log rows.

    ``follows_gap`` is true when a change's old value differs from the last logged value, indicating an unlogged change.
    """
    partition_cols = ["customer_id", "field_name"]
    updates = changes.where(
        "objectclas = 'DEBI' AND chngind = 'U' AND udate IS NOT NULL"
    ).selectExpr(
        "seq",
        "objectid AS customer_id",
        "fname AS field_name",
        "value_new AS field_value",
        "value_old",
        f"{parse_timestamp('udate', 'utime')} AS valid_from",
    )
    versions = add_row_numbers(
        updates, partition_cols, ["valid_from", "seq"], "version"
    )
    return with_lag_lead(
        versions,
        partition_cols,
        "version",
        previous={"last_value": "field_value"},
        following={"valid_to": "valid_from"},
    ).selectExpr(
        "seq",
        *partition_cols,
        "version",
        "field_value",
        "valid_from",
        "valid_to",
        "(value_old <> last_value) IS TRUE AS follows_gap",
    )


def duplicate_groups(customers: DataFrame) -> DataFrame:
    """Group accounts transitively linked by tax id, phone or email, using the minimum customer id as the group id.

    Accounts that share a value are linked only to the one with the minimum id, which avoids pairwise edges.
    """
    identifiers = customers.selectExpr(
        f"{pack_ids('customer_id')} AS source",
        f"""stack(3,
            'tax_id', nullif(tax_id, ''),
            'phone', if(length(phone) >= {MIN_PHONE_DIGITS}, phone, NULL),
            'email', if(contains(email, '@'), email, NULL)) AS (kind, value)""",
    ).where("value IS NOT NULL")
    matches = identifiers.groupBy("kind", "value").agg(
        F.min("source").alias("target"), F.count("*").alias("accounts")
    )
    edges = join_dimension(
        identifiers, matches.where("accounts > 1"), ["kind", "value"], "inner"
    )

    members = connected_components(edges).selectExpr(
        f"{first_id('node')} AS customer_id", f"{first_id('component')} AS group_id"
    )
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    customer_groups = customers.join(members, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(group_id, customer_id) AS group_id"
    )
    return join_dimension(customer_groups, group_sizes, ["group_id"]).selectExpr(
        "customer_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )
