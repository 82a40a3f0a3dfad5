"""Shared DataFrame helpers for the corpus operators: table I/O, text columns, materialization and row numbering."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.expressions import quote_identifier
from dealerlake.session import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(rows: DataFrame, folder: str, name: str) -> None:
    """Write the Parquet table ``name`` to a corpus folder. Fails if the table already exists."""
    rows.write.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def content_digest(text: Column) -> Column:
    """Return a 128-bit hex digest of the text, for use as a join or grouping key."""
    return F.substring(F.sha2(text, 256), 1, 32)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder with shuffle file cleanup enabled.

    Downstream steps read the materialized data, so they tolerate executor loss, and a long job only needs disk
    space for one step's shuffle files at a time.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def wrap_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` beside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap_columns(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns with the same names."""
    row = F.col("row")
    for name, column in results.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def add_fields(
    rows: DataFrame, struct_column: Column, field_names: Collection[str]
) -> DataFrame:
    """Expand a struct with fields ``field_names`` into columns, replacing any columns with the same names.

    A generator evaluates the struct once, whereas a projection might re-evaluate it for every referenced field.
    """
    return rows.select(
        *(
            quote_identifier(name)
            for name in rows.columns
            if name.lower() not in field_names
        ),
        F.inline(F.array(struct_column)),
    )


def number_in_hash_order(
    rows: DataFrame,
    group_col: str,
    hash_col: str,
    output_col: str,
    bucket_bits: int = 10,
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each group, ordered by the 64-bit column ``hash_col``.

    Each group is split into ``2 ** bucket_bits`` buckets by the hash's leading bits. Buckets are numbered separately
    and offset by the row count of the preceding buckets, so no task has to sort a whole group. ``rows`` is read twice.
    """
    bucketed_df = rows.withColumn("lane", F.shiftright(hash_col, 64 - bucket_bits))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("lane")
    )
    offsets_df = (
        bucketed_df.groupBy(group_col, "lane")
        .count()
        .select(group_col, "lane", (cumulative_count - F.col("count")).alias("before"))
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(group_col, "lane").orderBy(hash_col)
    )
    return (
        bucketed_df.join(offsets_df, [group_col, "lane"])
        .withColumn(output_col, F.col("before") + bucket_row_number - 1)
        .drop("lane", "before")
    )
