"""Look up the raw rows of specific documents without scanning the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.joins import join_dimension
from dealerlake.sources.catalog import Source
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import RawTables


def read_candidate_files(
    raw_tables: RawTables, lake: Lake, source: Source, documents: DataFrame
) -> DataFrame:
    """Read only the landing files that may contain any of the given documents.

    Padded IDs prevent Parquet data skipping, so each file's document ranges are indexed when it is first seen.
    """
    build_range_expr = lake.layout.document_range
    file_index = lake.file_notes("silver", source.name)
    range_expr = build_range_expr(source.value(source.document))
    files = set(raw_tables.files(source))
    file_ranges = {
        file: ranges
        for file, (layout, ranges) in file_index.read().items()
        if layout == str(lake.layout)
    }
    if files - set(file_ranges):
        unindexed_df = raw_tables.read_files(source, skipping=file_ranges)
        new_file_ranges = dict(
            unindexed_df.groupBy("_file")
            .agg(F.expr(f"collect_set({range_expr})"))
            .collect()
        )
        file_ranges = {
            file: ranges
            for file, ranges in (file_ranges | new_file_ranges).items()
            if file in files
        }
        file_index.replace(
            {file: (str(lake.layout), ranges) for file, ranges in file_ranges.items()}
        )
    target_ranges = set(
        documents.toDF("document")
        .selectExpr(f"collect_set({build_range_expr('document')})")
        .first()[0]
    )
    pruned_files = [
        file for file, ranges in file_ranges.items() if target_ranges.isdisjoint(ranges)
    ]
    return raw_tables.read_files(source, skipping=pruned_files).drop("_file")


def filter_by_object_ids(
    raw_df: DataFrame, source: Source, ids_df: DataFrame
) -> DataFrame:
    """Keep raw rows whose first key column, such as the document number, is in the single-column ``ids_df``."""
    keyed_df = raw_df.selectExpr("*", f"{source.value(source.key[0])} AS _object_id")
    return join_dimension(
        keyed_df, ids_df.toDF("_object_id"), ["_object_id"], "left_semi"
    ).drop("_object_id")
