"""Watermark progression and counts of selected and missed rows across incremental loads."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.bronze.loads import watermark_predicate
from dealerlake.operators.metering import RowMetrics
from dealerlake.session import run_concurrently, materialize, create_small_df
from dealerlake.sources.catalog import Source
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import RawTables

_HISTORY_SCHEMA = "source STRING, run_no INT, mark_before DATE, mark_after DATE, rows_taken BIGINT, rows_missed BIGINT"


def track_watermarks(
    runs: Iterable[RawTables], lake: Lake, sources: Sequence[Source]
) -> DataFrame:
    """Apply the loader's watermark filter to each run's input, reading and advancing the lake's watermarks.

    Returns one row per source and run with the stored watermark before and after, the number of rows selected,
    and the number of input rows that no run has selected yet. Exact duplicates count once.
    """
    history, selected_by_source = [], {}

    def compute_metrics(landing: RawTables, source: Source) -> RowMetrics:
        df = source.keyed(landing.read(source)).selectExpr(
            "seq",
            f"{source.value(source.watermark_column)} AS dated",
            f"{watermark_predicate(source, lake.watermarks.get(source.landed_as))} AS taken",
        )
        df = df.withColumn("ever", F.col("taken"))
        if source in selected_by_source:
            df = df.unionByName(selected_by_source[source], allowMissingColumns=True)
        stats = RowMetrics(
            df.groupBy("seq").agg(
                *(F.max(name).alias(name) for name in ("dated", "taken", "ever"))
            ),
            rows_taken="count_if(taken)",
            rows_missed="count_if(NOT ever)",
            latest="string(max(if(taken, dated, NULL)))",
        )
        selected_by_source[source] = materialize(
            stats.rows.where("ever").select("seq", "ever")
        )
        return stats

    for run_no, landing in enumerate(runs, start=1):
        for source, stats in zip(
            sources,
            run_concurrently(lake.spark, partial(compute_metrics, landing), sources),
        ):
            name = source.landed_as
            before = lake.watermarks.get(name)
            lake.watermarks.advance(
                {name: stats["latest"] and date.fromisoformat(stats["latest"])}
            )
            history.append(
                (
                    name,
                    run_no,
                    before,
                    lake.watermarks.get(name),
                    stats["rows_taken"],
                    stats["rows_missed"],
                )
            )
    return create_small_df(lake.spark, history, _HISTORY_SCHEMA)
