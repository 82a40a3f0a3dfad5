"""Measure the impact of a config change on the stored feeds."""

from pyspark.sql import DataFrame

from dealerlake.functions.expressions import literal
from dealerlake.gold.feeds import CONFIGURED_FEEDS, Feed
from dealerlake.operators.comparison import value_shifts
from dealerlake.operators.joins import union_all
from dealerlake.plans.runs import Run
from dealerlake.session import run_concurrently


def restate_and_diff(run: Run) -> DataFrame:
    """Restate the feeds with the run's config and return, per ``feed``, the field values whose record counts changed."""
    baseline = {feed: run.read(feed) for feed in CONFIGURED_FEEDS}
    run.restate()

    def diff_feed(feed: Feed) -> DataFrame:
        return value_shifts(baseline[feed], run.read(feed)).selectExpr(
            f"{literal(feed.table_name)} AS feed", "*"
        )

    return union_all(run_concurrently(run.lake.spark, diff_feed, baseline))
