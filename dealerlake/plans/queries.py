"""Predefined queries for pipeline runs. Each populates a scratch lake and returns control totals for its tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from dealerlake.functions.expressions import literal
from dealerlake.gold import feeds
from dealerlake.gold.feeds import Feed
from dealerlake.operators.joins import union_all
from dealerlake.session import run_concurrently, create_small_df
from dealerlake.settings import SAMPLE_CUTOFFS, SAMPLE_SETTINGS
from dealerlake.silver import entities
from dealerlake.silver.entities import Entity
from dealerlake.sources import catalog
from dealerlake.sources.catalog import Source
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import Landing

# The run in the sample history that was interrupted after its bronze merges and then restarted.
INTERRUPTED_RUN = 2
