"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DataType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONFIG_ROWS = 10_000

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive skew join handling. ``config`` overrides the defaults."""
    builder = SparkSession.builder.appName("dealerlake").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path that all executors can reach, under the folder named in ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dealerlake-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to a new scratch ``path`` and read it back. This truncates lineage and survives executor loss."""
    spark = df.sparkSession
    path = path or create_scratch_path(spark, "step")
    df.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as control totals. Uses Arrow to avoid starting Python workers."""
    schema = DataType.fromDDL(schema_ddl)
    rows = list(rows)
    values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema)


def collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect a manually maintained config table to the driver. Raises if it exceeds ``MAX_CONFIG_ROWS``."""
    rows = config_df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"A config table with the columns {config_df.columns} has more than {MAX_CONFIG_ROWS} rows"
        )
    return rows


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, so that small tables do not leave the cluster idle.

    Results keep the order of ``items``. If a job fails, the others finish before its error is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
