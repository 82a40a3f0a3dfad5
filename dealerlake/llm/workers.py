"""Helpers for running Arrow functions on executors in size-bounded batches."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dealerlake.llm.arrays import run_offsets

MAX_BATCH_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip",
        )
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w") as zip_file:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    source_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_path.read_bytes(),
                )
        sc.addPyFile(str(zip_path))
        _shipped_contexts.add(sc)


def split_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[Rows]:
    """Split the input into non-empty batches of at most ``max_bytes``. An oversized row gets its own batch."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def map_column(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str | pa.DataType,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of ``column`` as an Arrow UDF. ``func`` must return one value per input row."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, split_batches(batches, max_bytes))

    return F.arrow_udf(
        process_batches,
        return_type if isinstance(return_type, str) else from_arrow_type(return_type),
    )(column)


def map_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each size-bounded record batch of ``df`` and return the resulting rows."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield from func(chunk)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: list[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    order: Iterable[str | Column] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group boundary offsets with each batch.

    The ``key`` columns must be non-null integers, and the caller is responsible for bounding group size.
    """
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = []
        for chunk in split_batches(batches):
            batch = pa.concat_batches([*pending_group, chunk])
            offsets = run_offsets(*(batch[col_name].to_numpy() for col_name in key))
            if len(offsets) > 2:
                yield from func(batch.slice(0, offsets[-2]), offsets[:-1])
            pending_group = [batch.slice(offsets[-2])]
        for batch in pending_group:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*key)
        .sortWithinPartitions(*key, *order)
        .mapInArrow(process_partition, schema)
    )
