"""Unversioned folders for consumers that do not use the lake's table format: exports and landed views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dealerlake.operators.metering import RowMetrics
from dealerlake.sources.checks import WriteResult, verify_row_count

# Name prefixes of Spark output: data files, the success marker, their checksums, and uncommitted writes.
_SPARK_FILE_PREFIXES = ("part-", "_SUCCESS", ".part-", "._SUCCESS", "_temporary")


def list_entries(spark: SparkSession, path: str) -> list:
    """Return the Hadoop ``FileStatus`` of each direct child of ``path``, or of ``path`` itself if it is a file."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of a folder's immediate subfolders."""
    return sorted(
        f"{path}/{entry.getPath().getName()}"
        for entry in list_entries(spark, path)
        if entry.isDirectory()
    )


def rename_folder(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a staging folder to its target path, which must not already exist."""
    src, dst = map(
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"), (staging_path, target_path)
    )
    fs = src.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(
            f"{staging_path} could not become {target_path}; another run may have written it"
        )


def overwrite_folder(
    df: DataFrame, path: str, file_format: str, options: Mapping[str, str] | None = None
) -> WriteResult:
    """Write ``df`` to ``path`` in overwrite mode and verify the row count by reading it back.

    Fails if the folder contains anything other than Spark output, so a mistyped path cannot delete other files.
    """
    spark, options = df.sparkSession, options or {}
    names = (entry.getPath().getName() for entry in list_entries(spark, path))
    if unexpected_name := next(
        (name for name in names if not name.startswith(_SPARK_FILE_PREFIXES)), None
    ):
        raise FileExistsError(
            f"{path} was left as it is: it holds {unexpected_name}, which is not from an earlier write"
        )
    metrics = RowMetrics(df)
    metrics.rows.write.options(**options).save(path, file_format, mode="overwrite")
    write_result = WriteResult(
        spark.read.options(**options).load(path, file_format, df.schema), metrics.count
    )
    verify_row_count(write_result)
    return write_result
