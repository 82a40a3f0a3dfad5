"""A commit log for small metadata records, stored as versioned JSON files on any Spark-supported file system."""

import json
import uuid

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has already committed the same version."""


class CommitLog:
    """A folder of versioned commits, where the highest version is the current state.

    Each commit is a JSON Lines file published by a rename, so readers never see a partial commit.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def latest(self) -> tuple[int, list[dict]]:
        """Return the version and records of the latest commit, or ``(0, [])`` if the log is empty."""
        commit_files = self._files.globStatus(self._path(f"{self._folder}/*.json"))
        if not commit_files:
            return 0, []
        latest_path = commit_files[len(commit_files) - 1].getPath()
        stream = self._files.open(latest_path)
        try:
            lines = bytes(stream.readAllBytes()).splitlines()
        finally:
            stream.close()
        return int(latest_path.getName().removesuffix(".json")), [
            json.loads(line) for line in lines
        ]

    def publish(self, version: int, records: list[dict]) -> None:
        """Commit ``records`` as ``version``, which must be one higher than the version they were derived from."""
        staging_path = self._path(f"{self._folder}/{uuid.uuid4().hex}.draft")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(
                "".join(json.dumps(record) + "\n" for record in records).encode()
            )
        finally:
            stream.close()
        commit_path = self._path(f"{self._folder}/{version:010d}.json")
        if self._files.exists(commit_path) or not self._files.rename(
            staging_path, commit_path
        ):
            raise ConcurrentWriteError(f"{commit_path} was published by another run")
