"""Scratch directories and small metadata files, accessed through the Hadoop FileSystem API."""

from __future__ import annotations

import tempfile
from contextlib import closing
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory configured in ``spark.checkpoint.dir``.

    A checkpoint directory is required unless the session runs in local mode.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_temp_dir()
    return f"{base_dir.rstrip('/')}/rowferry/{prefix}-{uuid4().hex[:12]}"


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    This truncates lineage, survives executor loss, and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a Hadoop glob pattern, in sorted order."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    fs, dest_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(dest_path.getParent())
    if fs.exists(dest_path) or not fs.rename(
        _resolve_hadoop_path(spark, path)[1], dest_path
    ):
        raise FileExistsError(
            f"{destination} exists already; is another job writing there?"
        )


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


class VersionedDocument:
    """A small JSON document stored as one file per version. The highest version is current.

    Each write adds a file and never modifies an existing one, so an interrupted job leaves the
    previous version intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._last_seen = (0, "")

    def path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def latest(self) -> int:
        """Return the current version number, or 0 if there is none.

        The directory listing is skipped if the cached version is still the latest.
        """
        version, _ = self._last_seen
        if version and not self._exists(version + 1) and self._exists(version):
            return version
        files = _glob(self._spark, f"{self._folder}/[0-9]*.json")
        return (
            int(files[len(files) - 1].getPath().getName().removesuffix(".json"))
            if files
            else 0
        )

    def read(self, version: int) -> str:
        cached_version, text = self._last_seen
        if version != cached_version:
            fs, path = _resolve_hadoop_path(self._spark, self.path(version))
            with closing(fs.open(path)) as stream:
                text = bytes(stream.readAllBytes()).decode()
            self._last_seen = (version, text)
        return text

    def write(self, version: int, text: str) -> None:
        write_new_file(self._spark, self.path(version), text.encode())
        self._last_seen = (version, text)

    def _exists(self, version: int) -> bool:
        fs, path = _resolve_hadoop_path(self._spark, self.path(version))
        return fs.exists(path)


def get_java_class(spark: SparkSession, name: str):
    """Return a class from the session's JVM, for functionality that PySpark does not expose."""
    return getattr(spark._jvm, name)


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="rowferry-")).as_uri()


def _glob(spark: SparkSession, pattern: str):
    fs, path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
