"""Archive each change log row exactly once, regardless of duplicate or late delivery."""

from __future__ import annotations

from collections.abc import Sequence
from secrets import randbelow

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.lsn import lsn_to_hex
from rowferry.layouts import Layout
from rowferry.operators.changes import (
    FLAG_COLUMN,
    LOG_ORDER,
    is_known_op,
    get_stacked_log_rows,
    operation_flag,
    row_key,
)
from rowferry.operators.stacking import stacked_columns
from rowferry.parallel import run_in_parallel
from rowferry.sources.files import glob_paths
from rowferry.sources.readers import empty_log

COMMIT_DATE = "date(commit_time) AS commit_date"


class DeduplicatedLog:
    """An append-only Parquet dataset of change log rows, partitioned by ``commit_date``.

    Streaming deduplication would either need unbounded state or drop late rows, so batches are
    deduplicated against the stored data instead. A duplicate has the same commit date as the
    original, so only the partitions for the batch's dates are read. If an append fails partway,
    retrying the batch writes only the missing rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, parent_partitions: Sequence[str] = ()
    ):
        self._spark = spark
        self._path = path
        self._folders = [*parent_partitions, "commit_date"]

    def read(self, schema: StructType, date_glob: str = "*") -> DataFrame:
        """Read the partitions whose commit date matches a glob pattern."""
        parent_glob = "*/" * (len(self._folders) - 1)
        paths = glob_paths(
            self._spark, f"{self._path}/{parent_glob}commit_date={date_glob}"
        )
        reader = self._spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self._path)
        return reader.parquet(*paths).select(schema.names)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that are not already stored."""
        stats_df = df.agg(
            F.collect_set("commit_date"), F.min("start_lsn"), F.max("start_lsn")
        )
        dates, min_lsn, max_lsn = stats_df.first()
        if not dates:
            return df
        existing_df = self.read(df.schema, "{" + ",".join(map(str, dates)) + "}")
        overlapping_df = existing_df.where(F.col("start_lsn").between(min_lsn, max_lsn))
        return df.distinct().join(overlapping_df, list(LOG_ORDER), "left_anti")

    def add(self, new_df: DataFrame) -> None:
        # Rebalance to coalesce small partitions and split large ones across multiple tasks.
        balanced_df = new_df.hint("rebalance", *self._folders)

        # Hadoop commits all task output under an attempt ID, including output left by a killed
        # job, so each append uses its own ID.
        writer = balanced_df.write.option(
            "mapreduce.job.application.attempt.id", randbelow(2**31)
        )
        writer.parquet(self._path, mode="append", partitionBy=self._folders)


class LogArchive:
    """Archive a change feed, partitioned by table and commit date.

    Rows with a null key or an unknown operation are quarantined, and are also deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        quarantine_path: str,
        layouts: Sequence[Layout],
    ):
        self._layouts = layouts
        self._archive = DeduplicatedLog(spark, path, ["table_name"])
        self._quarantine = DeduplicatedLog(spark, quarantine_path)
        self._no_rows = empty_log(spark, layouts)

    def absorb(self, batch: DataFrame, batch_name: str) -> None:
        outputs = {
            self._archive: self._usable(batch),
            self._quarantine: self._unusable(batch),
        }
        run_in_parallel(
            batch.sparkSession,
            lambda sink: sink.add(sink.unseen(outputs[sink])),
            outputs,
        )

    def read(self) -> DataFrame:
        return self._archive.read(self._usable(self._no_rows).schema)

    def read_quarantine(self) -> DataFrame:
        return self._quarantine.read(self._unusable(self._no_rows).schema)

    def _usable(self, log: DataFrame) -> DataFrame:
        valid_df = get_stacked_log_rows(log, self._layouts).where(is_known_op())
        return valid_df.select(
            lsn_to_hex("start_lsn").alias("start_lsn"),
            "seqval",
            "op_code",
            "commit_time",
            F.expr(COMMIT_DATE),
            operation_flag().alias(FLAG_COLUMN),
            *stacked_columns(self._layouts),
        )

    def _unusable(self, log: DataFrame) -> DataFrame:
        has_null_key = row_key(self._layouts).isNull()
        reason = (
            F.when(has_null_key, "no_key")
            .when(~is_known_op(), "unknown_op")
            .alias("reason")
        )
        return log.select("*", F.expr(COMMIT_DATE), reason).where("reason IS NOT NULL")
