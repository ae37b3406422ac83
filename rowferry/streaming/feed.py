"""Read a directory as a file stream and pass each micro-batch to a handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BatchHandler = Callable[[DataFrame, str], None]


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    batch_bytes: int = 256 << 30,
) -> DataFrame:
    """Stream the Parquet files under ``folder`` in micro-batches of at most ``batch_bytes``."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)

    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        folder, recursiveFileLookup=True
    )


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch, batch_name)`` for every micro-batch, resuming from ``checkpoint``.

    Without a trigger ``interval`` such as ``"1 minute"``, the query stops after processing the
    available files. Spark commits a batch only after ``handler`` returns, so the last batch may be
    replayed under the same name after a restart.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}/{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
