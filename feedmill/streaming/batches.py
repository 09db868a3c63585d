"""Helpers for processing a stream's micro-batches and maintaining state across them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from feedmill.session import preferred_setting
from feedmill.storage import require_path

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Trigger a micro-batch ``every`` interval, such as ``"1 minute"``. If None, process the available data and stop.

    Each batch contains only new or updated rows. State is kept off-heap in RocksDB with changelog
    checkpointing, so a batch's cost depends on its size rather than on how long the stream has run.
    """
    spark = stream_df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(batch_handler)
        .outputMode("update")
        .trigger(**trigger)
    )
    with (
        preferred_setting(
            spark, f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER
        ),
        preferred_setting(
            spark,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        return writer.start(
            checkpointLocation=f"{require_path(folder, 'stream folder')}/_checkpoint"
        )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears.

    Duplicates can arrive arbitrarily late, so there is no watermark. Rows are first deduplicated with
    the input partition ID as a salt, so that a hot key doesn't send all its duplicates to one task.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id())
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )
