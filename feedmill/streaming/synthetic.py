"""An unbounded, reproducible telemetry feed for load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill.plans.telemetry.synthetic import Destination, generate_lines
from feedmill.storage import Storage
from feedmill.streaming.batches import for_each_batch


def read_rate_stream(spark: SparkSession, rows_per_second: int) -> DataFrame:
    """Return an unbounded rate stream that controls the throughput of :func:`start_feed`."""
    return spark.readStream.load(format="rate", rowsPerSecond=rows_per_second)


def start_feed(
    ticks: DataFrame,
    folder: str,
    destination: Destination,
    seed: int = 42,
    every: str | None = None,
) -> StreamingQuery:
    """Emit one record per row of ``ticks``, numbered from 1 with no gaps or duplicates, even across restarts.

    Apart from its timestamp, each record matches the batch generator's output for the same sequence number
    and seed. Each batch saves its last sequence number in ``folder``, and the next batch continues from there.
    """
    storage = Storage(ticks.sparkSession)

    def deliver_batch(batch_df: DataFrame, batch_id: int) -> None:
        if storage.exists(f"{folder}/_numbering/{batch_id}"):
            return
        offset = (
            int(storage.read_marker(f"{folder}/_numbering/{batch_id - 1}"))
            if batch_id
            else 0
        )
        count = batch_df.count()
        destination.deliver(
            generate_lines(batch_df.sparkSession, count, seed, first_no=offset + 1),
            f"batch={batch_id}",
        )
        storage.write_marker(f"{folder}/_numbering/{batch_id}", str(offset + count))

    return for_each_batch(ticks.select(), folder, deliver_batch, every)
