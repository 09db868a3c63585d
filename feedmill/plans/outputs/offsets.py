"""Detect lost messages from offset gaps in each topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead


def find_offset_gaps(
    messages_df: DataFrame, offsets_per_slice: int = 1 << 20
) -> DataFrame:
    """Return each range of missing offsets between two consecutive messages, with the timestamps of both.

    Topic partitions may be skewed, so adjacent messages are compared within fixed-size offset slices.
    Gaps that cross slice boundaries are found using only the first and last message of each slice.
    """
    offsets_df = messages_df.groupBy("topic", "partition_no", "msg_offset").agg(
        F.min("sent_at").alias("sent_at")
    )
    sliced_df = offsets_df.selectExpr(
        "topic",
        "partition_no",
        f"msg_offset DIV {int(offsets_per_slice)} AS slice",
        "struct(msg_offset, sent_at) AS message",
    )
    slice_window = Window.partitionBy("topic", "partition_no", "slice").orderBy(
        "message.msg_offset"
    )
    within_slice_df = sliced_df.withColumn("next", lead("message").over(slice_window))

    slice_bounds_df = sliced_df.groupBy("topic", "partition_no", "slice").agg(
        F.max("message").alias("message"), F.min("message").alias("first")
    )
    partition_window = Window.partitionBy("topic", "partition_no").orderBy("slice")
    cross_slice_df = slice_bounds_df.withColumn(
        "next", lead("first").over(partition_window)
    ).drop("first")
    return (
        within_slice_df.unionByName(cross_slice_df)
        .filter("next.msg_offset - 1 > message.msg_offset")
        .selectExpr(
            "topic",
            "partition_no",
            "message.msg_offset + 1 AS gap_start",
            "next.msg_offset - 1 AS gap_end",
            "next.msg_offset - 1 - message.msg_offset AS missing_count",
            "message.sent_at AS previous_sent_at",
            "next.sent_at AS next_sent_at",
        )
    )
