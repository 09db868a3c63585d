"""Replay repairable quarantined lines into their datasets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedmill.sinks.datasets import write_parquet
from feedmill.sinks.shards import ShardedDataset
from feedmill.storage import Storage, escape_glob
from feedmill.workspace import cached

# Label under which recovered records are appended to a dataset.
REPLAYED = "replayed"


def replay_quarantined_lines(
    spark: SparkSession,
    quarantine: str,
    dataset: ShardedDataset,
    repair: Callable[[DataFrame], DataFrame],
    store: Callable[[DataFrame], None],
) -> DataFrame:
    """Replay the ``quarantine`` of the run that wrote ``dataset`` and return all lines recovered so far.

    ``repair`` adds ``is_recovered`` and the repaired values to the lines. ``store`` appends the recovered lines
    under the :data:`REPLAYED` label, preserving earlier appends. Only then is the quarantine overwritten with
    the remaining lines, so a replay is idempotent and safe to retry after a failure at any point.
    """
    storage = Storage(spark)
    audit_path = f"{dataset.path}/{REPLAYED}/_lines"
    if not storage.is_committed(quarantine):
        raise ValueError(
            f"{quarantine} is not the quarantine of one finished run or batch."
        )
    quarantined_df = spark.read.parquet(escape_glob(quarantine))
    with cached(repair(quarantined_df)) as repaired_df:
        recovered_df = repaired_df.filter("is_recovered")
        if not storage.is_committed(audit_path):
            write_parquet(recovered_df.drop("is_recovered"), audit_path)
        if not recovered_df.isEmpty():
            store(recovered_df)
            write_parquet(
                repaired_df.filter("NOT is_recovered").select(*quarantined_df.columns),
                quarantine,
            )
    return spark.read.parquet(escape_glob(audit_path))
