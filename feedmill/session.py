"""SparkSession creation and configuration.

Jobs can run in any session: none depends on the session time zone or ANSI mode.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[str, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("feedmill").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    # Suppress the Avro writer's per-file warning for each non-nullable field; the jobs already validate them.
    log_configurator = getattr(
        spark._jvm, "org.apache.logging.log4j.core.config.Configurator"
    )
    log_configurator.setLevel("org.apache.spark.sql.avro.AvroSerializer", "ERROR")
    return spark


@contextmanager
def preferred_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it.

    The setting is reference-counted so contexts can overlap across threads. The last one to exit unsets it.
    """
    ref_key = spark._jsparkSession.sessionUUID(), key
    with _SETTINGS_LOCK:
        should_apply = (
            ref_key in _SETTING_REF_COUNTS or spark.conf.get(key, None) is None
        )
        if should_apply:
            spark.conf.set(key, value)
            _SETTING_REF_COUNTS[ref_key] += 1
    try:
        yield
    finally:
        if should_apply:
            with _SETTINGS_LOCK:
                _SETTING_REF_COUNTS[ref_key] -= 1
                if not _SETTING_REF_COUNTS[ref_key]:
                    del _SETTING_REF_COUNTS[ref_key]
                    spark.conf.unset(key)
