"""SparkSession setup for the CLI, and configuration scoped to a single job step."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

_settings_lock = threading.Lock()
_settings_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`.

    No job depends on the session's time zone or ANSI mode, so neither is set here.
    """
    builder = SparkSession.builder.appName("skyledger").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_local_mode_settings(cores: int) -> dict[str, str]:
    """Return settings for small inputs that keep a few cores busy and cut per-query overhead."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping keys the user has already configured.

    Session configuration is shared across threads, so each key is reference-counted and unset
    only when the last context using it exits.
    """
    with _settings_lock:
        ref_counts = _settings_ref_counts.setdefault(spark, Counter())
        applied = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        ref_counts.update(applied)
        for key in applied:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            ref_counts.subtract(applied)
            for key in applied:
                if not ref_counts[key]:
                    spark.conf.unset(key)
