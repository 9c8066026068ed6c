"""Helpers for creating and configuring Spark sessions and running concurrent jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every stream runs in its own session. With artifact isolation, each would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A pipeline has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# A partitioned write sorts all rows in a task unless the task can keep one writer open per output partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Active overrides per session and config key, in entry order, each mapped to the value it must restore.
_active_overrides: dict[tuple[int, str], dict[object, str | None]] = {}
_settings_lock = threading.RLock()


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. The master and resource sizing come from spark-submit options."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings and restore the previous values on exit.

    Contexts may overlap across threads. If one exits while a later one is active, the later one restores the value.
    """
    token = object()
    try:
        with _settings_lock:
            for key, value in settings.items():
                _active_overrides.setdefault((id(spark), key), {})[token] = (
                    spark.conf.get(key, None)
                )
                spark.conf.set(key, value)
        yield
    finally:
        with _settings_lock:
            for key in settings:
                if token in _active_overrides.get((id(spark), key), ()):
                    _restore_setting(spark, key, token)


def _restore_setting(spark: SparkSession, key: str, token: object) -> None:
    overrides = _active_overrides[id(spark), key]
    later_tokens = list(overrides)[list(overrides).index(token) + 1 :]
    previous_value = overrides.pop(token)
    if not overrides:
        del _active_overrides[id(spark), key]
    if later_tokens:
        overrides[later_tokens[0]] = previous_value
    elif previous_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, previous_value)


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a session with this one's SQL settings over ``defaults``, for work that outlives ``with_settings``."""
    new_session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle.

    Returns their results in order. If any fails, the first error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and that does not start a Python worker."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)
