"""SparkSession setup and helpers for configuration, caching and concurrent jobs."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# The JVM does not JIT-compile methods larger than 8,000 bytes. With this option, a stage over
# very wide rows is split into smaller methods instead of being interpreted.
WIDE_ROW_OPTIONS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Reference count of active ``default_options`` contexts per (session, option).
_option_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_options_lock = Lock()


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for non-interactive runs. The library also accepts any other session.

    Leave ``master`` unset under ``spark-submit``, which supplies it.
    """
    builder = (
        SparkSession.builder.appName("spendscape")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording the Python call site of every column costs several JVM calls per operator.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map={**WIDE_ROW_OPTIONS, **(options or {})})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``options`` that are not already set on the session.

    Contexts may overlap, including across threads. An option is unset when the last context
    using it exits.
    """
    with _options_lock:
        managed_options = [
            name
            for name in options
            if _option_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in managed_options:
            spark.conf.set(name, options[name])
            _option_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _options_lock:
            for name in managed_options:
                _option_ref_counts[spark, name] -= 1
                if not _option_ref_counts[spark, name]:
                    del _option_ref_counts[spark, name]
                    spark.conf.unset(name)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit, unless the caller has already persisted it.

    The cache spills to disk and preserves lineage, so losing an executor only requires
    recomputing that executor's partitions.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    with default_options(df.sparkSession, WIDE_ROW_OPTIONS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> dict:
    """Map each item to ``func(item)`` using threads that inherit the caller's Spark job group."""
    items = list(items)
    with ThreadPoolExecutor(len(items) or 1) as pool:
        futures = {
            i: pool.submit(inheritable_thread_target(spark)(func), i) for i in items
        }
        return {item: future.result() for item, future in futures.items()}
