"""SparkSession setup for the CLI, and helpers that the library uses with any session."""

import io
import math
import os
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any, TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from doortime.sources import filesystem, scratch

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A job plans a few hundred small stages; the default codegen cache would evict their code and force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Over TCP every Python task waits about 40 ms for an ACK, which adds up in iterative jobs with short passes.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}

# Streaming deduplication keeps every message number in state, so store that state on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target number of rows per task for sorts and aggregations.
TASK_ROWS = 1_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2**22

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_small_batch_ref_counts: weakref.WeakKeyDictionary[SparkSession, int] = (
    weakref.WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. ``master`` defaults to the one set by ``spark-submit``."""
    defaults = SETTINGS | (
        _LOCAL_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("doortime").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int | None) -> int:
    """Return the shuffle partition count, increased if ``n_rows`` would exceed ``TASK_ROWS`` per partition."""
    return max(get_shuffle_partitions(spark), math.ceil((n_rows or 0) / TASK_ROWS))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless the session configures another."""
    with scratch.LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Lower the Arrow batch size limit while any thread is in this context, unless the session sets its own.

    A default-sized batch is copied into newly allocated memory several times, and Python waits for the whole batch.
    """
    with scratch.LOCK:
        ref_count = _small_batch_ref_counts.get(spark, 0)
        if (
            owns_setting := ref_count > 0
            or spark.conf.get(_BATCH_BYTES_SETTING, None) is None
        ):
            spark.conf.set(_BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
            _small_batch_ref_counts[spark] = ref_count + 1
    try:
        yield
    finally:
        if owns_setting:
            with scratch.LOCK:
                _small_batch_ref_counts[spark] -= 1
                if not _small_batch_ref_counts[spark]:
                    spark.conf.unset(_BATCH_BYTES_SETTING)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``action(*args)`` to a thread pool. On exit, wait for all and raise any error."""
    futures: list[Future] = []

    def submit(action: Callable, *args: Any) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
        return futures[-1]

    with ThreadPoolExecutor(max_workers=16) as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that their short stages overlap."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    context = spark.sparkContext
    with scratch.LOCK:
        if context in _contexts_with_library:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        path = f"{scratch.new_scratch_path(spark, __package__)}.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _contexts_with_library.add(context)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
