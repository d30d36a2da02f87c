"""Staging of intermediate tables in the cluster's shared storage.

Jobs materialize a result here before reading it several times. This truncates the lineage, survives executor
loss, enables column pruning downstream, and gives the planner accurate size statistics.
"""

import tempfile
import threading
import uuid
import weakref
from collections.abc import Mapping
from typing import Any

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doortime.sources import filesystem

LOCK = threading.RLock()
_scratch_roots: weakref.WeakKeyDictionary[SparkContext, str] = (
    weakref.WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="doortime-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    with LOCK:
        if spark.sparkContext not in _scratch_roots:
            fs, root = filesystem.resolve_path(
                spark, f"{get_shared_folder(spark)}/doortime-{uuid.uuid4().hex}"
            )
            fs.mkdirs(root)
            fs.deleteOnExit(root)
            _scratch_roots[spark.sparkContext] = root.toString()
        return f"{_scratch_roots[spark.sparkContext]}/{label}-{uuid.uuid4().hex[:12]}"


class StagedTable:
    """A DataFrame materialized in a new scratch directory, for iterative jobs that discard each table after use."""

    def __init__(
        self, rows: DataFrame, label: str, options: Mapping[str, str] | None = None
    ):
        spark = rows.sparkSession
        self._path = new_scratch_path(spark, label)
        rows.write.options(**options or {}).parquet(self._path)
        self.rows = spark.read.schema(rows.schema).parquet(self._path)

    def discard(self) -> None:
        self.rows.unpersist()
        filesystem.remove_owned_folder(self.rows.sparkSession, self._path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` and return a DataFrame that reads the stored result."""
    return StagedTable(rows, label).rows


def stage_and_measure(
    rows: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage``, but also return the named ``aggregates``, collected as observed metrics during the write."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        ),
        label,
    )
    return staged_df, observation.get
