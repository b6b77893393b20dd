"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage of iterative plans, lets each reader prune
columns, and tells Spark its true size when it chooses a join.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgermill.sources.filesystem import SharedPath

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/ledgermill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back in `read_session` (by default, its own).

    The table is deleted when the enclosing `scratch_scope` exits, or otherwise at application exit.
    """
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    _register_cleanup(SharedPath(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so they do not accumulate."""
    created_paths: list[SharedPath] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            path.remove()


class IterationCheckpoints:
    """Scratch tables for a loop in which each iteration reads only the previous one's output."""

    def __init__(self):
        self._latest: list[SharedPath] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Delete the previous iteration's tables once the block has materialized its own."""
        created_paths: list[SharedPath] = []
        token = _scoped_paths.set(created_paths)
        try:
            yield
        finally:
            _scoped_paths.reset(token)
            for path in created_paths:
                _register_cleanup(path)
        for path in self._latest:
            path.remove()
        self._latest = created_paths


def _register_cleanup(path: SharedPath) -> None:
    if (scope := _scoped_paths.get()) is None:
        path.remove_at_exit()
    else:
        scope.append(path)
