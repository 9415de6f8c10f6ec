"""Working folders for jobs that write intermediate or demonstration tables.

They live under the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for lineage cuts, so every executor can reach them. Nothing here
falls back to a machine-local folder.

Jobs that know when their intermediates are no longer read (a refresh, one
streaming micro-batch) open a ``scratch_scope``: folders made inside it are
deleted when it closes without an error. Only folders made in that scope are ever
deleted.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_scopes = threading.local()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; without one, jobs that store intermediates fail."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint folder (not yet created)."""
    path = f"{checkpoint_root(spark)}/clickfold-{label}-{uuid.uuid4().hex[:12]}"
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back: one computation, no lineage."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the scratch folders made inside this block when it ends without an error.

    After an error they stay: when a table's replacement fails half-way, its new
    rows are complete in one of them and may exist nowhere else.
    """
    if not hasattr(_scopes, "stack"):
        _scopes.stack = []
    made: list[str] = []
    _scopes.stack.append(made)
    try:
        yield made
    finally:
        _scopes.stack.pop()
    for path in made:
        _delete(spark, path)
