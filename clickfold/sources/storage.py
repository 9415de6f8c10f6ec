"""Parquet sinks and sources of the derived tables.

- ``write_snapshot``: replace a whole table.
- ``write_day``: replace one ``run_date`` partition only, also with no rows.
- ``write_days``: replace the partitions present in the data, leave the rest.
- ``append_table``: add rows, never rewriting or deduplicating existing ones.
- ``read_files``: every Parquet file under a folder or matching a glob.

Old rows stay readable until the new ones are complete. A folder is replaced by
writing a spare folder beside it and exchanging the two by renaming, so a job may
also read the table that it replaces. The spare is then emptied. Should the process
end between two renames, the next write puts the old rows back first. Renaming takes
a file system with folders, such as HDFS; on an object store it copies every file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfold.schemas import FLAT_SCHEMA
from clickfold.sources.scratch import scratch_dir

# A task that meets more partitions than this sorts its remaining rows.
OPEN_PARTITIONS = 400


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Writers started inside keep a file open for each partition, so rows need no sorting by partition first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def partition_path(table: str, column: str, value: str) -> str:
    return f"{table.rstrip('/')}/{column}={value}"


def _beside(path: str, label: str) -> str:
    """A folder next to ``path`` that readers of the parent folder leave out, since its name is no partition's."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{label}_{name.replace('=', '-')}"


def _rename(spark: SparkSession, old: str, new: str) -> None:
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (old, new))
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {old} to {new}")


def _restore(spark: SparkSession, path: str) -> None:
    """Finish or undo an exchange that was cut off between two renames."""
    leaving = _beside(path, "leaving")
    if table_exists(spark, leaving):
        _rename(spark, leaving, _beside(path, "spare") if table_exists(spark, path) else path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``; files of earlier writes do not survive.

    ``df`` may read the table itself. If the write fails, the table stays as it was.
    """
    spark = df.sparkSession
    _restore(spark, path)
    spare, leaving = _beside(path, "spare"), _beside(path, "leaving")
    with unsorted_partitions(spark):
        df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(spare)
    if table_exists(spark, path):
        _rename(spark, path, leaving)
        _rename(spark, spare, path)
        _rename(spark, leaving, spare)
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(spare)
    else:
        _rename(spark, spare, path)


def read_files(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_day(df: DataFrame, table: str, run_date: str, column: str = "run_date") -> None:
    """Replace the ``column=run_date`` partition of ``table`` with ``df``'s rows.

    The day's folder is replaced as a whole, so old rows of that day go even
    when ``df`` is empty, and no other partition is read or touched.
    """
    rows = df.where(F.col(column) == F.lit(run_date)) if column in df.columns else df
    write_snapshot(rows.drop(column), partition_path(table, column, run_date))


def write_days(df: DataFrame, table: str, column: str = "run_date") -> None:
    """Replace every ``column`` partition present in ``df``; others stay as they are."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
    with unsorted_partitions(df.sparkSession):
        writer.parquet(table)


def append_table(df: DataFrame, table: str, column: str | None = "run_date") -> None:
    """Append ``df``'s rows to ``table``, partitioned by ``column`` if given."""
    writer = df.write.mode("append")
    if column:
        writer = writer.partitionBy(column)
    with unsorted_partitions(df.sparkSession):
        writer.parquet(table)


def read_flat_table(spark: SparkSession, table: str) -> DataFrame:
    """The flat-events table with ``run_date`` read back as text, in table order."""
    return spark.read.schema(FLAT_SCHEMA).parquet(table).select(*FLAT_SCHEMA.names)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where several branches of a plan read the same expensive input: the
    input is computed once instead of once per branch, its lineage is cut (a
    lost executor does not replay it), and readers still prune columns.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)
