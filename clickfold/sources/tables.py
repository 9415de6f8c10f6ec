"""Reading the input tables.

Every reader takes the folder that holds the tables, so the same jobs run over
a local sample or a cluster's shared storage. The raw export is read with an
explicit nested schema, which keeps column types fixed and lets Spark read only
the nested fields a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.schemas import RAW_EVENT_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_web_events(spark: SparkSession, root: str) -> DataFrame:
    """All raw events, every shard."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(table_path(root, "web_events"))


def read_shard(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The raw rows delivered in one daily shard; the filter reaches the scan."""
    return read_web_events(spark, root).where(F.col("shard_date") == F.lit(day))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
