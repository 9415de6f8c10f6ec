"""Continuous flattening of raw events into the flat-events table.

The file sink commits each micro-batch's files in its metadata log together
with the checkpoint, so after a stop the query resumes at the first
uncommitted batch: every input row's flat rows appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickfold.operators.flatten import flatten_events
from clickfold.schemas import FLAT_SCHEMA
from clickfold.sources.storage import unsorted_partitions


def start_flatten(
    events: DataFrame, flat_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the flattening query; each row's shard date becomes its run_date."""
    writer = (
        flatten_events(events)
        .writeStream.format("parquet")
        .partitionBy("run_date")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with unsorted_partitions(events.sparkSession):
        return writer.start(flat_table)


def read_flat_output(spark: SparkSession, flat_table: str) -> DataFrame:
    """The committed flat rows, run_date as text, in table column order."""
    return spark.read.schema(FLAT_SCHEMA).parquet(flat_table).select(*FLAT_SCHEMA.names)
