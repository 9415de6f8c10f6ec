"""Erasing visitors who refuse analytics storage from every stored table.

A visitor refuses if the latest consent state they sent is ``No``. All their rows go, also
those from before the refusal. Nothing of a visitor reaches other visitors' fact rows, so
the fact only loses rows; the summaries and the company dimension are built anew from it.
The flat table is replaced as a whole in one pass, however many days hold a refusing
visitor. Replaced files are deleted with the old rows, and so are the purge's own working tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.plans import refresh
from clickfold.sources.scratch import scratch_scope
from clickfold.sources.storage import materialize, read_flat_table, write_snapshot

TABLES = (refresh.FLAT, refresh.FACT, refresh.EVENT_SUMMARY, refresh.CONTENT_SUMMARY, refresh.COMPANIES)


def refusing_visitors(flat: DataFrame) -> DataFrame:
    """Visitors whose latest consent state is 'No'; of states sent at once, one 'No' is enough."""
    state = F.col("privacy_info_analytics_storage")
    latest = F.max(F.struct("event_timestamp", (state == "No").alias("refuses")))
    return (
        flat.where(F.col("user_pseudo_id").isNotNull() & state.isNotNull())
        .groupBy("user_pseudo_id")
        .agg(latest.alias("latest"))
        .where("latest.refuses")
        .select("user_pseudo_id")
    )


def _row_counts(spark: SparkSession, out: refresh.Tables) -> dict[str, int]:
    return {name: spark.read.parquet(refresh.table(out, name)).count() for name in TABLES}


def purge_refusing_visitors(spark: SparkSession, out: refresh.Tables) -> DataFrame:
    """Purge the five tables; returns table_name, rows_before and rows_after of each."""
    before = _row_counts(spark, out)
    flat_table = refresh.table(out, refresh.FLAT)
    with scratch_scope(spark):
        flat = read_flat_table(spark, flat_table)
        refusing = materialize(refusing_visitors(flat), "refusing")
        if refusing.limit(1).count():
            kept = flat.join(refusing, "user_pseudo_id", "left_anti").select(*flat.columns)
            write_snapshot(kept, flat_table, ["run_date"])
            fact = refresh.read_fact(spark, out)
            kept = fact.join(refusing, "user_pseudo_id", "left_anti").select(*fact.columns)
            write_snapshot(kept, refresh.table(out, refresh.FACT))
            refresh.rebuild_from_fact(spark, out)
    after = _row_counts(spark, out)
    return spark.createDataFrame(
        [(name, before[name], after[name]) for name in TABLES], "table_name string, rows_before long, rows_after long"
    )
