"""For each page, the pages that share most of its readers.

Two pages are as similar as the readers of both are among the readers of either. Pairs
of pages come from readers who read both, so a reader of a million pages would give half
a billion pairs that say nearly nothing. The few readers with the most pages are
therefore left out of the pairs and counted from a bit mask of each page. Pages that
only such readers share are still found: among pages with the same mask, those with the
fewest readers are the most similar to any other page, so the first few of each mask are
enough. All results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions import urls
from clickfold.operators.pivot import pivot_params
from clickfold.plans.fact import EVENTS_CTES_SQL
from clickfold.plans.summaries import named
from clickfold.schemas import FACT_PARAMS
from clickfold.sources.storage import materialize
from clickfold.sources.tables import read_web_events

# At most this many readers are counted by mask, each with more than MANY_PAGES pages.
MASKED_READERS = 8
MANY_PAGES = 1000
# A task ranks about so many pairs of pages.
TASK_PAIRS = 2_000_000


def build_related_pages(
    reads: DataFrame, keep: int = 10, masked_readers: int = MASKED_READERS, many_pages: int = MANY_PAGES
) -> DataFrame:
    """The first ``keep`` related pages of each page, from rows of (reader, page), repeats allowed."""
    reads = materialize(reads.where("reader is not null and page is not null").distinct(), "reads")
    per_reader = materialize(reads.groupBy("reader").agg(F.count(F.lit(1)).alias("pages")), "readers")
    heavy = [r.reader for r in per_reader.where(F.col("pages") > many_pages).orderBy(F.desc("pages"), "reader").limit(masked_readers).collect()]
    bit = F.lit(0)
    for k, reader in enumerate(heavy):
        bit = F.when(F.col("reader") == reader, 1 << k).otherwise(bit)
    pages = materialize(
        reads.groupBy("page").agg(F.count(F.lit(1)).alias("readers"), F.bit_or(bit).alias("mask"))
        .orderBy("page").withColumn("id", F.monotonically_increasing_id()),
        "pages",
    )

    # Pairs of pages from all other readers. Who has many pages is split over several tasks.
    parts = F.ceil(F.col("pages") / many_pages).cast("int")
    ids = materialize(
        reads.where(~F.col("reader").isin(heavy)).join(pages.select("page", "id"), "page")
        .join(per_reader, "reader").select("reader", "id", parts.alias("parts")),
        "page-ids",
    )
    one = ids.select("reader", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), F.col("id").alias("a"))
    other = ids.select("reader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("id").alias("b"))
    shared = one.join(other, ["reader", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    both_ways = shared.select(
        F.inline(F.array(F.struct("a", "b", "shared"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "shared")))
    )

    # Pages that may share masked readers only: at most ``keep`` and one for each of 2^masked_readers masks.
    by_size = Window.partitionBy("mask").orderBy("readers", "page")
    first = pages.where("mask != 0").withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= keep + 1)
    masks = pages.where("mask != 0").select(F.col("mask").alias("own")).distinct()
    meeting = masks.join(F.broadcast(first.select("mask", F.col("id").alias("b"))), F.col("own").bitwiseAND(F.col("mask")) != 0)
    by_mask = pages.join(meeting.drop("mask"), F.col("mask") == F.col("own")).select(F.col("id").alias("a"), "b", F.lit(0).alias("shared"))

    pairs = materialize(
        both_ways.unionByName(by_mask.where("a != b")).groupBy("a", "b").agg(F.sum("shared").alias("shared")), "pairs"
    )
    left = pages.select(F.col("id").alias("a"), F.col("readers").alias("n"), F.col("mask").alias("m"))
    right = pages.select(F.col("id").alias("b"), F.col("readers").alias("k"), F.col("mask").alias("l"))
    counted = pairs.join(left, "a").join(right, "b").withColumn(
        "shared", F.col("shared") + F.bit_count(F.col("m").bitwiseAND(F.col("l")))
    )
    similarity = F.col("shared") / (F.col("n") + F.col("k") - F.col("shared"))
    # Ids are in the order of the pages, so pairs are ranked by numbers alone, and only the first ones get their texts.
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return (
        counted.select("a", "b", "shared", similarity.alias("similarity"))
        .repartition(max(1, -(-pairs.count() // TASK_PAIRS)), "a")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= keep)
        .join(pages.select(F.col("id").alias("a"), "page"), "a")
        .join(pages.select(F.col("id").alias("b"), F.col("page").alias("related")), "b")
        .select("page", "rank", "related", F.col("shared").cast("long").alias("shared"), "similarity")
    )


def related_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten pages most related to each page, by who viewed them."""
    location = [p for p in FACT_PARAMS if p.column == "page_location"]
    events = pivot_params(read_web_events(spark, root).where(named("page_view")), location)
    reads = events.select(F.col("user_pseudo_id").alias("reader"), urls.url_clean("page_location").alias("page"))
    return build_related_pages(reads).select(
        F.col("page").alias("page_url_clean"),
        "rank",
        F.col("related").alias("related_page"),
        F.col("shared").alias("shared_readers"),
        "similarity",
    )


# ---- the same result in plain SQL (DuckDB dialect), for cross-checking -------

RELATED_PAGES_SQL = f"""
WITH {EVENTS_CTES_SQL},
reads AS (
  SELECT DISTINCT user_pseudo_id AS v, page_url_clean AS p FROM fact
  WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND page_url_clean IS NOT NULL
),
sizes AS (SELECT p, count(*) AS n FROM reads GROUP BY p),
pairs AS (
  SELECT a.p, b.p AS q, count(*) AS shared FROM reads a JOIN reads b ON a.v = b.v AND a.p <> b.p GROUP BY ALL
),
ranked AS (
  SELECT pairs.*, shared / (s.n + t.n - shared) AS similarity,
    row_number() OVER (PARTITION BY pairs.p ORDER BY shared / (s.n + t.n - shared) DESC, q) AS rank
  FROM pairs JOIN sizes s ON s.p = pairs.p JOIN sizes t ON t.p = q
)
SELECT p AS page_url_clean, rank::INTEGER AS rank, q AS related_page, shared AS shared_readers, similarity
FROM ranked WHERE rank <= 10"""
