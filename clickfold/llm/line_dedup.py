"""Runs of lines that documents repeat, found by prefix doubling over line ids.

Level 0 names every line by the first place with the same line. Level k + 1 names
the run of 2^(k+1) lines from a place by the first place with the same run, from
the two names of its halves. Places that share a name form an interval of the
suffix array whose common prefix is at least that long; places without a twin
drop out, so levels shrink.

A repeat of enough characters consists of shortest runs that have enough: from each
line onwards, and back from each line. Such a run is named by the two names, of the
highest level that fits, at its begin and at its end. All but its first copy can be
removed. Places are ordered by document id, then line.

Lines are compared without white space at their ends. Null texts count as
empty. Rows without an id are left out of the comparison and keep their text;
rows that repeat an id must repeat its text. An empty table gives an empty
result, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.sources.scratch import stored
from clickfold.sources.tables import read_table


def _named(places: DataFrame, *key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, line, *keep, first_id, first_line) of places that are not alone with their key."""
    groups = places.groupBy(*key).agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("size"))
    groups = stored(groups.where("size > 1").drop("size"), "line-runs")
    return stored(
        places.join(groups, list(key)).select(
            "id", "line", *keep, F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line")
        ),
        "line-names",
    )


def _shortest_runs(texts: DataFrame, least_chars: int) -> DataFrame:
    """(id, line, lines) of the shortest runs of ``least_chars`` from every line onwards and back."""

    def find(batches):
        for batch in batches:
            sizes = batch.column(1)
            bounds = sizes.offsets.to_numpy().astype(np.int64)
            bounds = bounds - bounds[0]
            ends = np.cumsum(sizes.flatten().to_numpy(), dtype=np.int64)
            begins = np.concatenate([[0], ends[:-1]])
            at = np.arange(len(ends))
            text = np.searchsorted(bounds, at, "right") - 1
            last = np.maximum(np.searchsorted(ends, begins + least_chars), at)
            first = np.minimum(np.searchsorted(begins, ends - least_chars, "right") - 1, at)
            on, back = last < bounds[text + 1], first >= bounds[text]
            runs = np.concatenate([np.stack([at, last], 1)[on], np.stack([first, at], 1)[back]])
            runs = np.unique(runs, axis=0)
            text = text[runs[:, 0]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(text)),
                    pa.array((runs[:, 0] - bounds[text]).astype(np.int32)),
                    pa.array((runs[:, 1] - runs[:, 0] + 1).astype(np.int32)),
                ],
                ["id", "line", "lines"],
            )

    chars = F.transform(F.split("text", "\n"), lambda x: F.length(F.trim(x)))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", chars.alias("chars")).mapInArrow(find, f"id {kind}, line int, lines int")


def repeated_runs(docs: DataFrame, least_chars: int = 50) -> DataFrame:
    """(id, line, lines, first_id, first_line): runs of (id, text) that stood earlier already.

    Longer repeats are given as several runs that overlap.
    """
    texts = docs.where("id is not null").select("id", F.coalesce("text", F.lit("")).alias("text"))
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    # Half of a SHA-256 digest. Rows that repeat an id count once.
    key = F.substring(F.unhex(F.sha2(F.trim("text"), 256)), 1, 16)
    lines = stored(lines.select("id", "line", key.alias("key")).distinct(), "lines")
    runs = stored(_shortest_runs(texts, least_chars).distinct(), "shortest-runs")
    longest = runs.agg(F.max("lines")).first()[0] or 0
    levels = [_named(lines, "key")]
    while 1 << len(levels) <= longest and levels[-1].limit(1).count():
        step = 1 << (len(levels) - 1)
        second = levels[-1].select(
            "id",
            (F.col("line") - step).alias("line"),
            F.col("first_id").alias("then_id"),
            F.col("first_line").alias("then_line"),
        )
        pairs = levels[-1].join(second, ["id", "line"])
        levels.append(_named(pairs, "first_id", "first_line", "then_id", "then_line"))

    named = None
    for k, level in enumerate(levels):
        name = F.struct("first_id", "first_line")
        begin = level.select("id", "line", name.alias("begin"))
        end = level.select("id", F.col("line").alias("at"), name.alias("end"))
        own = runs.where((F.col("lines") >= 1 << k) & (F.col("lines") < 2 << k))
        own = own.withColumn("at", F.col("line") + F.col("lines") - (1 << k))
        own = own.join(begin, ["id", "line"]).join(end, ["id", "at"]).select("id", "line", "lines", "begin", "end")
        named = named.unionByName(own) if named is not None else own
    repeats = _named(stored(named, "named-runs"), "lines", "begin", "end", keep=("lines",))
    return repeats.where(F.struct("first_id", "first_line") < F.struct("id", "line"))


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 50
) -> DataFrame:
    """Per document: id, the text without later copies of repeated runs, ``n_lines`` and ``n_removed``."""
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    before = Window.partitionBy("id").orderBy("line", "end").rowsBetween(Window.unboundedPreceding, -1)
    # What each run adds to the runs before it, so that the pieces of a document do not overlap.
    removed = (
        repeated_runs(docs, least_chars)
        .select("id", "line", (F.col("line") + F.col("lines")).alias("end"))
        .select("id", F.greatest("line", F.max("end").over(before)).alias("begin"), "end")
        .where("end > begin")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("removed"))
    )
    lines = F.split("text", "\n")
    gone = F.coalesce("removed", F.array().cast("array<struct<begin:int,end:int>>"))

    def kept(piece: F.Column) -> F.Column:
        """Lines from the end of one removed piece to the begin of the next."""
        begin = F.coalesce(F.get("gone", piece - 1)["end"], F.lit(0))
        end = F.coalesce(F.get("gone", piece)["begin"], F.size("lines"))
        return F.slice("lines", begin + 1, end - begin)

    # Too large to broadcast on all but small tables, so it is always merged, at the same cost per document.
    return (
        docs.join(stored(removed, "removed-lines").hint("merge"), "id", "left")
        .select("id", lines.alias("lines"), gone.alias("gone"))
        .select(
            F.col("id").alias(id_col),
            F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("gone")), kept)), "\n").alias(text_col),
            F.size("lines").alias("n_lines"),
            F.aggregate("gone", F.lit(0), lambda n, piece: n + piece["end"] - piece["begin"]).alias("n_removed"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document, freed from runs of lines that an earlier document or line has already."""
    return without_repeated_lines(read_table(spark, root, "documents"))
