"""Documents that share most of their word n-grams, found as a sparse matrix product.

Rows of the matrix are documents and columns are n-grams. The product of the
matrix with its transpose holds the overlap of every two documents; only the
part of it that can reach the wanted similarity is computed:

- Columns are ordered from rare to frequent. Two documents of similarity t or
  more share a column among the first n - ceil(t n) + 1 of each (n: the
  document's n-grams), so only those entries are multiplied.
- Within a column (a block of the product) each document first meets only the
  column's first document; those still apart then meet another one, round by round,
  until a round links few. Documents linked that way need not meet each other; the
  whole product is formed only between documents that are still apart.
- In the whole product, pairs are left out whose bit maps differ too much. Every
  n-gram flips one bit of its document's map, so n-grams that two documents do not
  share are at least as many as the bits in which their maps differ.
- Overlap counts that cannot reach the bound given by both sizes are dropped,
  and what remains is verified on the whole sets.

Frequencies come from a table of fixed size that counts hashed n-grams of all
documents. It only orders columns, so collisions cost time, never links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.words import mix, shingles, word_blocks
from clickfold.operators.graph import connected_components
from clickfold.sources.scratch import stored
from clickfold.sources.tables import read_table

SLOTS = 1 << 20
# Bit maps have 64 bits in each of so many numbers.
MAP_LONGS = 4
# Rounds go on while they find one link or more for so many entries of the matrix.
LEAST_YIELD = 1000


def _grams(texts: pa.Array, width: int, distinct: bool = True):
    """(text index, n-gram hashes) for every text, sorted and distinct or in order."""
    for first, words, bounds in word_blocks(texts):
        grams, ends = shingles(words, bounds, width)
        for i in range(len(ends) - 1):
            own = grams[ends[i] : ends[i + 1]]
            yield first + i, np.unique(own) if distinct else own


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(44)).astype(np.int64)


def ngram_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """For each of SLOTS hash values, how many n-grams of all documents have it."""

    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, words, bounds in [(0, *x[1:]) for x in word_blocks(batch.column(0))]:
                total += np.bincount(_slot(shingles(words, bounds, width)[0]), minlength=SLOTS)
        used = np.flatnonzero(total)
        for i in range(0, len(used), 1 << 17):
            part = used[i : i + (1 << 17)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(total[part])], ["slot", "n"]
            )

    found = texts.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _profiles(docs: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per document: number of n-grams, a hash and a bit map of its set, and the n-grams that must be compared."""
    frequency = docs.sparkSession.sparkContext.broadcast(counts)

    def profile(batches):
        for batch in batches:
            n, marks, maps, firsts = [], [], [], []
            for _, grams in _grams(batch.column(1), width):
                n.append(len(grams))
                mixed = mix(grams, 1)
                marks.append(mixed.sum(dtype=np.uint64))
                flips = np.bincount((mixed % np.uint64(64 * MAP_LONGS)).astype(np.int64), minlength=64 * MAP_LONGS)
                maps.append(np.packbits(flips & 1 == 1).view(np.int64))
                take = len(grams) - -(-percent * len(grams) // 100) + 1 if len(grams) else 0
                rank = np.lexsort((grams, frequency.value[_slot(grams)]))[:take]
                firsts.append(grams[rank].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(marks, np.uint64).view(np.int64)),
                    pa.array(maps, pa.list_(pa.int64())),
                    pa.array(firsts, pa.list_(pa.int64())),
                ],
                ["id", "n", "mark", "map", "firsts"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(profile, f"id {kind}, n long, mark long, map array<long>, firsts array<long>")


def gram_arrays(docs: DataFrame, wanted: DataFrame, width: int, distinct: bool = True) -> DataFrame:
    """(id, grams) of the wanted ids: their distinct n-grams sorted, or all in order.

    A bit table of fixed size spares most other texts the work.
    """
    size = 1 << 20
    slots = wanted.select(F.pmod(F.xxhash64("id"), F.lit(size)).cast("int").alias("slot")).distinct()
    table = np.zeros(size, bool)
    table[slots.toArrow()["slot"].to_numpy()] = True
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def expand(batches):
        for batch in batches:
            slot = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((bits.value[slot >> 3] >> (7 - (slot & 7))) & 1 == 1))
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                grams = [g.view(np.int64) for _, g in _grams(part.column(1), width, distinct)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(grams, pa.list_(pa.int64()))], ["id", "grams"]
                )

    kind = docs.schema["id"].dataType.simpleString()
    placed = docs.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(size)).cast("int").alias("slot"))
    return placed.mapInArrow(expand, f"id {kind}, grams array<long>").join(wanted, "id", "left_semi")


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole sets are similar enough."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(gram_arrays(docs, wanted, width), "grams")
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("a_grams"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("b_grams"))
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    links = (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("a_grams") + F.size("b_grams")).alias("sizes"))
        .where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared")))
    )
    return stored(links.select("a", "b"), "links")


def _products(entries: DataFrame, percent: int) -> DataFrame:
    """Sum of the products of each pair, where both sizes allow the similarity."""
    # Each side has compared all but ceil(t n) - 1 of its n-grams.
    rest = F.ceil(F.greatest("a_n", "b_n") * percent / 100) - 1
    return (
        entries.where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
        .groupBy("a", "b", "a_n", "b_n")
        .agg(F.count("*").alias("overlap"))
        .where((100 + percent) * (F.col("overlap") + rest) >= percent * (F.col("a_n") + F.col("b_n")))
        .select("a", "b")
    )


def ngram_jaccard_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``set_id``.

    Documents link when the Jaccard similarity of their sets of ``width``-word
    n-grams is at least ``percent`` hundredths; ``component_id`` is the least id
    that links reach, ``set_id`` the least id with the same set. A text with
    fewer words is one n-gram; null and empty texts have none and link with
    nothing. Rows without an id are left out; rows that repeat an id must repeat
    its text. An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    counts = ngram_frequencies(docs.select("text"), width)
    profiles = stored(_profiles(docs, width, percent, counts), "profiles")
    same = stored(
        profiles.where("n > 0").groupBy("mark", "n").agg(F.min("id").alias("set_id")), "sets"
    )
    # Copies take part once, by their least id.
    entries = (
        profiles.join(same.select(F.col("set_id").alias("id")), "id", "left_semi")
        .dropDuplicates(["id"])
        .select("id", "n", F.explode("firsts").alias("gram"))
    )
    heads = (
        entries.groupBy("gram")
        .agg(F.min(F.struct("n", "id")).alias("head"), F.count("*").alias("size"))
        .where("size > 1")
    )
    columns = stored(entries.join(heads, "gram"), "columns")
    # Documents whose rare n-grams many others have lie in the middle of their group and link most.
    middle = stored(columns.groupBy("id").agg((F.sum(F.log("size")) / F.first("n")).alias("middle")), "middles")

    def met(rows: DataFrame) -> DataFrame:
        pairs = rows.select(
            F.col("id").alias("a"), F.col("n").alias("a_n"), F.col("head.id").alias("b"), F.col("head.n").alias("b_n")
        )
        return _verified(docs, _products(pairs, percent), width, percent)

    def placed(links: DataFrame) -> DataFrame:
        """The columns with each document's part: the least document it is linked to so far."""
        parts = stored(connected_components(links, "a", "b"), "parts").withColumnRenamed("node", "id")
        return columns.join(middle, "id").join(parts, "id", "left").select(
            "gram", "id", "n", "middle", F.coalesce("component", "id").alias("part")
        )

    links, number = met(columns.where("id != head.id")), 0
    parts = stored(placed(links), "columns")
    while True:
        # Columns that share documents mostly get the same head, so that overlaps add up.
        chance = F.pmod(F.xxhash64(F.lit(number), "id"), F.lit(1000)) / 1000
        heads = parts.groupBy("gram").agg(
            F.max_by(F.struct("n", "id", "part"), F.struct(F.col("middle") * (1 + number * chance), "id")).alias("head"),
            F.min("part").alias("least"),
            F.max("part").alias("greatest"),
        )
        mixed = parts.join(heads.where("least != greatest"), "gram")
        more = met(mixed.where("part != head.part"))
        links, found = links.unionByName(more), more.count()
        parts = stored(placed(links), "columns")
        number += 1
        if LEAST_YIELD * found <= columns.count():
            break

    # The whole product of what is still apart. A column's most common part is
    # the one its head most likely has, so its members only meet the others.
    heads = parts.groupBy("gram").agg(
        F.min_by("part", F.xxhash64("gram", "id")).alias("main"),
        F.min("part").alias("least"),
        F.max("part").alias("greatest"),
    )
    maps = profiles.dropDuplicates(["id"]).select("id", "map")
    mixed = stored(
        parts.drop("middle").join(heads.where("least != greatest"), "gram").join(maps, "id"), "columns"
    )
    others = mixed.select("gram", *(F.col(c).alias(f"b_{c}") for c in ("id", "n", "part", "map")))
    differing = sum(F.bit_count(F.col("map")[i].bitwiseXOR(F.col("b_map")[i])) for i in range(MAP_LONGS))
    sizes = F.col("n") + F.col("b_n")
    crossed = (
        mixed.where("part != main")
        .join(others, "gram")
        .where(
            (F.col("part") != F.col("b_part"))
            & ((F.col("b_part") == F.col("main")) | (F.col("id") < F.col("b_id")))
            & (100 * F.least("n", "b_n") >= percent * F.greatest("n", "b_n"))
            & ((100 + percent) * (sizes - differing) >= 2 * percent * sizes)
        )
        .select(
            F.least(F.struct("id", "n"), F.struct(F.col("b_id").alias("id"), F.col("b_n").alias("n"))).alias("x"),
            F.greatest(F.struct("id", "n"), F.struct(F.col("b_id").alias("id"), F.col("b_n").alias("n"))).alias("y"),
        )
        .select(
            F.col("x.id").alias("a"), F.col("x.n").alias("a_n"), F.col("y.id").alias("b"), F.col("y.n").alias("b_n")
        )
    )
    links = links.unionByName(_verified(docs, _products(crossed, percent), width, percent))
    classes = connected_components(links, "a", "b")

    classes = same.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
    return profiles.join(stored(classes, "classes"), ["mark", "n"], "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "set_id", "id").alias("component_id"),
        F.coalesce("set_id", "id").alias("set_id"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 distinct four-word shingles."""
    return ngram_jaccard_classes(read_table(spark, root, "documents"), width=4, percent=85)
