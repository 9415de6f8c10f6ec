"""Exact duplicates of documents by progressive refinement.

Texts are grouped first by length and the hash of a prefix, and only rows of
groups with two members or more have their whole text hashed; equal hashes are
equal texts. Texts count as equal when they are identical after every run of
white space is replaced by one space. All steps are DataFrame functions.

Null texts count as empty, and all empty texts are copies of each other. Of
copies the smallest id stays; rows that repeat an id share its fate. Rows with a
null id are grouped and counted too, but only stay when no copy has an id. An
empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.sources.scratch import stored
from clickfold.sources.tables import read_table

PREFIX_CHARS = 256
FILTER_BYTES = 1 << 16


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _contested(keys: DataFrame, key: Column) -> Column:
    """Whether a row's key may be in ``keys``: a test against a bit table of fixed size.

    The table has FILTER_BYTES bytes whatever the number of keys; keys that share
    a bit only cause some texts to be hashed that need not be.
    """
    slot = F.pmod(key, F.lit(FILTER_BYTES * 8))
    bits = (
        keys.select(F.pmod("key", F.lit(FILTER_BYTES * 8)).alias("slot"))
        .groupBy(F.floor(F.col("slot") / 8).alias("byte"))
        .agg(F.bit_or(F.pow(F.lit(2), F.col("slot") % 8).cast("int")).alias("bits"))
    )
    table = bytearray(FILTER_BYTES)
    for row in bits.collect():
        table[row["byte"]] = row["bits"]
    byte = F.substring(F.lit(bytes(table)), (F.floor(slot / 8) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.floor(value / F.pow(F.lit(2), slot % 8)) % 2 == 1


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The digest is null for texts that were told apart without it, unless
    ``digest_all`` asks for every digest.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    key = F.xxhash64(F.length("body"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS)))
    shared = rows.groupBy(key.alias("key")).count().where(F.col("count") > 1)
    contested, digest = _contested(shared, key), F.sha2("body", 256)
    hashed = stored(
        rows.select(
            "id",
            contested.alias("contested"),
            (digest if digest_all else F.when(contested, digest)).alias("text_sha256"),
        ),
        "digests",
    )
    groups = stored(
        hashed.where("contested")
        .groupBy("text_sha256")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1),
        "copies",
    )
    keep = F.when(F.col("copies").isNotNull(), F.col("first_id")).otherwise(F.col("id"))
    return hashed.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies(read_table(spark, root, "documents"), digest_all=True)
