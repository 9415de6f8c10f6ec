"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps
with their columns unchanged; the last returns where each document's tokens go.
``run`` stores every stage's result and gives the next stage the stored table.

Every stage but the last decides by document id: rows that repeat an id go or stay
together, and rows without an id stay. Null texts count as empty; each stage's operator
says how it treats them, ties and repeated texts. Further columns pass through under
any name, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.decontamination import benchmark_matches
from clickfold.llm.exact_dedup import exact_copies
from clickfold.llm.ngram_join import ngram_jaccard_classes
from clickfold.llm.packing import pack_corpus
from clickfold.llm.toxicity import THRESHOLD, toxicity_scores
from clickfold.sources.scratch import stored
from clickfold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    scores = toxicity_scores(docs, read_table(spark, root, "labels"))
    toxic = scores.where(F.col("toxicity") >= THRESHOLD).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, the document with the least id."""
    copies = exact_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group linked by five-word shingles of similarity 0.8, the document with the least id."""
    classes = ngram_jaccard_classes(docs)
    others = classes.where("n_shingles > 0 and doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = benchmark_matches(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where the tokens of each remaining document go in sequences of 4096."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
