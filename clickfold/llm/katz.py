"""Log probabilities of texts under a Katz backoff model of word pairs.

Training counts words and pairs of neighbouring words. Every pair seen, even once,
keeps its Good-Turing discounted share of its first word's count.
What is left of that word goes to all other words in proportion to their own
frequency, with a backoff weight that makes each word's probabilities sum to 1.

With base(w) as the frequency model, every token's log probability is
log base(w) + log weight(h), plus a gain if the pair (h, w) was seen. A text's
score is therefore a sum of values looked up by word and by pair. Both tables
are stored and grow with the corpus. Their most frequent entries, a fixed number,
are broadcast and looked up in place; all other tokens are joined with the table.

Words inside pairs are told apart by 32 bits of their hash. Null and empty texts
consist of the end token alone. Rows that repeat an id are scored as one. An
empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.words import mix, word_blocks
from clickfold.sources.scratch import scratch_dir, scratch_scope, stored
from clickfold.sources.tables import read_table

DISCOUNTED = 5
FREQUENT = 1 << 18
START, END = np.uint64(0x5EED_0000_0000_0001), np.uint64(0xE0D0_0000_0000_0003)


def _tokens(words: np.ndarray, bounds: np.ndarray, pairs: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, each text's end included, and their bounds."""
    texts = np.arange(len(bounds))
    tokens = np.insert(words, bounds[1:], END)
    bounds = bounds + texts
    if pairs:
        history = np.concatenate([[START], tokens[:-1]]) if len(tokens) else tokens
        history[bounds[:-1]] = START
        tokens = ((history >> np.uint64(32)) << np.uint64(32)) | (tokens >> np.uint64(32))
    return tokens, bounds


def _counts(texts: DataFrame, pairs: bool) -> DataFrame:
    def count(batches):
        for batch in batches:
            found = [_tokens(words, bounds, pairs)[0] for _, words, bounds in word_blocks(batch.column(0))]
            keys, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _frequent(table: DataFrame, values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the most frequent entries, at most FREQUENT."""
    size = F.floor(F.log("n") * 16).cast("int")
    limit, total = None, 0
    for row in sorted(table.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += row["count"]
        if total > FREQUENT:
            break
        limit = row["size"]
    found = table.where(size >= limit if limit is not None else F.lit(False)).select("key", *values).toArrow()
    if not len(found):
        return np.zeros(1, np.int64), np.zeros((1, len(values)))
    keys = found["key"].to_numpy()
    order = np.argsort(keys)
    return keys[order], np.stack([found[v].to_numpy() for v in values], 1)[order].astype(np.float64)


def _looked_up(docs: DataFrame, table: DataFrame, values: list[str], pairs: bool) -> DataFrame:
    """Per id: number of tokens, and the sums of the table's values over them; 0 where it has none.

    A text gives one row with its number of tokens and the sums of its frequent ones, under any
    key, and a row for each other token, which counts as no further token and meets the table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(table, values))
    names = ["id", "key", "tokens", *values]

    def look(batches):
        keys, known = shared.value
        for batch in batches:
            for first, words, bounds in word_blocks(batch.column(1)):
                tokens, bounds = _tokens(words, bounds, pairs)
                tokens = tokens.view(np.int64)
                at = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
                hit = keys[at] == tokens
                sums = np.add.reduceat(np.where(hit[:, None], known[at], 0.0), bounds[:-1])
                ids = batch.column(0).slice(first, len(bounds) - 1)
                spread = mix(np.arange(first, first + len(ids), dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(spread), pa.array(np.diff(bounds)), *map(pa.array, sums.T.copy())], names
                )
                rest = np.flatnonzero(~hit)
                text = np.searchsorted(bounds, rest, "right") - 1
                for i in range(0, len(rest), 1 << 17):
                    part = slice(i, i + (1 << 17))
                    none = [pa.nulls(len(rest[part]), pa.float64())] * len(values)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(text[part])), pa.array(tokens[rest[part]]),
                         pa.array(np.zeros(len(rest[part]), np.int64)), *none], names,
                    )

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.mapInArrow(look, f"id {kind}, key long, tokens long, " + ", ".join(f"{v} double" for v in values))
    found = table.select("key", *[F.col(v).alias(f"_{v}") for v in values])
    return rows.join(found, "key", "left").groupBy("id").agg(
        F.sum("tokens").alias("tokens"),
        *(F.sum(F.when(F.col("tokens") > 0, F.col(v)).otherwise(F.coalesce(f"_{v}", F.lit(0.0)))).alias(v) for v in values),
    )


def discounts(spread: list[int]) -> list[float]:
    """Good-Turing factors for counts 1 to DISCOUNTED, given how many pairs have each count from 1.

    Where the numbers are too few for a factor between 0 and 1, half a count is taken off.
    """
    last = (DISCOUNTED + 1) * spread[DISCOUNTED] / spread[0] if spread[0] else 0
    out = []
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * spread[r] / (r * spread[r - 1]) if spread[r - 1] else 0
        factor = (turing - last) / (1 - last) if last < 1 else 0
        out.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return out


def train(texts: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """Tables of words (key, n, known, base, weight) and pairs (key, n, gain), and the totals.

    Everything else that is stored on the way is deleted as soon as the next step has used it.
    """
    spark = texts.sparkSession
    word_path, pair_path = scratch_dir(spark, "words"), scratch_dir(spark, "pairs")
    with scratch_scope(spark):
        words = stored(_counts(texts, pairs=False), "word-counts")
        total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        scale = total + 0.1 * (kinds + 1)
        # A pair holds the upper halves of its words' hashes.
        code = F.shiftrightunsigned("key", 32)
        nexts = words.groupBy(code.alias("next")).agg(F.sum("n").alias("next_n"))
        counted_path = scratch_dir(spark, "pair-words")
        with scratch_scope(spark):
            seen = Observation()
            spread = [F.count_if(F.col("n") == r).alias(f"n{r}") for r in range(1, DISCOUNTED + 2)]
            pairs = stored(_counts(texts, pairs=True).observe(seen, *spread), "pair-counts")
            factors = discounts([seen.get.get(f"n{r}", 0) for r in range(1, DISCOUNTED + 2)])
            next_code = F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("next")
            pairs.select("key", "n", next_code).join(nexts, "next").select("key", "n", "next_n").write.parquet(counted_path)

        kept = F.element_at(F.array(*map(F.lit, [*factors, 1.0])), F.least("n", F.lit(DISCOUNTED + 1)).cast("int"))
        shares = spark.read.parquet(counted_path).select(
            "key",
            "n",
            code.alias("first"),
            ((F.col("next_n") + 0.1) / scale).alias("base"),
            (kept * F.col("n")).alias("kept"),
        )
        # Every word has a next token, so its pairs add up to its count. One more than that is
        # shared out, so that something is always left for other words.
        whole = F.sum("n") + 1
        weights = stored(
            shares.groupBy("first").agg(
                whole.alias("whole"),
                F.log10((1 - F.sum("kept") / whole) / (1 - F.sum("base"))).alias("weight"),
            ),
            "weights",
        )
        gain = F.log10(F.col("kept") / F.col("whole")) - F.log10("base") - F.col("weight")
        shares.join(weights, "first").select("key", "n", gain.alias("gain")).write.parquet(pair_path)
        start = weights.where(F.col("first") == int(START >> np.uint64(32))).first()
        words.join(weights, code == F.col("first"), "left").select(
            "key",
            "n",
            F.lit(1.0).alias("known"),
            F.log10((F.col("n") + 0.1) / 0.1).alias("base"),
            F.coalesce("weight", F.lit(0.0)).alias("weight"),
        ).write.parquet(word_path)
    totals = {"tokens": total, "unseen": math.log10(0.1 / scale), "start": start["weight"] if start else 0.0}
    return spark.read.parquet(word_path), spark.read.parquet(pair_path), totals


def score_texts(
    docs: DataFrame, model: tuple[DataFrame, DataFrame, dict[str, float]],
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per id: ``n_tokens``, ``n_known``, ``base_score`` and ``score``, log10 probabilities of the whole text."""
    words, pairs, totals = model
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    single = stored(_looked_up(docs, words, ["known", "base", "weight"], pairs=False), "word-sums")
    double = stored(_looked_up(docs, pairs, ["gain"], pairs=True).select("id", "gain"), "pair-sums")
    base = F.col("base") + F.col("tokens") * totals["unseen"]
    return single.join(double, single["id"].eqNullSafe(double["id"])).select(
        single["id"].alias(id_col),
        F.col("tokens").alias("n_tokens"),
        F.round("known").cast("long").alias("n_known"),
        base.alias("base_score"),
        (base + F.col("weight") + totals["start"] + F.col("gain")).alias("score"),
    )


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, under a model that has learned from nine tenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train(docs.where(~held_out).select("text"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model[2]["tokens"]).cast("long").alias("train_tokens"), "base_score", "score",
    )
