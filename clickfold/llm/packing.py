"""Packing tokenised documents into sequences of a fixed number of tokens.

Sequences are planned on the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are. For the longest length
left, the plan looks up which single length, pair or triple of lengths exactly
fills the gap, and uses that combination as often as the counts allow. Only when
no combination fits exactly is the gap filled best-fit, longest first. Pieces
are then matched to the plan by their rank among pieces of the same length.

Every document ends with one end token. Null and empty texts are that token
alone. Rows that repeat an id are packed as documents of their own; a null id is
kept. An empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.sources.scratch import stored
from clickfold.sources.tables import read_table

# Words that a task remembers, at about 200 bytes each, and those that an idle Python worker keeps.
CACHED_WORDS = 400_000
KEPT_WORDS = 200_000
_cache: dict[bytes, bytes] = {}
_older: dict[bytes, bytes] = {}
_tokenizer: list = []


def _encode_words(model: str, words: set[bytes]) -> dict[bytes, bytes]:
    """Token ids of words (little-endian, 32 bits), remembered by the Python worker.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words one after another. When there are too many words, those
    that have not come again since the last time are forgotten: most occur once.
    """
    if not _tokenizer or _tokenizer[0] != model:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _tokenizer[:] = [model, Tokenizer.from_str(model)]
        _cache.clear()
        _older.clear()
    new = [w for w in words if w not in _cache]
    if len(_cache) + len(new) > CACHED_WORDS:
        _older.clear()
        _older.update(_cache)
        _cache.clear()
        new = list(words)
    _cache.update((w, _older[w]) for w in new if w in _older)
    new = [w for w in new if w not in _cache]
    # Case does not matter to the tokenizer but in the names of its special tokens, and it parts a
    # comma or full stop from a letter before it.
    plain = [w if b"<|" in w else w.lower() for w in new]
    stems = [w[:-1] if w[-1:] in (b",", b".") and w[-2:-1].isalpha() else w for w in plain]
    parts = {w for w in (*stems, b",", b".") if w not in _cache}
    _cache.update((w, _older[w]) for w in parts if w in _older)
    missing = [w for w in parts if w not in _cache]
    for i in range(0, len(missing), 10_000):
        part = missing[i : i + 10_000]
        found = _tokenizer[1].encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
        _cache.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found, strict=True))
    for word, low, stem in zip(new, plain, stems, strict=True):
        _cache[word] = _cache[stem] if stem == low else _cache[stem] + _cache[low[-1:]]
    return _cache


def _forget_words() -> None:
    """Keep the words met first, since frequent ones come early."""
    kept = dict(islice(_cache.items(), KEPT_WORDS))
    _older.clear()
    _cache.clear()
    _cache.update(kept)


def _words(text: str | None) -> list[bytes]:
    """The words of a text, in lower case unless it may hold names of special tokens."""
    data = (text or "").encode()
    return (data if b"<|" in data else data.lower()).split()


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of every document with their rank among the task's pieces of that length."""
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        seen = np.zeros(capacity + 1, np.int64)
        block = TaskContext.get().partitionId()
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = [_words(t) for t in part.column(1).to_pylist()]
                ids = _encode_words(model.value, set().union(*texts))
                rows = []
                for key, words in zip(part.column(0).to_pylist(), texts, strict=True):
                    tokens = b"".join([ids[w] for w in words]) + end
                    for start in range(0, len(tokens), 4 * capacity):
                        piece = tokens[start : start + 4 * capacity]
                        n = len(piece) // 4
                        rows.append((key, start // (4 * capacity), start // 4, n, zlib.crc32(piece), block, seen[n]))
                        seen[n] += 1
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                arrays = [pa.array(c, t) for c, t in zip(columns, [part.column(0).type, *kinds], strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)
        _forget_words()

    id_kind = docs.schema["id"].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids_crc32", "block", "rank"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select("id", "text").mapInArrow(
        cut,
        f"id {id_kind}, piece int, start long, length long, ids_crc32 long, block int, rank long",
    )


def _exact_fill(left: np.ndarray, gap: int, parts: int) -> list[int] | None:
    """Up to ``parts`` available lengths that sum to ``gap``, longest first."""
    if left[gap]:
        return [gap]
    if parts >= 2:
        a = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = np.flatnonzero((left[a] > 0) & (left[gap - a] > (a * 2 == gap)))
        if len(fits):
            return [int(a[fits[0]]), int(gap - a[fits[0]])]
    if parts >= 3:
        # Which sums any two available lengths make: the availability convolved with itself.
        some = np.fft.rfft(left[:gap] > 0, 2 * gap)
        pairs = np.fft.irfft(some * some, 2 * gap)[: gap + 1] > 0.5
        small = np.flatnonzero(left[: gap // 3 + 1])
        for c in small[pairs[gap - small]]:
            left[c] -= 1
            rest = _exact_fill(left, gap - int(c), 2)
            left[c] += 1
            if rest and len(rest) == 2:
                return [*rest, int(c)]
    return None


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, sequences, offset) that place all pieces.

    ``counts[n]`` is the number of pieces of length n. A row covers the ranks up
    to the next row of its length: rank r goes to sequence first + k % sequences
    at offset + (k // sequences) * length, where k = r - first rank.
    """
    left, used, rows, sequence = counts.copy(), np.zeros_like(counts), [], 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            chosen, gap = [longest], capacity - longest
            while gap:
                fill = _exact_fill(left, gap, 3)
                if fill is None:
                    fits = np.flatnonzero(left[: gap + 1])
                    if not len(fits):
                        break
                    fill = [int(fits[-1])]
                for n in fill:
                    left[n] -= 1
                chosen += fill
                gap -= sum(fill)
            kinds, times = np.unique(chosen, return_counts=True)
            left[kinds] += times
            many = int((left[kinds] // times).min())
            offset = 0
            for n, k in zip(kinds.tolist(), times.tolist(), strict=True):
                rows.append((n, used[n], sequence, many, offset))
                used[n] += k * many
                left[n] -= k * many
                offset += n * k
            sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    tally = stored(pieces.groupBy("length", "block").count(), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in tally.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts, capacity)
    shared = docs.sparkSession.sparkContext.broadcast(plan)
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tally.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "block"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")
    )

    def place(batches):
        length, first, sequence, many, offset = shared.value.T
        for batch in batches:
            n, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.searchsorted((length << 44) + first, (n << 44) + rank, "right") - 1
            k = rank - first[at]
            columns = [*batch.columns[:5], pa.array(sequence[at] + k % many[at]), pa.array(offset[at] + k // many[at] * n)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema["id"].dataType.simpleString()
    return ranked.mapInArrow(
        place,
        f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 4096 tokens."""
    return pack_corpus(read_table(spark, root, "documents"))


def pack_corpus(docs: DataFrame) -> DataFrame:
    """``pack_documents`` with the lower-case word tokenizer from the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
