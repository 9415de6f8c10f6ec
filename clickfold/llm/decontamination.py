"""Documents that contain a benchmark item, also with small edits.

By the q-gram lemma, a region within e edits of an item keeps all but q e of any
chosen q-grams of the item. Each item is therefore searched by its rarest q-grams
only, as many as the edit budget can destroy and ``SPARE`` more. Hits are counted
in overlapping bands of diagonals (place in the text minus place in the item);
bands with ``SPARE`` hits or more are verified by an alignment within the band.

Texts are compared as UTF-8 with A-Z lower-cased and white space runs as one
space. Items are taken in blocks of bounded size, each of which is broadcast and
searched in all documents, so the item table may be of any size.

Items for which the edit budget could destroy every q-gram are searched by shorter ones.
Items of fewer than ``LEAST_BYTES`` occur anywhere, so they match only texts that say
nothing else. Null and empty texts and items match nothing. Equal items are each reported. Rows that repeat an id
are searched each; rows with a null id are reported with it. Empty tables give
an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickfold.llm.words import SPACES, byte_blocks
from clickfold.sources.tables import read_table

Q = 8
# Short enough that one edit leaves a q-gram of 12 bytes whole.
SHORT_Q = 6
LEAST_BYTES = 8
SPARE = 8
EDITS_PER_BYTE = 1 / 12
ITEM_BLOCK_BYTES = 1 << 21
TABLE_BITS = 22
# Hits of a text are counted in parts of about this many.
HITS_AT_ONCE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[list(SPACES)] = 32


def _plain(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compared form of UTF-8 bytes, and for each of its bytes the place it came from."""
    data = _LOWER[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    at = np.flatnonzero(keep)
    return data[at], at


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """The ``q`` bytes from every place, as one number each."""
    padded = np.append(data, np.zeros(8 - q, np.uint8))
    grams = np.ndarray(max(0, len(data) - q + 1), "<u8", padded, strides=(1,))
    return grams & np.uint64((1 << 8 * q) - 1)


def _edits(size: int) -> int:
    return int(size * EDITS_PER_BYTE)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


class ItemIndex:
    """Postings of the searched q-grams of a block of items, given in compared form."""

    def __init__(self, items: list[tuple[int, bytes]], q: int):
        self.q = q
        self.items = [(key, np.frombuffer(plain, np.uint8)) for key, plain in items]
        everything = [_grams(t, q) for _, t in self.items]
        values, times = np.unique(np.concatenate([*everything, np.zeros(0, "<u8")]), return_counts=True)
        grams, item, place = [], [], []
        self.need = np.zeros(len(self.items), np.int64)
        for i, own in enumerate(everything):
            destroyed = q * self.edits(i)
            take = min(len(own), destroyed + SPARE)
            rare = np.argsort(times[np.searchsorted(values, own)], kind="stable")[:take]
            self.need[i] = max(1, take - destroyed)
            grams.append(own[rare])
            item.append(np.full(take, i))
            place.append(rare)
        grams = np.concatenate([*grams, np.zeros(0, "<u8")])
        order = np.argsort(grams, kind="stable")
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(grams))
        self.item = np.concatenate([*item, np.zeros(0, np.int64)])[order]
        self.place = np.concatenate([*place, np.zeros(0, np.int64)])[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[_slot(self.grams)] = True
        self.width = 1 + max([self.edits(i) for i in range(len(self.items))], default=0)

    def edits(self, i: int) -> int:
        return _edits(len(self.items[i][1]))

    def candidates(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, first diagonal) of bands with enough hits."""
        grams = _grams(text, self.q)
        at = np.flatnonzero(self.table[_slot(grams)])
        found = np.searchsorted(self.grams, grams[at])
        right = found < len(self.grams)
        right[right] = self.grams[found[right]] == grams[at[right]]
        at, found = at[right], found[right]
        times = self.first[found + 1] - self.first[found]
        keys, hits = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Repetitive texts hit repetitive items at every place.
        parts = np.flatnonzero(np.diff(np.cumsum(times) // HITS_AT_ONCE, prepend=-1))
        for a, b in zip(parts, [*parts[1:], len(at)]):
            some = times[a:b]
            posting = np.repeat(self.first[found[a:b]] - np.concatenate([[0], np.cumsum(some)[:-1]]), some)
            posting = posting + np.arange(some.sum())
            # Diagonals start at -(longest item); each falls in two bands of 2 x width.
            band = (np.repeat(at[a:b], some) - self.place[posting] + (1 << 30)) // self.width
            new = (self.item[posting] << 40) + band
            keys, place = np.unique(np.concatenate([keys, new, new - 1]), return_inverse=True)
            hits = np.bincount(place, np.concatenate([hits, np.ones(2 * len(new), np.int64)])).astype(np.int64)
        for key in keys[hits >= self.need[keys >> 40]].tolist():
            yield key >> 40, (key & ((1 << 40) - 1)) * self.width - (1 << 30)

    def align(self, text: np.ndarray, i: int, diagonal: int) -> tuple[int, int, int] | None:
        """(edits, start, end) of the best match of an item within a band, if within budget."""
        own, most = self.items[i][1], self.edits(i)
        low, width = diagonal - most, 2 * self.width + 2 * most
        exact = text[max(0, diagonal) : max(0, diagonal + 2 * self.width + len(own))].tobytes().find(own.tobytes())
        if exact >= 0:
            return 0, max(0, diagonal) + exact, max(0, diagonal) + exact + len(own)
        padded = np.zeros(len(own) + width, np.int16) - 1
        a, b = max(0, low), min(len(text), low + len(padded))
        padded[a - low : b - low] = text[a:b]
        steps = np.arange(width)
        cost, start = np.zeros(width, np.int64), low + steps
        for r, byte in enumerate(own):
            change = cost + (padded[r : r + width] != byte)
            drop = np.append(cost[1:] + 1, 1 << 30)
            start = np.where(drop < change, np.append(start[1:], 0), start)
            cost = np.minimum(change, drop)
            best = np.minimum.accumulate((cost - steps) * width + (width - 1 - steps))
            source = width - 1 - best % width
            cost, start = best // width + steps, start[source]
            if cost.min() > most:
                return None
        k = int(cost.argmin())
        return int(cost[k]), max(0, int(start[k])), min(len(text), low + k + len(own))


class Block:
    """A block of items: those to search by q-grams, and those too short for it by their text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.whole: dict[bytes, list[int]] = {}
        by_q: dict[int, list[tuple[int, bytes]]] = {}
        for key, text in items:
            plain = _plain(np.frombuffer((text or "").encode(), np.uint8))[0].tobytes().strip(b" ")
            if len(plain) >= LEAST_BYTES:
                spared = len(plain) - Q + 1 > Q * _edits(len(plain))
                by_q.setdefault(Q if spared else SHORT_Q, []).append((key, plain))
            elif plain:
                self.whole.setdefault(plain, []).append(key)
        self.indexes = [ItemIndex(found, q) for q, found in by_q.items()]

    def matches(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, edits, start, end) of every item found in a text in compared form."""
        if len(text) < LEAST_BYTES + 2:
            for key in self.whole.get(text.tobytes().strip(b" "), ()):
                yield key, 0, 0, len(text)
        for index in self.indexes:
            best = {}
            for item, diagonal in index.candidates(text):
                if best.get(item, (1,))[0] and (found := index.align(text, item, diagonal)):
                    best[item] = min(found, best.get(item, found))
            for item, found in best.items():
                yield index.items[item][0], *found


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= ITEM_BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item found in it: ids, ``edits``, and the first place found.

    ``start_char`` and ``end_char`` bound the match in the document's text.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    names = ["id", "item", "edits", "start_char", "end_char"]
    id_kind, item_kind = (x.schema[0].dataType.simpleString() for x in (docs, items))
    item_type = to_arrow_type(items.schema[0].dataType)

    def search(block):
        def run(batches):
            for batch in batches:
                rows = []
                for first, data, offsets in byte_blocks(batch.column(1), 1 << 18):
                    for i in range(len(offsets) - 1):
                        raw = data[offsets[i] : offsets[i + 1]]
                        text, origin = _plain(raw)
                        for item, edits, start, end in block.value.matches(text):
                            chars = np.cumsum((raw & 0xC0) != 0x80)
                            a, b = (int(chars[origin[k]]) for k in (min(start, len(text) - 1), end - 1))
                            rows.append((batch.column(0)[first + i].as_py(), item, edits, a - 1, b))
                kinds = [batch.column(0).type, item_type, pa.int32(), pa.int32(), pa.int32()]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        return run

    found = None
    for block in _item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(Block(block))
        part = docs.mapInArrow(
            search(shared), f"id {id_kind}, item {item_kind}, edits int, start_char int, end_char int"
        )
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, exactly or with edits of at most a twelfth."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
