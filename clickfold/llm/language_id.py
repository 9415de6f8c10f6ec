"""Languages of the spans of mixed-language texts.

A word's letters belong to a script, and only languages written in that script
are candidates for it. Within these, three-byte strings of the word score each
language. The Viterbi algorithm then labels all words of a text at once, paying
``SWITCH`` for every change of language, so that single odd words do not split a
span. Words are runs of letters; digits, signs and white space separate them.

A text's own language is the one with most letters. Null texts and texts without
a letter are ``und``, with score 0 and no spans. Rows without a language teach
nothing; without any, every text is ``und``. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.words import byte_blocks
from clickfold.sources.tables import read_table

SLOTS = 1 << 16
SWITCH = 12.0
RARE_SCRIPT = 0.001
BLOCK_BYTES = 1 << 20

# Scripts by the first byte of a letter in UTF-8: Latin, Greek, Cyrillic, Hebrew,
# Arabic, Indic and Thai, kana, Han, Hangul. 0: any other letter.
_SCRIPT = np.zeros(256, np.int64)
_RANGES = [(65, 90), (97, 122), (0xC3, 0xC9)], [(0xCE, 0xCF)], [(0xD0, 0xD3)], [(0xD6, 0xD7)], [
    (0xD8, 0xDB)
], [(0xE0, 0xE0)], [(0xE3, 0xE3)], [(0xE4, 0xE9)], [(0xEA, 0xED)]
for _number, _parts in enumerate(_RANGES, 1):
    for _low, _high in _parts:
        _SCRIPT[_low : _high + 1] = _number

_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_LETTER[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass
class Words:
    """Words of a block of texts: slots of their strings, their scripts and sizes."""

    slots: np.ndarray  # one for every byte of every word
    first: np.ndarray  # each word's first slot
    sizes: np.ndarray
    scripts: np.ndarray
    bounds: np.ndarray  # of each text's words


def letter_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    plain = _LETTER[data]
    solid = plain != 32
    before = np.concatenate([[32], plain[:-1]]).astype(np.uint32)
    after = np.concatenate([plain[1:], [32]]).astype(np.uint32)
    begins, ends = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
    before[begins], after[ends] = 32, 32
    strings = (before << 16) | (plain.astype(np.uint32) << 8) | after
    starts = np.flatnonzero(solid & (before == 32))
    at = np.flatnonzero(solid)
    first = np.searchsorted(at, starts)
    return Words(
        ((strings[at] * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64),
        first,
        np.diff(np.append(first, len(at))),
        _SCRIPT[data[starts]],
        np.searchsorted(starts, offsets),
    )


@dataclass
class Model:
    names: list[str]
    strings: np.ndarray  # (SLOTS, languages), log probability
    scripts: np.ndarray  # (scripts, languages), 0 for candidates, else a large penalty

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.names)), np.float32)
        return np.add.reduceat(self.strings[words.slots], words.first) + self.scripts[words.scripts]

    def labels(self, words: Words) -> np.ndarray:
        """Language of every word: the best path of every text, all texts of a block at once."""
        scores, counts = self.word_scores(words), np.diff(words.bounds)
        order = np.argsort(-counts, kind="stable")
        begins, counts = words.bounds[:-1][order], counts[order]
        alive = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")
        value = np.zeros((len(order), len(self.names)), np.float32)
        leader = np.zeros(len(scores), np.int16)
        stays = np.zeros(scores.shape, bool)
        for t, n in enumerate(alive.tolist()):
            at, now = begins[:n] + t, value[:n]
            leader[at] = now.argmax(1)
            switched = now.max(1, keepdims=True) - SWITCH
            stays[at] = now >= switched
            value[:n] = np.maximum(now, switched) + scores[at]
        label = np.zeros(len(scores), np.int16)
        state = value.argmax(1)
        for t in range(len(alive) - 1, -1, -1):
            at, own = begins[: alive[t]] + t, state[: alive[t]]
            label[at] = own
            state[: alive[t]] = np.where(stays[at, own], own, leader[at])
        return label


def learn_languages(texts: DataFrame) -> Model:
    """Count the three-byte strings and scripts of (text, lang) over all rows."""

    def count(batches):
        strings, scripts = {}, {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, data, offsets in byte_blocks(batch.column(0), BLOCK_BYTES):
                words = letter_words(data, offsets)
                own = langs[first : first + len(offsets) - 1]
                by_word = np.repeat(np.arange(len(own)), np.diff(words.bounds))
                for lang in set(own):
                    mine = (own == lang)[by_word]
                    total = strings.setdefault(lang, np.zeros(SLOTS, np.int64))
                    total += np.bincount(words.slots[np.repeat(mine, words.sizes)], minlength=SLOTS)
                    total = scripts.setdefault(lang, np.zeros(len(_RANGES) + 1, np.int64))
                    total += np.bincount(words.scripts[mine], minlength=len(total))
        for kind, tables in enumerate((strings, scripts)):
            for lang, total in tables.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict(
                    {"kind": [kind] * len(used), "lang": [lang] * len(used), "slot": used, "n": total[used]},
                    pa.schema([("kind", pa.int32()), ("lang", pa.string()), ("slot", pa.int64()), ("n", pa.int64())]),
                )

    found = (
        texts.where("lang is not null")
        .select("text", F.col("lang").cast("string"))
        .mapInArrow(count, "kind int, lang string, slot long, n long")
        .groupBy("kind", "lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    names = sorted(set(found["lang"]))
    strings = np.full((SLOTS, len(names)), 0.5)
    scripts = np.zeros((len(_RANGES) + 1, len(names)))
    for kind, table in enumerate((strings, scripts)):
        rows = found[found["kind"] == kind]
        table[rows["slot"], [names.index(x) for x in rows["lang"]]] += rows["n"]
    share = scripts / np.maximum(1, scripts.sum(0))
    barred = (share < RARE_SCRIPT) & (share.max(1, keepdims=True, initial=0) >= RARE_SCRIPT)
    return Model(names, np.log(strings / strings.sum(0)).astype(np.float32), np.where(barred, -1e4, 0).astype(np.float32))


def label_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``lang_pred``, ``score`` (its share of the letters) and ``spans``.

    A span is (first_word, end_word, lang); words are numbered from 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("lang", pa.string())])

    def label(batches):
        for batch in batches:
            names, texts = shared.value.names, batch.column(1)
            langs, scores, spans = [], [], []
            for start, data, offsets in byte_blocks(texts, BLOCK_BYTES):
                words = letter_words(data, offsets)
                labels = shared.value.labels(words) if names else None
                for i in range(len(offsets) - 1):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    found, lang, score = [], "und", 0.0
                    if names and b > a and (ascii_letter(data[offsets[i] : offsets[i + 1]]) or has_letter(texts[start + i])):
                        own = labels[a:b]
                        letters = np.bincount(own, words.sizes[a:b], len(names))
                        lang, score = names[letters.argmax()], float(letters.max() / letters.sum())
                        cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(own)]
                        found = [(x, y, names[own[x]]) for x, y in zip(cuts, cuts[1:], strict=False)]
                    langs.append(lang)
                    scores.append(score)
                    spans.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                ["id", "lang_pred", "score", "spans"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(
            label,
            f"id {kind}, lang_pred string, score double, "
            "spans array<struct<first_word: int, end_word: int, lang: string>>",
        )
        .withColumnRenamed("id", id_col)
    )


def ascii_letter(data: np.ndarray) -> bool:
    return bool(((data | 32) - 97 < 26).any())


def has_letter(text: pa.StringScalar) -> bool:
    return any(c.isalpha() for c in text.as_py() or "")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = label_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
