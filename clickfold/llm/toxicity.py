"""Toxicity of texts by a convolutional classifier trained in numpy.

Words are hashed to embeddings; filters over one, two and three neighbouring
words are max-pooled over the whole text and feed a logistic output. Since a
filter is linear, each trained model is folded into one table of filter
responses per word and place, and scoring adds up rows of these tables.

Texts are read once to score them. The training sample is chosen by id, and labels meet
scores, never texts. The threshold is calibrated for each language on all labelled texts
that were not trained on, and drawn towards that of all languages together the fewer
there are. The language of a text is guessed from its own words, never from a column.
Scores are shifted so that the calibrated threshold is always 0.7.

Null texts, and texts without a word that training knows, score 0. Labels of null, and
labels without a text, count as no label; of several for one id the greatest counts.
Rows that repeat an id are scored each, and so are rows without one. An empty table
gives an empty result; without labels of both kinds every text scores 0. Other columns
are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.words import word_blocks
from clickfold.sources.scratch import stored
from clickfold.sources.tables import read_table

SLOT_BITS = 22
# Words of fewer training texts than this are as good as unknown: they say nothing about other texts.
LEAST_TEXTS = 3
WIDTHS = (1, 2, 3)
FILTERS = 16
DIMENSIONS = 12
EPOCHS = 12
BATCH = 64
THRESHOLD = 0.7
# Training reads at most this many labelled texts, those with the smallest hash of their id.
TRAINING_TEXTS = 6000
# One labelled text in so many is never trained on.
HELD_BACK = 4
# The threshold of all languages weighs as much as this many labelled texts of a language.
SHARED_WEIGHT = 20
# Texts are scored in blocks of about this size; the filters' responses take some fifty times as much.
SCORED_BYTES = 1 << 19
# Logits are counted in steps of this size to find thresholds.
STEP = 1 / 256


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


@dataclass
class Model:
    slots: np.ndarray  # of each row of the tables, the slot of its word's hash, in order; row 0 has none
    responses: list[np.ndarray]  # per width, (width, rows, FILTERS)
    bias: np.ndarray
    output: np.ndarray
    output_bias: float
    word_languages: np.ndarray  # (rows, languages), log frequency

    def rows(self, words: np.ndarray) -> np.ndarray:
        """Rows of hashed words in the tables, 0 if unknown."""
        wanted = _slots(words)
        at = np.searchsorted(self.slots, wanted, "right") - 1
        return np.where(self.slots[at] == wanted, at, 0)

    def pooled(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Largest response of every filter in each text, at least 0."""
        out = np.zeros((len(bounds) - 1, len(self.output)), np.float32)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            return out
        padded, begins = _padded(words, bounds, filled)
        for k, table in enumerate(self.responses):
            n = len(padded) - len(table) + 1
            total = table[0][padded[:n]]
            for j in range(1, len(table)):
                total = total + table[j][padded[j : j + n]]
            out[filled, k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(total, begins)
        out[filled] = np.maximum(out[filled] + self.bias, 0)
        return out

    def logits(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.pooled(words, bounds) @ self.output + self.output_bias

    def languages(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        totals = np.concatenate([np.zeros((1, self.word_languages.shape[1])), self.word_languages[words].cumsum(0)])
        return (totals[bounds[1:]] - totals[bounds[:-1]]).argmax(1)


def _padded(words: np.ndarray, bounds: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row with a gap after each, so that no filter spans two texts."""
    gap = max(WIDTHS) - 1
    place = np.arange(len(filled)) * gap
    out = np.zeros(len(words) + gap * len(filled), np.int64)
    out[np.arange(len(words)) + np.repeat(place, np.diff(bounds)[filled])] = words
    return out, bounds[:-1][filled] + place


def _calibrated(logits: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The threshold with fewest errors, in the middle of the widest stretch that has as few."""
    logits, at = np.unique(logits, return_inverse=True)
    toxic, fine = (np.bincount(at, counts * (labels == k), len(logits)) for k in (1, 0))
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(fine[::-1])[::-1], [0]])
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def train(texts: list[np.ndarray], labels: np.ndarray, languages: np.ndarray, seed: int = 7) -> Model | None:
    """Fit by Adam on the logistic loss; None without learnable texts of both labels."""
    rng = np.random.default_rng(seed)
    kinds = max(1, int(languages.max(initial=-1)) + 1)
    spread = np.bincount(np.concatenate([*(np.unique(t) for t in texts), np.zeros(0, np.int64)]), minlength=1 << SLOT_BITS)
    known = np.flatnonzero(spread >= LEAST_TEXTS)
    index = np.zeros(1 << SLOT_BITS, np.int32)
    index[known] = np.arange(1, len(known) + 1)
    texts = [index[t] for t in texts]
    counts = np.full((len(known) + 1, kinds), 0.1)
    for text, language in zip(texts, languages, strict=True):
        if language >= 0:
            np.add.at(counts[:, language], text, 1)
    counts[0] = 1
    word_languages = np.log(counts / counts.sum(0)).astype(np.float32)
    word_languages[0] = 0

    size = FILTERS * len(WIDTHS)
    params = [
        rng.normal(0, 0.3, (len(known) + 1, DIMENSIONS)),
        *(rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS),
        np.zeros(size),
        rng.normal(0, 0.3, size),
        np.zeros(1),
    ]
    params[0][0] = 0
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]

    def folded() -> Model:
        responses = [np.einsum("bd,wdf->wbf", params[0], f).astype(np.float32) for f in params[1:-3]]
        return Model(np.concatenate([[-1], known]), responses, params[-3], params[-2], float(params[-1][0]), word_languages)

    def joined(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([texts[i] for i in chosen] or [np.zeros(0, np.int64)]), np.concatenate(
            [[0], np.cumsum([len(texts[i]) for i in chosen], dtype=np.int64)]
        )

    learned = np.array([i for i in range(len(texts)) if len(texts[i])], np.int64)
    if len(set(labels[learned])) < 2:
        return None
    weight = np.where(labels == 1, (labels == 0).sum() / max(1, (labels == 1).sum()), 1.0) ** 0.5
    step = 0
    for _ in range(EPOCHS):
        for chosen in np.array_split(rng.permutation(learned), -(-len(learned) // BATCH)):
            words, bounds = joined(chosen)
            padded, begins = _padded(words, bounds, np.arange(len(chosen)))
            ends = np.append(begins[1:], len(padded))
            used, inverse = np.unique(padded, return_inverse=True)
            embedded = params[0][used]
            best = np.zeros((len(chosen), size), np.int64)
            top = np.zeros((len(chosen), size))
            for k, filters in enumerate(params[1:-3]):
                n = len(padded) - len(filters) + 1
                total = sum((embedded @ filters[j]).astype(np.float32)[inverse[j : j + n]] for j in range(len(filters)))
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                for d in range(len(chosen)):
                    at = total[begins[d] : ends[d]].argmax(0)
                    best[d, part] = begins[d] + at
                    top[d, part] = total[begins[d] + at, np.arange(FILTERS)]
            active = np.maximum(top + params[-3], 0)
            guess = 1 / (1 + np.exp(-np.clip(active @ params[-2] + params[-1], -30, 30)))
            error = (guess - labels[chosen]) * weight[chosen] / len(chosen)
            back = np.outer(error, params[-2]) * (active > 0)
            slopes = [np.zeros_like(embedded), *(np.zeros_like(f) for f in params[1:-3])]
            slopes += [back.sum(0), active.T @ error, np.array([error.sum()])]
            for k, filters in enumerate(params[1:-3]):
                own, at = back[:, k * FILTERS : (k + 1) * FILTERS], best[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(filters)):
                    row = inverse[np.minimum(at + j, len(padded) - 1)]
                    slopes[1 + k][j] = np.einsum("tf,tfd->df", own, embedded[row])
                    np.add.at(slopes[0], row.ravel(), (own[:, :, None] * filters[j].T[None]).reshape(-1, DIMENSIONS))
            slopes[0][used == 0] = 0
            step += 1
            for k, (p, (mean, square), slope) in enumerate(zip(params, moments, slopes, strict=True)):
                rows = used if k == 0 else slice(None)
                mean[rows] = 0.9 * mean[rows] + 0.1 * slope
                square[rows] = 0.99 * square[rows] + 0.01 * slope**2
                p[rows] -= 0.02 * mean[rows] / (1 - 0.9**step) / (np.sqrt(square[rows] / (1 - 0.99**step)) + 1e-7)

    return folded()


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[Model | None, int]:
    """A model of (id, text, lang) rows and their (id, toxic, place) labels, and the last place trained on."""
    chosen = labels.where(~_held_back()).orderBy("place", "id").limit(TRAINING_TEXTS)

    def encode(batches):
        for batch in batches:
            words = [
                _slots(found[bounds[i] : bounds[i + 1]])
                for _, found, bounds in word_blocks(batch.column(0), letters_only=True)
                for i in range(len(bounds) - 1)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.list_(pa.int64())), *batch.columns[1:]], ["words", "lang", "toxic", "place"]
            )

    texts = docs.join(F.broadcast(chosen), "id").select("text", F.col("lang").cast("string"), "toxic", "place")
    encoded = texts.mapInArrow(encode, "words array<long>, lang string, toxic int, place long")
    # The order settles what is trained on where rows repeat an id.
    found = encoded.orderBy("place", "words").limit(TRAINING_TEXTS).toArrow().combine_chunks()
    names = sorted({x for x in found["lang"].to_pylist() if x is not None})
    languages = np.array([names.index(x) if x is not None else -1 for x in found["lang"].to_pylist()], np.int64)
    words = [x.values.to_numpy(zero_copy_only=False) for x in found["words"]]
    model = train(words, np.array(found["toxic"].to_pylist(), np.int64), languages)
    return model, max(found["place"].to_pylist(), default=0)


def _held_back() -> F.Column:
    return F.pmod("place", F.lit(HELD_BACK)) == 0


def _responses(docs: DataFrame, model: Model) -> DataFrame:
    """(id, language, step) of every row of (id, text): the logit in STEPs, null without a known word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["id", "language", "step"]

    def score(batches):
        for batch in batches:
            # A batch without rows has no blocks, and a block ends with a whole text.
            for first, found, bounds in word_blocks(batch.column(1), letters_only=True, most=SCORED_BYTES):
                words = shared.value.rows(found)
                steps = np.rint(shared.value.logits(words, bounds) / STEP).astype(np.int64)
                known = np.diff(np.concatenate([[0], np.cumsum(words > 0)])[bounds]) > 0
                language = shared.value.languages(words, bounds)
                keys = batch.column(0).slice(first, len(steps))
                yield pa.RecordBatch.from_arrays([keys, pa.array(language), pa.array(steps, mask=~known)], names)

    id_kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(score, f"id {id_kind}, language long, step long")


def language_thresholds(scored: DataFrame, languages: int) -> list[float]:
    """The logit from which a text of each language counts as toxic, by (language, toxic, step) rows."""
    names = ["language", "toxic", "step"]
    counts = scored.where("step is not null").groupBy(*names).agg(F.count("*").alias("n")).toArrow()
    language, labels, steps, n = (counts[name].to_numpy() for name in [*names, "n"])
    if len(set(labels)) < 2:
        return [float("inf")] * languages
    everywhere, found = _calibrated(steps * STEP, labels, n), []
    for k in range(languages):
        own = language == k
        weight = min(n[own & (labels == label)].sum() for label in (0, 1))
        threshold = _calibrated(steps[own] * STEP, labels[own], n[own]) if weight else 0.0
        found.append(float((weight * threshold + SHARED_WEIGHT * everywhere) / (weight + SHARED_WEIGHT)))
    return found


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """id and ``toxicity``, from 0 to 1, of every document, learned from ``labels`` (id and toxic).

    From 0.7 a text counts as toxic.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(lang_col).alias("lang"))
    known = labels.where("toxic in (0, 1)").where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    known = known.agg(F.max("toxic").cast("int").alias("toxic")).withColumn("place", F.xxhash64("id"))
    model, last = fit_toxicity(docs, known)
    if model is None:
        return docs.select(F.col("id").alias(id_col), F.lit(0.0).alias("toxicity"))
    responses = stored(_responses(docs, model), "toxicity")
    unseen = known.where(_held_back() | (F.col("place") > last))
    thresholds = language_thresholds(responses.join(unseen, "id"), model.word_languages.shape[1])
    above = F.col("step") * STEP - F.get(F.array(*map(F.lit, thresholds)), F.col("language").cast("int"))
    odds = F.exp(-above) * (1 - THRESHOLD) / THRESHOLD
    return responses.select(F.col("id").alias(id_col), F.when(F.col("step").isNull(), 0.0).otherwise(1 / (1 + odds)).alias("toxicity"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, root, "labels").where(~held_out)
    return toxicity_scores(read_table(spark, root, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
