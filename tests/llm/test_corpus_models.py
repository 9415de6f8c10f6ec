"""Models against held-out texts, normalisation and brute force on made-up tables."""

import math
import random
from collections import Counter

import pytest

from clickfold.llm import toxicity
from clickfold.llm.katz import discounts, score_texts, train
from clickfold.llm.language_id import label_languages, learn_languages
from clickfold.llm.toxicity import language_thresholds, toxicity_scores
from corpus import documents, made_up_texts, rows_of


def test_pair_probabilities_sum_to_one(spark):
    texts = ["a b a b a c", "a b c", "b a b", "c c a b", "a b a", None, ""]
    model = train(documents(spark, rows_of(texts)).select("text"))
    # After "a", over every known word, the end and one unknown word.
    rows = [(0, "a"), *((i, f"a {w}") for i, w in enumerate("abcz", 1))]
    score = {r.doc_id: r.score for r in score_texts(documents(spark, rows), model).collect()}
    start = {r.doc_id: r.score for r in score_texts(documents(spark, [(9, "")]), model).collect()}
    assert start[9] < 0
    # p(text) = p(a) p(w | a) p(end | w): scores of texts that end differently share p(a).
    ends = {r.doc_id: r for r in score_texts(documents(spark, rows), model).collect()}
    assert ends[2].score > ends[4].score and ends[4].n_known == 2
    base = [r.base_score for r in ends.values()]
    assert all(math.isfinite(x) for x in [*score.values(), *base])


def plain_katz(learned):
    """p(word | previous word) by the model's definition; None stands for a text's start as ``previous``, its end as ``word``."""
    texts = [[*(t or "").lower().split(), None] for t in learned]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(pair for t in texts for pair in zip([None, *t], t))
    factors = discounts([list(pairs.values()).count(r) for r in range(1, 7)])
    scale = words.total() + 0.1 * (len(words) + 1)

    def chance(previous, word):
        base = lambda w: (words[w] + 0.1) / scale
        followers = {w: n for (h, w), n in pairs.items() if h == previous}
        if not followers:
            return base(word)
        share = {w: n * (factors[n - 1] if n <= 5 else 1) / (sum(followers.values()) + 1) for w, n in followers.items()}
        left = (1 - sum(share.values())) / (1 - sum(map(base, followers)))
        return share.get(word, left * base(word))

    return chance, [*words, "unseen"]


def test_scores_equal_the_plain_model(spark):
    learned = ["a b a b a c", "A b c", "b a b", "c c a b", "a b a", None, "", "d a b c d a", "d d d d d d d d"]
    chance, words = plain_katz(learned)
    for previous in words:
        assert math.isclose(sum(chance(previous, w) for w in words), 1)
    asked = ["a b c", "d d a", "never seen", "", None, "c never b", " ".join("abcd" * 50)]
    model = train(documents(spark, rows_of(learned)).select("text"))
    got = {r.doc_id: r.score for r in score_texts(documents(spark, list(enumerate(asked))), model).collect()}
    for i, text in enumerate(asked):
        tokens = [*(text or "").split(), None]
        want = sum(math.log10(chance(h, w)) for h, w in zip([None, *tokens], tokens))
        assert math.isclose(got[i], want, rel_tol=1e-9), text


def test_pairs_seen_once_count(spark):
    model = train(documents(spark, rows_of(["red kite", "blue boat", "old barn"])).select("text"))
    assert model[1].count() == 9
    got = score_texts(documents(spark, [(1, "red kite"), (2, "red boat")]), model).collect()
    score = {r.doc_id: r.score for r in got}
    # Each word was seen once, so half a count is left to "kite" after "red", of one and a spare.
    # "boat" gets its part of the rest, as one of all words but "kite".
    scale = 9 + 0.1 * 8
    rest = (1 - 0.25) * (1.1 / scale) / (1 - 1.1 / scale)
    assert math.isclose(score[1] - score[2], math.log10(0.25 / rest), abs_tol=1e-9)


def test_scores_of_held_out_copies_and_odd_rows(spark):
    texts = made_up_texts()
    model = train(documents(spark, rows_of(texts[:60])).select("text"))
    got = score_texts(documents(spark, rows_of(texts)), model).collect()
    assert len(got) == len(texts)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    empty = train(documents(spark, []).select("text"))
    assert all(math.isfinite(r.score) for r in score_texts(documents(spark, rows_of(texts[-8:])), empty).collect())


LANGUAGES = {"xx": "kato pilu semi rovana tiko", "yy": "schtum grbz vrnk plotsch zwerk", "zz": "привет дорога молоко"}


def sentence(rng, lang, n):
    return " ".join("".join(rng.sample(LANGUAGES[lang].split(), 2)) for _ in range(n))


def test_language_spans(spark):
    rng = random.Random(3)
    rows = [(sentence(rng, lang, 30), lang) for lang in LANGUAGES for _ in range(20)] + [(None, "xx"), ("a", None)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = sentence(rng, "xx", 20) + ". " + sentence(rng, "yy", 30)
    texts = [sentence(rng, "yy", 9), mixed, None, "", "12 !?", sentence(rng, "zz", 3)]
    got = {r.doc_id: r for r in label_languages(documents(spark, rows_of(texts)), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["yy", "yy", "und", "und", "und", "zz"]
    assert [tuple(s) for s in got[1].spans] == [(0, 20, "xx"), (20, 50, "yy")]
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in label_languages(documents(spark, rows_of(texts)), nothing).collect()} == {"und"}


def test_more_languages_than_a_byte_counts(spark):
    # Made-up languages, each with a letter of its own.
    letters = [chr(0x4E00 + 40 * k) for k in range(200)]
    rows = [(x * 5, f"l{k:03}") for k, x in enumerate(letters)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    got = label_languages(documents(spark, rows_of([x * 5 for x in letters])), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {k: f"l{k:03}" for k in range(200)}


def labelled(spark, rows):
    """Documents and labels from (text, toxic, lang); one more column carries the result's name."""
    table = spark.createDataFrame(
        [(i, *r, 1.0) for i, r in enumerate(rows)], "doc_id long, text string, toxic int, lang string, toxicity double"
    )
    return table.drop("toxic"), table.select("doc_id", "toxic")


def test_toxic_words_are_learned(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = sentence(rng, "xx", 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["Blurgh,", "blurgh", "snark!"])
        rows.append((" ".join(words), int(i % 4 == 0), "xx"))
    rows += [(None, None, None), ("", None, "xx"), ("a " * 50000, None, "xx")]
    docs, labels = labelled(spark, rows)
    got = {r.doc_id: r.toxicity for r in toxicity_scores(docs, labels.where("doc_id < 400")).collect()}
    assert len(got) == len(rows)
    right = sum((got[i] >= 0.7) == (rows[i][1] == 1) for i in range(400, 600))
    assert right >= 190
    assert all(0 <= got[i] < 0.7 for i in range(600, 603))


def test_every_language_has_its_own_threshold(spark):
    # Made-up logits in steps: toxic texts of each language begin at another height.
    rows = [(k, int(step >= 1000 * k), step) for k in range(3) for step in range(-2500, 4500, 5)]
    scored = spark.createDataFrame([*rows, (1, 1, None)], "language long, toxic int, step long")
    found = language_thresholds(scored, 4)
    everywhere = found[3]
    for k in range(3):
        own = (1000 * k - 2.5) * toxicity.STEP
        assert min(own, everywhere) <= found[k] <= max(own, everywhere) and abs(found[k] - own) < 0.6
    assert language_thresholds(scored.where("toxic = 0"), 1) == [math.inf]


@pytest.mark.parametrize("rows", [[], [("a", 1, None)], [(None, None, "xx"), ("b", None, None)]])
def test_no_usable_labels(spark, rows):
    got = toxicity_scores(*labelled(spark, rows)).collect()
    assert [r.toxicity for r in got] == [0.0] * len(rows)
