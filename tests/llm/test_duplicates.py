"""Exact and near duplicates against brute force on small tables."""

import hashlib
import re

from clickfold.llm.exact_dedup import exact_copies
from clickfold.llm.ngram_join import ngram_jaccard_classes
from corpus import documents, made_up_texts, rows_of


def test_exact_copies(spark):
    rows = rows_of(made_up_texts())
    body = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    for every in (True, False):
        got = exact_copies(documents(spark, rows), digest_all=every).collect()
        assert len(got) == len(rows)
        for r in got:
            same = [i for i in body if body[i] == body[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
            if every or len(same) > 1:
                assert r.text_sha256 == hashlib.sha256(body[r.doc_id].encode()).hexdigest()


def test_exact_copies_of_empty_table_and_null_ids(spark):
    assert exact_copies(documents(spark, [])).count() == 0
    got = exact_copies(documents(spark, [(None, "a"), (3, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.kept) for r in got) == [
        (-1, -1, True), (-1, 3, False), (3, 3, True),
    ]


def gram_set(text, width):
    words = (text or "").encode().lower().split()
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_components(rows, width, percent):
    sets = {i: gram_set(t, width) for i, t in rows}
    label = {i: i for i in sets}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    for seed, width, percent in ((1, 4, 85), (2, 5, 80), (3, 2, 60)):
        rows = rows_of(made_up_texts(seed))
        got = ngram_jaccard_classes(documents(spark, rows), width=width, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, width, percent)


def test_near_duplicates_of_empty_table(spark):
    assert ngram_jaccard_classes(documents(spark, [])).count() == 0
