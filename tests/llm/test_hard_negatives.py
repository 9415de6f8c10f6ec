"""Hard negatives against scoring every pair, on made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfold.llm import hard_negatives
from clickfold.llm.hard_negatives import augmented, cover_tree, mine_hard_negatives


def brute(rows, anchors, low=80, high=100):
    """rows: (id, label, vector) of whole numbers."""
    out = set()
    for i, label, v in rows:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i)
        for positive, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and low * -positive <= 100 * -s[0] <= high * -positive]
            out |= {(i, j, k + 1, s[1], -positive, -s[0]) for k, s in enumerate(fits[:5])}
    return out


def made_up_rows(seed, n, width=6):
    """Clusters around a few directions, every fourth row a copy, and a few zeros."""
    rng = random.Random(seed)
    hubs = [[rng.randint(-40, 40) for _ in range(width)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [x + rng.randint(-9, 9) for x in rng.choice(hubs)]) for i in range(n)]
    return [(i, label, rows[0][2] if i % 4 == 1 else [0] * width if i % 50 == 7 else v) for i, label, v in rows]


def table(spark, rows):
    return spark.createDataFrame(
        [(i, label, v and [x if x is None else float(x) for x in v], "x", 1.0) for i, label, v in rows],
        "vec_id long, label int, embedding array<double>, window string, score double",
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rows = made_up_rows(seed, 700)
    odd = [(901, None, [1] * 6), (902, 1, None), (903, 1, [1.0, None] * 3), (904, 2, [float("nan")] * 6), (905, 0, [float("inf")] * 6)]
    got = mine_hard_negatives(table(spark, [*rows, *odd]), F.col("vec_id") % 10 == 0)
    found = {tuple(r) for r in got.collect()}
    assert found == brute(rows, {i for i, *_ in rows if i % 10 == 0})
    assert len(found) > 500


def test_no_rows_no_anchors_and_short_vectors(spark):
    assert mine_hard_negatives(table(spark, []), F.col("vec_id") == 0).count() == 0
    rows = [(1, 0, [3.0, 4.0]), (2, 0, [3.0]), (3, 1, [2.0, 0.0, 5.0]), (4, 1, [])]
    assert mine_hard_negatives(table(spark, rows), F.lit(None)).count() == 0
    got = mine_hard_negatives(table(spark, rows), F.col("vec_id") == 1, low_percent=50).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 9.0, 6.0)]


def test_tree_nodes_cover_their_rows():
    points, _ = augmented(np.array([v for *_, v in made_up_rows(3, 900)], float))
    order, tree = cover_tree(points)
    assert sorted(order) == list(range(900))
    for begin, end, radius in zip(tree.begin, tree.end, tree.radius):
        rows = points[order[begin:end]]
        assert np.arccos(np.clip(rows @ rows[0], -1, 1)).max() <= radius + 1e-6
    leaves = tree.children == 0
    assert (tree.end - tree.begin)[leaves].sum() == 900
