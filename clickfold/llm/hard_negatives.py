"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

The score of two rows is the inner product of their vectors. An anchor's positives are
the rows of its own label with the highest scores; for each, its hard negatives are the
highest-scoring rows of other labels whose score lies in a window below the positive's.

Candidates are searched through cover trees. One more component gives all vectors of a
tree the same length, so that inner products fall as angles grow. Every node knows the
greatest angle between its centre and its rows, which bounds the scores of all rows
below it. The search takes the most promising node first, leaves out nodes that no
window can use, and computes exact scores in the leaves.

The trees' upper levels are shared: rows are ordered by which of a bounded sample of
pivots are nearest, and cut into blocks, each with a tree of its own. A place by hash
splits rows that are alike, however many there are. Anchors are searched for in groups
of bounded size, each against all blocks.

Rows without a label or a vector, or with a component that is null, infinite or not a
number, take no part. Shorter vectors count as if they ended in zeros. Equal scores go by
the smaller id. A row never meets rows of its own id; of anchors that repeat an id the
least by label and vector counts. Scores are exact when components are whole numbers and
inner products stay below 2^53. An empty table, or one without anchors, gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.sources.scratch import scratch_dir, stored

PIVOT_SAMPLE = 4096
PIVOTS = 48
BLOCK_ROWS = 4096
LEAF_ROWS = 64
CHILDREN = 16
# Children lie within this part of their parent's radius, unless that takes more than CHILDREN.
SHRINK = 1 / 1.3
ANCHORS_AT_ONCE = 20_000
# Bounds are widened by this part of the largest possible score, far above rounding errors.
SLACK = 1e-6


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of doubles, padded with zeros to the longest or to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(lengths.max(initial=0), width or 0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _aligned(a: np.ndarray, width: int) -> np.ndarray:
    """``a`` with ``width`` columns; those cut off meet only zeros."""
    return a[:, :width] if a.shape[1] >= width else np.pad(a, ((0, 0), (0, width - a.shape[1])))


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def farthest_first(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` rows, each the one farthest from those before it."""
    chosen = [0]
    away = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < most and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


@dataclass
class Tree:
    """Nodes over rows ``begin`` to ``end`` of a block; a node's first row is its centre."""

    begin: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray  # 0 for a leaf
    children: np.ndarray


def augmented(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Vectors of length 1 in one more dimension, and the length that was divided out."""
    squares = (points**2).sum(1)
    length = max(float(np.sqrt(squares.max(initial=0))), 1e-300)
    rest = np.sqrt(np.maximum(length**2 - squares, 0))
    return np.column_stack([points, rest]) / length, length


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Tree]:
    """The order of rows of unit length, and the tree over the rows in that order."""
    order = np.arange(len(points))
    nodes = [[0, len(points), 0.0, 0, 0]]
    for node in nodes:
        begin, end = node[:2]
        rows = order[begin:end]
        near = _angles(points[rows] @ points[rows[0]])
        near[0] = 0
        node[2] = radius = float(near.max())
        if len(rows) <= LEAF_ROWS or radius == 0:
            continue
        owner, count = np.zeros(len(rows), np.int64), 1
        while count < CHILDREN and near.max() > radius * SHRINK:
            centre = near.argmax()
            angles = _angles(points[rows] @ points[rows[centre]])
            angles[centre] = -1
            closer = angles < near
            owner[closer], near[closer] = count, angles[closer]
            count += 1
        order[begin:end] = rows[np.lexsort((near, owner))]
        bounds = begin + np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=count))])
        node[3:] = len(nodes), count
        nodes += [[int(a), int(b), 0.0, 0, 0] for a, b in zip(bounds, bounds[1:])]
    begin, end, radius, first_child, children = zip(*nodes)
    return order, Tree(*map(np.array, (begin, end, radius, first_child, children)))


@dataclass
class Windows:
    """What is searched for: rows of the same or another label with a score from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


class Best:
    """The first candidates of every window: highest score first, then the least id."""

    def __init__(self, windows: int, keep: int):
        self.keep = keep
        self.least = np.full(windows, -np.inf)
        self.found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
        self.waiting = 0

    def add(self, window: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        self.found.append((window, score, key))
        self.waiting += len(window)
        if self.waiting > len(self.least) * self.keep:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        window, score, key = (np.concatenate(c) for c in zip(*self.found))
        order = np.lexsort((key, -score, window))
        window, score, key = window[order], score[order], key[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        last = rank == self.keep - 1
        self.least[window[last]] = score[last]
        kept = rank < self.keep
        self.found, self.waiting = [(window[kept], score[kept], key[kept])], 0
        return self.found[0]


def search_block(
    points: np.ndarray, ids: np.ndarray, labels: np.ndarray, tree: Tree, wanted: Windows, best: Best
) -> None:
    """Offer ``best`` every row of the block that could be among a window's first."""
    units, length = augmented(points)
    vectors = _aligned(wanted.vectors, points.shape[1])
    norms = np.sqrt((vectors**2).sum(1))
    reach = norms * length
    directions = vectors / np.maximum(norms, 1e-300)[:, None]
    everything = np.arange(len(vectors))
    waiting = [(0.0, 0, everything, np.full(len(vectors), np.inf))]
    while waiting:
        _, node, active, upper = heappop(waiting)
        active = active[upper >= best.least[active]]
        if not len(active):
            continue
        if not tree.children[node]:
            rows = slice(tree.begin[node], tree.end[node])
            scores = vectors[active] @ points[rows].T
            fits = (labels[rows] == wanted.labels[active, None]) == wanted.same_label
            fits &= scores >= np.maximum(wanted.low, best.least)[active, None]
            fits &= (scores <= wanted.high[active, None]) & (ids[rows] != wanted.ids[active, None])
            at, row = np.nonzero(fits)
            best.add(active[at], scores[at, row], ids[rows][row])
            continue
        below = tree.first_child[node] + np.arange(tree.children[node])
        angles = _angles(directions[active] @ units[tree.begin[below], :-1].T)
        scale = reach[active, None]
        highest = scale * (np.cos(np.maximum(angles - tree.radius[below], 0)) + SLACK)
        lowest = scale * (np.cos(np.minimum(angles + tree.radius[below], np.pi)) - SLACK)
        useful = (highest >= np.maximum(wanted.low, best.least)[active, None]) & (lowest <= wanted.high[active, None])
        for k, child in enumerate(below.tolist()):
            some = useful[:, k]
            if some.any():
                heappush(waiting, (-float(highest[some, k].max()), child, active[some], highest[some, k]))


def _usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, is_anchor: Column) -> DataFrame:
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )


TREE_COLUMNS = ("points", "ids", "labels", "begin", "end", "radius", "first_child", "children")
TREE_TYPES = ("f8", "i8", "i8", "i8", "i8", "f8", "i8", "i8")


def build_index(rows: DataFrame) -> DataFrame:
    """Blocks of (id, label, vector) rows, each with its tree, as one stored row per block."""
    sample = rows.select("vector", F.xxhash64("id", "vector").alias("place")).orderBy("place").limit(PIVOT_SAMPLE)
    found = sample.select("vector").toArrow()["vector"].combine_chunks()
    pivots = farthest_first(_matrix(found), PIVOTS) if len(found) else np.zeros((1, 1))
    names = ["id", "label", "vector", "path"]

    def locate(batches):
        for batch in batches:
            points = _aligned(_matrix(batch.column(2)), pivots.shape[1])
            away = (pivots**2).sum(1) - 2 * points @ pivots.T
            nearest = np.argsort(away, axis=1, kind="stable")[:, :3]
            path = nearest @ len(pivots) ** np.arange(nearest.shape[1])[::-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(path)], names)

    def blocks(batches) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block(part: pa.Table) -> pa.RecordBatch:
            points = _matrix(part["vector"].combine_chunks())
            order, tree = cover_tree(augmented(points)[0])
            ids, labels = (part[c].to_numpy()[order] for c in ("id", "label"))
            columns = (points[order], ids, labels, *vars(tree).values())
            data = [pa.array([c.astype(t).tobytes()]) for c, t in zip(columns, TREE_TYPES, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array([len(part)]), *data], ["n", *TREE_COLUMNS])

        for batch in batches:
            waiting.append(batch)
            if sum(len(b) for b in waiting) >= BLOCK_ROWS:
                table = pa.Table.from_batches(waiting)
                whole = len(table) // BLOCK_ROWS * BLOCK_ROWS
                for at in range(0, whole, BLOCK_ROWS):
                    yield block(table.slice(at, BLOCK_ROWS))
                waiting = table.slice(whole).to_batches()
        if waiting:
            yield block(pa.Table.from_batches(waiting))

    located = rows.select("id", "label", "vector").mapInArrow(
        locate, "id long, label long, vector array<double>, path long"
    )
    ordered = located.withColumn("place", F.xxhash64("id", "vector")).repartitionByRange("path", "place")
    trees = ordered.sortWithinPartitions("path", "place").select("id", "label", "vector").mapInArrow(
        blocks, "n long, " + ", ".join(f"{c} binary" for c in TREE_COLUMNS)
    )
    return stored(trees, "vector-trees")


def search(index: DataFrame, wanted: Windows, keep: int) -> DataFrame:
    """(window, score, id) of the first ``keep`` rows of every window, with their rank from 1."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)
    names = ["window", "score", "id"]

    def run(batches):
        best = Best(len(shared.value.ids), keep)
        for batch in batches:
            for n, *data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                points, ids, labels, *tree = (np.frombuffer(d, t) for d, t in zip(data, TREE_TYPES, strict=True))
                search_block(points.reshape(n, -1), ids, labels, Tree(*tree), shared.value, best)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.settle()], names)

    first = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    found = index.mapInArrow(run, "window long, score double, id long")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
) -> DataFrame:
    """Hard negatives of every positive of the rows for which ``is_anchor`` holds.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Negatives score from ``low_percent`` to ``high_percent`` of the positive's score.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, id_col, label_col, vector_col, is_anchor)
    index = build_index(rows)
    least = F.min(F.struct("label", "vector")).alias("least")
    anchors = stored(rows.where("anchor").groupBy("id").agg(least).select("id", "least.*"), "anchors")
    groups = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    path = scratch_dir(spark, "hard-negatives")
    for group in range(groups):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
        points = _matrix(part["vector"].combine_chunks())
        anywhere = np.full(len(ids), np.inf)
        near = search(index, Windows(ids, labels, points, -anywhere, anywhere, True), positives).toArrow()
        # At most ``positives`` rows for each anchor of the group.
        owner, score, positive = (near[c].to_numpy() for c in ("window", "score", "id"))
        low, high = score * low_percent / 100, score * high_percent / 100
        found = search(index, Windows(ids[owner], labels[owner], points[owner], low, high, False), negatives)
        pairs = pa.table({"window": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": positive, "positive_score": score})
        named = found.join(F.broadcast(spark.createDataFrame(pairs)), "window")
        named.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.parquet(path)
