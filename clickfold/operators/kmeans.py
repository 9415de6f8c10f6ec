"""K-means to a local optimum over feature columns of a DataFrame.

Spark ML's k-means (k-means|| seeding, Lloyd iterations) gives the start;
Lloyd steps then continue as DataFrame passes until no row changes segment,
so every row is nearest (ties to the lower segment) to the mean of its own
segment. Each pass is one projection and one grouped mean; only the k centres
(k x features numbers) travel to Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.sources.storage import materialize


def _sq_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(features, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _assign(df: DataFrame, features: Sequence[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre, ties to the lower index."""
    options = F.array(
        *[
            F.struct(_sq_distance(features, c).alias("d"), F.lit(j).alias("j"))
            for j, c in enumerate(centres)
        ]
    )
    return F.array_min(options)["j"]


def _means(assigned: DataFrame, features: Sequence[str], k: int) -> tuple[list[list[float] | None], list[int]]:
    rows = assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in features]
    ).collect()
    centres: list[list[float] | None] = [None] * k
    sizes = [0] * k
    for r in rows:
        centres[r["segment"]] = [float(r[f]) for f in features]
        sizes[r["segment"]] = int(r["n"])
    return centres, sizes


def kmeans_local_optimum(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 7, max_passes: int = 100
) -> DataFrame:
    """Add ``segment`` (0..k-1) and ``distance`` to its segment's mean.

    Empty segments are reseeded with the row farthest from its own centre. Fails
    when rows still change segment after ``max_passes``.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="_v").transform(df)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50).fit(assembled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    current = materialize(df.withColumn("segment", _assign(df, features, centres)), "kmeans")
    for _ in range(max_passes):
        means, sizes = _means(current, features, k)
        for j in range(k):
            if means[j] is None:
                known = [m if m is not None else [0.0] * len(features) for m in means]
                far = (
                    current.withColumn("_d", _own_distance(features, known))
                    .orderBy(F.desc("_d"))
                    .select(*features)
                    .first()
                )
                means[j] = [float(far[f]) for f in features]
        nxt = materialize(
            current.withColumn("_prev", F.col("segment")).withColumn(
                "segment", _assign(current, features, means)
            ),
            "kmeans",
        )
        moved = nxt.where(F.col("segment") != F.col("_prev")).limit(1).count()
        current = nxt.drop("_prev")
        if moved == 0 and all(s > 0 for s in sizes):
            break
    else:
        raise RuntimeError(f"segments still change after {max_passes} passes; raise max_passes")
    means, _ = _means(current, features, k)
    return current.withColumn("distance", F.sqrt(_own_distance(features, means)))


def _own_distance(features: Sequence[str], centres: list[list[float]]) -> Column:
    """Squared distance of each row to the centre of its own segment."""
    centre_of = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    own = centre_of[F.col("segment")]
    return sum(((F.col(f) - own[i]) ** 2 for i, f in enumerate(features)), F.lit(0.0))
