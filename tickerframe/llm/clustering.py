"""Clusters of vectors around centroids, with most centroids ruled out unseen.

Vectors are rounded down to integers, so that distances, ties and means are
exact and the same on every cluster of machines. The nearest centroid is
searched by equal-average equal-variance search: centroids lie in order of
their components' mean, and the scan goes outward from the vector's own mean.
With ``d`` components, means ``m`` and deviations ``v`` (roots of the sums of
squares about the mean), a squared distance is at least
``d * (m1 - m2)**2 + (v1 - v2)**2``. Its first part ends the scan once it
passes the best distance found; both parts rule out single centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.corpus import read_table

# Integers from here on are too large for exact 64-bit sums of squares.
MOST = 2**20

# Bounds are computed in floating point; a centroid is ruled out only beyond this relative error.
SLACK = 1e-12


class Centroids:
    """Integer centroids, numbered from 0, in the order of their means."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        mean, spread, norm = _shape(vectors)
        self.number = np.argsort(mean, kind="stable")
        self.mean, self.spread, self.norm = (x[self.number] for x in (mean, spread, norm))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid; the smaller number among equally near ones."""
        mean, spread, norm = _shape(rows)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        number = np.full(len(rows), -1)
        above = np.searchsorted(self.mean, mean)
        below = above - 1
        last = len(self.mean) - 1
        scanning = np.arange(len(rows))
        while len(scanning):
            low, high, own = below[scanning], above[scanning], mean[scanning]
            to_low = np.where(low >= 0, own - self.mean[np.maximum(low, 0)], np.inf)
            to_high = np.where(high <= last, self.mean[np.minimum(high, last)] - own, np.inf)
            upward = to_high < to_low
            by_mean = rows.shape[1] * np.minimum(to_low, to_high) ** 2 * (1 - SLACK)
            going = by_mean <= best[scanning]
            scanning, upward, by_mean = scanning[going], upward[going], by_mean[going]
            place = np.where(upward, high[going], low[going])
            above[scanning] += upward
            below[scanning] -= ~upward

            apart = np.abs(spread[scanning] - self.spread[place]) - SLACK * (norm[scanning] + self.norm[place])
            near = by_mean + np.maximum(apart, 0) ** 2 * (1 - SLACK) <= best[scanning]
            row, candidate = scanning[near], self.number[place[near]]
            distance = ((rows[row] - self.vectors[candidate]) ** 2).sum(axis=1)
            better = (distance < best[row]) | ((distance == best[row]) & (candidate < number[row]))
            best[row[better]], number[row[better]] = distance[better], candidate[better]
        return number, best


def _shape(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, deviation and length of each row."""
    mean = rows.mean(axis=1)
    return mean, np.sqrt(((rows - mean[:, None]) ** 2).sum(axis=1)), np.sqrt((rows.astype(float) ** 2).sum(axis=1))


def integer_rows(column: pa.ListArray, components: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors that can be clustered, and ``floor(scale * x)`` of their components."""
    length = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(length == components)
    values = column.take(pa.array(places)).flatten()
    known = pc.fill_null(values.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False).reshape(-1, components)
    scaled = np.floor(known * scale)
    fit = (np.abs(scaled) < MOST).all(axis=1)
    return places[fit], scaled[fit].astype(np.int64)


def _first_centroids(rows: DataFrame, components: int, scale: float, clusters: int, seed: int) -> np.ndarray:
    """Vectors with the smallest hashes of their ids, which are as good as drawn at random."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, vectors = integer_rows(batch.column("vector"), components, scale)
            ends = pa.array(np.arange(len(places) + 1) * components, pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(vectors.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("pick").take(pa.array(places)), lists], ["pick", "vector"])

    pick = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    picked = rows.select(pick.alias("pick"), "vector").mapInArrow(convert, "pick string, vector array<long>")
    first = picked.orderBy(F.col("pick").asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r.vector for r in first], dtype=np.int64).reshape(-1, components)


def _totals(rows: DataFrame, centroids: np.ndarray, scale: float) -> dict[int, tuple[int, int, list[int]]]:
    """Number of vectors, summed distance and summed components of each cluster that has vectors."""
    components = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for batch in batches:
            _, vectors = integer_rows(batch.column("vector"), components, scale)
            number, distance = search.nearest(vectors)
            used = np.unique(number)
            sums = [(int((number == c).sum()), int(distance[number == c].sum()), vectors[number == c].sum(axis=0)) for c in used]
            count, inertia, total = zip(*sums) if sums else [()] * 3
            columns = [pa.array(used, pa.int32()), pa.array(count, pa.int64()), pa.array(inertia, pa.int64()), pa.array(total, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "distance", "total"])

    parts = rows.select("vector").mapInArrow(add_up, "cluster int, n long, distance long, total array<long>")
    wide = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"x{i}") for i in range(components)]
    whole = parts.groupBy("cluster").agg(F.sum("n"), F.sum(F.col("distance").cast("decimal(38,0)")), *wide)
    return {r[0]: (r[1], int(r[2]), [int(x) for x in r[3:]]) for r in whole.collect()}


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = 64,
    scale: float = 64.0,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> DataFrame:
    """``(id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every vector.

    Components become ``floor(scale * x)``. ``clusters`` vectors, picked by a
    hash of their ids, are the first centroids; each round assigns all vectors
    to their nearest centroid and moves the centroids to their vectors' mean,
    rounded down. A centroid without vectors stays. Distances are squared;
    ``inertia`` sums them, over the cluster and over all.

    Vectors that are NULL, of another length, or with NULL, non-finite or
    huge components (``MOST`` after scaling) are left out. Repeated rows count
    and are returned as often as they occur. With fewer vectors than
    ``clusters`` each begins as a centroid, and an empty table gives an empty
    result. Further columns are ignored.

    Each round reads the vectors once and sends one row of sums for each
    cluster to the driver. Nothing is shuffled but these sums.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    centroids = _first_centroids(rows, components, scale, clusters, seed)
    if len(centroids):
        for _ in range(rounds):
            moved = centroids.copy()
            for cluster, (n, _, total) in _totals(rows, centroids, scale).items():
                moved[cluster] = [x // n for x in total]
            centroids = moved
    totals = _totals(rows, centroids, scale) if len(centroids) else {}
    inertia = [totals.get(c, (0, 0, []))[1] for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        of_cluster, names = pa.array(inertia, pa.int64()), pa.array(digests, pa.string())
        for batch in batches:
            places, found = integer_rows(batch.column("vector"), components, scale)
            number, distance = search.nearest(found)
            at = pa.array(number, pa.int32())
            everywhere = pa.array(np.full(len(number), sum(inertia)), pa.int64())
            columns = [batch.column("id").take(pa.array(places)), at, pa.array(distance), of_cluster.take(at), everywhere, names.take(at)]
            yield pa.RecordBatch.from_arrays(columns, RESULT)

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    return rows.mapInArrow(assign, schema).withColumnRenamed("id", id_col)


RESULT = ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of the stored embeddings."""
    return cluster_vectors(read_table(spark, base_dir, "embeddings"))
