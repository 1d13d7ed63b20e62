"""Clusters embeddings around centroids in exact integer arithmetic.

Vectors become integers and are cut into shards of many vectors. Within a shard,
each block of neighbouring dimensions is encoded with a dictionary of its
distinct subvectors. Nothing is lost: code and dictionary give back the vector.
A round then computes the distance between every distinct subvector and every
centroid once, and sums these partial distances by code. Cluster sums likewise
come from the number of times a code occurs.

Shards are files in the session's shared folder. A task holds one shard at a
time, and only counts and sums of clusters leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitwise.llm.storage import new_folder

SHARD_ROWS = 1 << 15
BLOCK = 2
# Twice this, squared and summed over some hundred dimensions, still fits a 64-bit integer.
LARGEST = 1 << 26


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component x, taken as a double."""
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def dictionary(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``block`` and, for every row, the number of its equal among them."""
    codes = np.zeros(len(block), np.int64)
    for column in block.T:
        values, own = np.unique(column, return_inverse=True)
        _, first, codes = np.unique(codes * len(values) + own, return_index=True, return_inverse=True)
    return block[first], codes


def _blocks(dimensions: int) -> list[slice]:
    return [slice(i, min(i + BLOCK, dimensions)) for i in range(0, dimensions, BLOCK)]


def _encode(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Shards of up to ``SHARD_ROWS`` vectors: their ids, dictionaries and codes."""
    def shard(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = [i for part in parts for i in part.column("vec_id").to_pylist()]
        vectors = np.concatenate([part.column("vector").flatten().to_numpy(zero_copy_only=False) for part in parts])
        vectors = whole_numbers(vectors.reshape(len(ids), dimensions), scale)
        encoded = [dictionary(vectors[:, block]) for block in _blocks(dimensions)]
        return pa.RecordBatch.from_arrays([
            pa.array([ids], pa.list_(parts[0].column("vec_id").type)),
            pa.array([[entries.ravel() for entries, _ in encoded]], pa.list_(pa.list_(pa.int64()))),
            pa.array([[codes.astype(np.int32) for _, codes in encoded]], pa.list_(pa.list_(pa.int32()))),
        ], ["ids", "entries", "codes"])

    parts, n = [], 0
    for batch in batches:
        parts.append(batch)
        n += batch.num_rows
        if n >= SHARD_ROWS:
            yield shard(parts)
            parts, n = [], 0
    if n:
        yield shard(parts)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Per shard: ids, (block, entries, codes) of every block, nearest centroids and squared distances to them."""
    blocks = _blocks(centroids.shape[1])
    for batch in batches:
        for row in range(batch.num_rows):
            ids = batch.column("ids")[row].values
            encoded = [(block, entries.values.to_numpy().reshape(-1, block.stop - block.start), codes.values.to_numpy())
                       for block, entries, codes in zip(blocks, batch.column("entries")[row], batch.column("codes")[row])]
            distances = np.zeros((len(ids), len(centroids)), np.int64)
            for block, entries, codes in encoded:
                distances += ((entries[:, None] - centroids[None, :, block]) ** 2).sum(axis=2)[codes]
            nearest = distances.argmin(axis=1)
            yield ids, encoded, nearest, distances[np.arange(len(ids)), nearest]


def _cluster_sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per cluster and task: number of vectors, sum of distances, sum of vectors."""
    k = len(centroids)
    n, inertia, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros(centroids.shape, np.int64)
    for _, encoded, nearest, distance in _assigned(batches, centroids):
        n += np.bincount(nearest, minlength=k)
        np.add.at(inertia, nearest, distance)
        for block, entries, codes in encoded:
            times = np.bincount(nearest * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
            sums[:, block] += times @ entries
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(n), pa.array(inertia), pa.array(list(sums), pa.list_(pa.int64()))],
                                     ["cluster", "n", "inertia", "sums"])


def _distances(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, nearest, distance in _assigned(batches, centroids):
        yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _usable(vector: Column, dimensions: int, scale: int) -> Column:
    """Whether a vector has the right length and only finite components that leave room for squares."""
    return (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST / scale, F.lit(False)))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: str = "1") -> DataFrame:
    """Exact k-means over the column ``embedding``: vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    Components x count as floor(``scale`` * x). Left out are vectors that are null,
    have another number of components than ``dimensions``, or hold a null, a
    non-finite number or one beyond 2^26 / ``scale``, whose squares would not fit.
    The first centroids are the ``k`` vectors with the least SHA-256 of
    ``seed:vec_id`` (a null id counts as empty; of repeated ids the lesser vector
    comes first); fewer vectors give fewer clusters. Each round moves every
    centroid to the rounded-down mean of its vectors; a centroid without vectors
    stays. Ties go to the lower cluster. Repeated rows are clustered each for
    itself. ``distance`` is the squared distance, ``cluster_inertia`` and
    ``inertia`` are its sums over the cluster and over all vectors.
    """
    spark = vectors.sparkSession
    kept = vectors.select(vectors["vec_id"], vectors["embedding"].alias("vector")).where(_usable(F.col("vector"), dimensions, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in kept.select(order.alias("order"), "vector").orderBy("order", "vector").limit(k).collect()]
    centroids = whole_numbers(np.array(first).reshape(len(first), dimensions), scale)

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    folder = new_folder(spark, "vector-shards")
    kept.mapInArrow(lambda batches: _encode(batches, dimensions, scale),
                    f"ids array<{id_type}>, entries array<array<long>>, codes array<array<int>>").write.parquet(folder)
    shards = spark.read.schema(f"ids array<{id_type}>, entries array<array<long>>, codes array<array<int>>").parquet(folder)

    def totals(centroids: np.ndarray) -> list:
        """At most one row per centroid."""
        sums = shards.mapInArrow(lambda batches: _cluster_sums(batches, centroids), "cluster long, n long, inertia long, sums array<long>")
        return sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"), F.array(
            *[F.sum(F.col("sums")[i]) for i in range(dimensions)]).alias("sums")).where("n > 0").collect()

    for _ in range(rounds):
        moved = centroids.copy()
        for row in totals(centroids):
            moved[row.cluster] = [total // row.n for total in row.sums]
        centroids = moved
    final = totals(centroids)
    inertia = sum(row.inertia for row in final)
    clusters = spark.createDataFrame(
        [(row.cluster, row.inertia, inertia, centroids[row.cluster].tolist()) for row in final],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return shards.mapInArrow(lambda batches: _distances(batches, centroids), f"vec_id {id_type}, cluster int, distance long").join(
        F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
