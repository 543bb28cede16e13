"""Approximate nearest neighbours by largest inner product, with an adaptive scan of dimensions.

Vectors get one more component that brings them all to the same length, so the largest
inner product is the smallest distance, and are then rotated at random. Each lies in the
list of its nearest centroid. A query first scans the few lists nearest to it. The worst of
the best vectors found there bounds the scan of its other lists, in blocks of columns. After
each block a test compares the distance so far with what the bound allows: as the rotation
spreads a distance evenly over the columns, most candidates can be given up after a few of
them. Survivors are scored exactly on the original vectors.

Centroids come from a bounded sample, and so does the number of lists that a query needs
for the wanted recall. All vectors are indexed. A list of any size is split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm import arrow
from leavewise.operators.storage import written

#: Columns scanned between two tests.
COLUMNS = 16
#: Share of the pairs below which each pair is scanned by itself.
FEW = 1 / 16
#: How many standard errors a partial distance must exceed the bound by.
CAUTION = 2.1
#: Vectors, and queries, that meet in one task at most (about).
BLOCK = 4096
#: Queries that are compared with a block at once.
QUERIES = 256
#: Lists that a query scans before all others.
FIRST_LISTS = 4
SCANNED = "query_id bigint, vec_id bigint, score double"


@dataclass
class VectorIndex:
    """What every task needs to place and compare vectors."""

    length: float
    rotation: np.ndarray
    centroids: np.ndarray
    probes: int = 1

    def rotated(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Vectors with the added component, rotated. A query's added component is zero."""
        extra = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, extra]) @ self.rotation

    def nearest_lists(self, rotated: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each vector, nearest first."""
        far = (self.centroids**2).sum(axis=1) - 2 * rotated @ self.centroids.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]


def fit_index(sample: np.ndarray, length: float, lists: int, neighbours: int, recall: float, seed: int = 7) -> VectorIndex:
    """Learn centroids from a sample of vectors, and how many lists reach ``recall`` on it."""
    random = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    index = VectorIndex(length, rotation, np.zeros((1, size)))
    points = index.rotated(sample)
    index.centroids = centroids = points[random.permutation(len(points))[:lists]].copy()
    for _ in range(12):
        own = index.nearest_lists(points, 1)[:, 0]
        counts = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    own = index.nearest_lists(points, 1)[:, 0]
    asked = random.permutation(len(sample))[:500]
    order = np.argsort(index.nearest_lists(index.rotated(sample[asked], queries=True), len(centroids)), axis=1)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, : min(neighbours, len(sample) - 1)]
    needed = np.take_along_axis(order, own[best], axis=1)
    index.probes = int(np.quantile(needed, recall)) + 1 if needed.size else 1
    return index


def surviving(queries: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) of rotated vectors that may be nearer than the query's squared distance in ``bounds``.

    Columns are scanned in blocks. After each, a pair is given up if its distance so far is larger
    than the bound would allow, by more than the chance of the rotation explains.
    """
    size = rows.shape[1]

    def allowed(stop: int) -> np.ndarray:
        if stop == size:
            return bounds * (1 + 1e-9) + 1e-12
        return bounds * (stop / size) * (1 + CAUTION / np.sqrt(stop)) ** 2

    # While many pairs are left, products of matrices over all of them cost less than picking out the columns of each.
    so_far, left, stop = np.zeros((len(queries), len(rows))), np.ones((len(queries), len(rows)), bool), 0
    while stop < size and np.count_nonzero(left) > FEW * left.size:
        start, stop = stop, min(size, stop + COLUMNS)
        ahead, own = queries[:, start:stop], rows[:, start:stop]
        so_far += (ahead**2).sum(axis=1)[:, None] + (own**2).sum(axis=1) - 2 * ahead @ own.T
        left &= so_far <= allowed(stop)[:, None] + 1e-9
    query, row = np.nonzero(left)
    so_far = so_far[query, row]
    for start in range(stop, size, COLUMNS):
        stop = min(size, start + COLUMNS)
        so_far = so_far + ((rows[row, start:stop] - queries[query, start:stop]) ** 2).sum(axis=1)
        keep = so_far <= allowed(stop)[query] + 1e-9
        query, row, so_far = query[keep], row[keep], so_far[keep]
    return query, row


def own_bounds(queries: np.ndarray, rows: np.ndarray, wanted: int) -> np.ndarray:
    """The squared distance of the ``wanted`` th nearest row to each query, infinite if there are fewer."""
    if len(rows) < wanted:
        return np.full(len(queries), np.inf)
    far = (queries**2).sum(axis=1)[:, None] + (rows**2).sum(axis=1) - 2 * queries @ rows.T
    return np.maximum(np.partition(far, wanted - 1, axis=1)[:, wanted - 1], 0) + 1e-9


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows in double precision."""
    return vectors.flatten().to_numpy().astype(float, copy=False).reshape(len(vectors), -1)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    wanted: int = 20,
    recall: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    sample_rows: int = 20_000,
) -> DataFrame:
    """The ``wanted`` vectors with the largest inner product for each query, its own row left out.

    ``queries`` are rows like those of ``vectors``. A row takes no part if its vector is null, zero,
    has a null or non-finite component, or another number of components than most. Equal scores
    are ordered by the smaller ``key`` (a long, not null).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision.
    """
    spark = vectors.sparkSession
    # Single-precision vectors are stored and sent as such, in half the bytes, and widened where they are compared.
    single = all(df.select(vector).dtypes[0][1] == "array<float>" for df in (vectors, queries))
    kind = "array<float>" if single else "array<double>"

    def usable(rows: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        sound = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(values, lambda v: v != 0)
        return rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector")).where(sound)

    rows, asked = usable(vectors), usable(queries)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda a, v: a + v * v)).alias("longest")
    )
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows, asked = (r.where(F.size("vector") == common["size"]) for r in (rows, asked))
    sample = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow().column("vector").combine_chunks())
    lists = int(np.clip(np.sqrt(common["n"]), 1, max(1, len(sample) // 8)))
    index = spark.sparkContext.broadcast(fit_index(sample, float(np.sqrt(common["longest"])), lists, wanted, recall))

    def place(count: int, as_queries: bool):
        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    own = matrix(batch.column("vector"))
                    near = index.value.nearest_lists(index.value.rotated(own, as_queries), count)
                    columns = [*batch.columns, arrow.lists(near.reshape(-1).astype(np.int32), np.full(len(near), near.shape[1]))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "lists"])

        return placed

    schema = f"id bigint, vector {kind}, lists array<int>"
    held = written(rows.mapInArrow(place(1, False), schema).select("id", "vector", F.col("lists")[0].alias("list")), "vector-lists")
    probing = asked.mapInArrow(place(index.value.probes, True), schema).select("id", "vector", F.posexplode("lists").alias("turn", "list"))
    probing = written(probing, "vector-queries")

    # The nearest lists come first. What they hold bounds how far the scan of all others has to go.
    first = written(_scanned(index, held, probing.where(F.col("turn") < FIRST_LISTS).withColumn("bound", F.lit(None).cast("double")), wanted), "vectors-near")
    best = _nearest(first, wanted).groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("bound"))
    best = best.where(F.col("n") == wanted).select(F.col("query_id").alias("id"), "bound")
    others = probing.where(F.col("turn") >= FIRST_LISTS).join(best, "id", "left")
    return _nearest(first.union(_scanned(index, held, others, wanted)), wanted)


def _scanned(index: Broadcast, held: DataFrame, probing: DataFrame, wanted: int) -> DataFrame:
    """Scan the lists that queries probe: per query and block at most ``wanted`` rows, none scored below its ``bound``."""
    # Both sides of a list are cut into blocks, and each block of vectors meets each block of queries.
    blocks = [t.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(n)) for t, n in ((held, "v"), (probing, "q"))]
    blocks = blocks[0].join(blocks[1], "list")
    own = [F.pmod(F.xxhash64("id"), F.col(n)).cast("int").alias(n) for n in "vq"]
    held = held.join(blocks, "list").select("list", "id", "vector", own[0], F.explode(F.sequence(F.lit(0), F.col("q") - 1)).alias("q"))
    probing = probing.join(blocks, "list").select("list", "id", "vector", "bound", F.explode(F.sequence(F.lit(0), F.col("v") - 1)).alias("v"), own[1])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            ids, asked = left["id"].to_numpy(), right["id"].to_numpy()
            own, queries = (matrix(t["vector"].combine_chunks()) for t in (left, right))
            turned, turned_queries = index.value.rotated(own), index.value.rotated(queries, queries=True)
            least = right["bound"].to_numpy()
            for start in range(0, len(asked), QUERIES):
                part = slice(start, start + QUERIES)
                # A score in terms of distance: the added component makes all vectors equally long.
                bounds = (turned_queries[part] ** 2).sum(axis=1) + index.value.length**2 - 2 * least[part]
                open_ = np.isnan(bounds)
                if open_.any():
                    # One more than wanted, as the query's own row may be among them.
                    bounds[open_] = own_bounds(turned_queries[part][open_], turned, wanted + 1)
                query, row = surviving(turned_queries[part], turned, np.maximum(bounds, 0))
                keep = ids[row] != asked[part][query]
                query, row = query[keep], row[keep]
                scores = (own[row] * queries[part][query]).sum(axis=1)
                order = np.lexsort((ids[row], -scores, query))
                query, row, scores = query[order], row[order], scores[order]
                kept = np.arange(len(query)) - np.searchsorted(query, query) < wanted
                found.append((asked[part][query[kept]], ids[row[kept]], scores[kept]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    return held.groupBy("list", "v", "q").cogroup(probing.groupBy("list", "v", "q")).applyInArrow(search, SCANNED)


def _nearest(found: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` best rows of each query, ranked. Rows are cut within tasks first."""
    order = [F.col("score").desc(), F.col("vec_id").asc()]
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
