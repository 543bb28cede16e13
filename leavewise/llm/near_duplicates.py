"""Near-duplicate documents: an exact Jaccard join on word shingles, split by set size.

Every document becomes its set of distinct word shingles. Shingles have one global
order, rarest first (by bucketed counts over all documents), so sets that are similar
enough must share shingles among their first few.

* Light sets list all pairs of their first shingles; two similar light sets have such a
  pair in common, which unrelated sets hardly ever do.
* Heavy sets are found by scanning the inverted lists of their first shingles. Light
  sets that are large enough to resemble a heavy one are in those lists too.
* The boundary between light and heavy is the one with the least estimated cost for the
  sizes that the input has.

Candidates are compared on their whole texts, unless sketches of their sets show that too many
shingles differ. Each task lists equal sets once, however many
copies it reads. A list of thousands of near copies never becomes all its pairs:

1. Each document is compared with the centre of the lists it is in, the document that most
   lists share. That joins nearly all near copies of one text.
2. Only documents that are still in different components are candidates for each other. Where
   a long list holds several components, its documents are listed anew by shingles in the order
   of their exact counts among them, so that what is a document's own comes first and two
   documents meet only if enough shingles are left for a link.
3. Of the candidates between two components one pair is compared first, and the others only
   if that does not link them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm import arrow, buckets
from leavewise.llm.components import connected_components
from leavewise.llm.words import mixed, words_of
from leavewise.operators.storage import written

#: Similarity at which two sets are linked, in percent.
PERCENT = 75
WORDS = 5
#: Largest set size that may count as light.
LIGHT_LIMIT = 64
#: Cost of one entry of an inverted list against one listed pair: reading it also brings false candidates.
LIST_COST = 3.0
#: Documents in a list whose pairs are candidates as they are. Longer lists are refined first.
SHORT_LIST = 32


def needed(size: int, percent: int) -> int:
    """How many elements a set shares at least with any set it is linked to."""
    return -(-percent * size // 100)


@dataclass
class Signature:
    """How a set announces itself to those it may be linked to."""

    ranks: np.ndarray
    boundary: int
    percent: int

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of a set of distinct shingle hashes. Linked sets have at least one key in common."""
        size = len(shingles)
        ordered = np.sort(self.ranks[buckets.buckets(shingles)] << np.uint64(56) | shingles >> np.uint64(8))
        spare = size - needed(size, self.percent)
        out = []
        if size > self.boundary or size >= needed(self.boundary + 1, self.percent):
            out.append(mixed(ordered[: spare + 1]))
        if size <= self.boundary:
            first, second = np.triu_indices(spare + 2, 1)
            held = second < size
            pairs = ordered[first[held]] * np.uint64(0xD6E8FEB86659FD93) + mixed(ordered[second[held]])
            out.append(mixed(pairs if size > 1 else ordered ^ np.uint64(1)))
        return np.concatenate(out)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    shingles, first = words_of(texts, lower=True).shingles(words)
    for a, b in zip(first.tolist(), first[1:].tolist()):
        own = np.sort(shingles[a:b])
        yield own[np.append(True, own[1:] != own[:-1])] if b - a > 1 else own


def identities(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit sums for each set of shingle hashes, equal for equal sets."""
    return np.array([[s.sum(), mixed(s ^ np.uint64(0x5555)).sum()] for s in sets], np.uint64).view(np.int64)


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for each of about as many buckets as there are shingles: whether the bucket holds an odd number of them."""
    size = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """How many shingles are at least in only one of two sets, by their sketches."""
    x, y = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Each document's set size, set identity and sketch, and each task's counts of shingles, in one pass."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc", pa.int64()), ("size", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("sketch", pa.binary())]
            + [("slice", pa.int32()), ("part", pa.int32()), ("counts", pa.binary())]
        )
        counts = np.zeros(buckets.SIZE, np.int64)
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                sets = list(shingle_sets(arrow.text_column(part, "text"), words))
                counts += np.bincount(buckets.buckets(np.concatenate(sets)), minlength=buckets.SIZE)
                sums = identities(sets)
                columns = [part.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1])]
                columns.append(pa.array([sketch(s) for s in sets], pa.binary()))
                columns += [pa.nulls(len(sets), f.type) for f in list(schema)[5:]]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
        rows = [pa.array(c, f.type) for c, f in zip(buckets.slices(counts), list(schema)[5:], strict=True)]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(len(rows[0]), f.type) for f in list(schema)[:5]), *rows], schema=schema)

    return docs.mapInArrow(profile, f"doc bigint, size bigint, set_a bigint, set_b bigint, sketch binary, {buckets.SCHEMA}")


def _boundary(sizes: DataFrame, percent: int) -> int:
    """The light sets' largest size, by estimated cost over the sizes that occur."""
    small = {r["size"]: r["count"] for r in sizes.where(F.col("size").between(1, 2 * LIGHT_LIMIT)).groupBy("size").count().collect()}

    def cost(boundary: int) -> float:
        total = 0.0
        for size, n in small.items():
            spare = size - needed(size, percent)
            if size <= boundary:
                total += n * (spare + 2) * (spare + 1) / 2
            if size > boundary or size >= needed(boundary + 1, percent):
                total += n * (spare + 1) * LIST_COST
        return total

    return min(range(1, LIGHT_LIMIT + 1), key=cost)


def _listed(docs: DataFrame, signature: Broadcast, words: int) -> DataFrame:
    """One row for each key of each document. Of the documents that a task reads with equal sets, one is listed."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                sets = list(shingle_sets(arrow.text_column(part, "text"), words))
                keys = []
                for own, identity in zip(sets, map(tuple, identities(sets).tolist()), strict=True):
                    keys.append(signature.value.keys(own) if len(own) and identity not in seen else own[:0])
                    seen.add(identity)
                each = [len(k) for k in keys]
                docs_, sizes = np.repeat(part.column("doc").to_numpy(), each), np.repeat([len(s) for s in sets], each)
                columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(sizes.astype(np.int32)), pa.array(docs_)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "size", "doc"])

    return docs.mapInArrow(lists, "key bigint, size int, doc bigint")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``wanted`` (``doc``) names, and a few others, written down."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets.SIZE, np.int64)
        for batch in batches:
            counts += np.bincount(buckets.buckets(mixed(batch.column("doc").to_numpy().view(np.uint64))), minlength=buckets.SIZE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(buckets.slices(counts), (pa.int32(), pa.int32(), pa.binary()), strict=True)],
            ["slice", "part", "counts"],
        )

    def is_named(keys: pa.Array) -> pa.Array:
        return pa.array(named.value[buckets.buckets(mixed(keys.to_numpy().view(np.uint64)))])

    is_named.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    # A filter of fixed size keeps the texts of most other documents out of the joins.
    named = docs.sparkSession.sparkContext.broadcast(buckets.total_counts(wanted.mapInArrow(place, buckets.SCHEMA)) > 0)
    # They are written down, so that no task needs a Python worker for the filter beside the one that compares.
    return written(docs.where(F.arrow_udf(is_named, "boolean")("doc")), "candidate-texts")


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be linked by the ``sketches`` (``doc``, ``size``, ``sketch``). No linked pair is left out."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("size", "sketch_a", "sketch_b")), strict=True)
            keep = [(100 + percent) * least_difference(x, y) <= (100 - percent) * size for size, x, y in rows]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in "ab":
        pairs = pairs.join(sketches.toDF(side, f"size_{side}", f"sketch_{side}"), side)
    both = pairs.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("size"), "sketch_a", "sketch_b")
    return written(both.mapInArrow(check, "a bigint, b bigint").distinct(), "possible-pairs")


def _linked(docs: DataFrame, pairs: DataFrame, sketches: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow.chunks(batch, "text_a"):
                keep = []
                both = zip(*(shingle_sets(arrow.text_column(part, c), words) for c in ("text_a", "text_b")), strict=True)
                for x, y in both:
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = _possible(pairs, sketches, percent)
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")))
    found = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return found.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def _centres(shared: DataFrame, percent: int) -> DataFrame:
    """For each document ``b`` the centre ``a`` that it meets in most lists.

    A list's centre is the document that is in most lists: changes take a near copy out of lists, so it is the text they stem from.
    """
    lists = shared.groupBy("doc").agg(F.count(F.lit(1)).alias("lists"))
    centre = F.max_by(F.struct(F.col("doc").alias("a"), F.col("size").alias("size_a")), F.struct("lists", -F.col("doc")))
    centres = written(shared.join(lists, "doc").groupBy("key").agg(centre.alias("centre")).select("key", "centre.*"), "centres")
    near = shared.join(centres, "key").where("doc != a").where(_alike_in_size("size", "size_a", percent))
    near = near.groupBy(F.col("doc").alias("b"), "a").count()
    return near.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")


def _alike_in_size(one: str, other: str, percent: int) -> Column:
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def _mixed_lists(entries: DataFrame) -> DataFrame:
    """The keys whose lists hold documents of several components, and the lengths of these lists."""
    lists = entries.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
    return written(lists.where("low != high").select("key", "n"), "mixed-lists")


def _across(entries: DataFrame, condition: Column) -> DataFrame:
    """Pairs of ``entries`` in one list but in different components, with the smaller document first."""
    left, right = (entries.select("key", *(F.col(c).alias(f"{c}_{s}") for c in entries.columns if c != "key")) for s in "ab")
    pairs = left.join(right, "key").where("component_a != component_b and doc_a < doc_b").where(condition)
    return pairs.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "component_a", "component_b")


def _refined(docs: DataFrame, crowded: DataFrame, percent: int, words: int) -> DataFrame:
    """Candidates among the ``crowded`` documents (``doc``, ``component``): pairs that their rarest shingles don't rule out.

    The shingles of a set are ordered by their counts among these documents, and ``left`` says how
    many there are from one on. Linked sets share at least ``percent / (100 + percent)`` of their
    sizes' sum, all of it from the first shingle in common on.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                sets = list(shingle_sets(arrow.text_column(part, "text"), words))
                sizes = np.array([len(s) for s in sets])
                columns = [part.column("doc").to_numpy(), part.column("component").to_numpy(), identities(sets)[:, 0], sizes]
                columns = [np.repeat(c, sizes) for c in columns] + [np.concatenate(sets).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "component", "own", "size", "key"])

    texts = _texts_of(docs, crowded.select("doc")).join(crowded, "doc").distinct()
    shingles = texts.mapInArrow(spread, "doc bigint, component bigint, own bigint, size bigint, key bigint")
    shingles = written(shingles, "crowded-shingles")
    counts = written(shingles.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shingle-counts")
    commonest = Window.partitionBy("doc", "own").orderBy(F.desc("n"), F.desc("key"))
    entries = shingles.join(counts, "key").withColumn("left", F.row_number().over(commonest))
    entries = entries.where(100 * F.col("left") >= percent * F.col("size")).select("key", "doc", "component", "size", "left")
    entries = written(entries, "refined-lists")
    # A document leaves the lists in which even the smallest set is too large for what it has left.
    smallest = entries.groupBy("key").agg(F.min("size").alias("smallest"))
    entries = entries.join(smallest, "key").where((100 + percent) * F.col("left") >= percent * (F.col("size") + F.col("smallest")))
    entries = written(entries.drop("smallest"), "refined-lists")
    entries = entries.join(_mixed_lists(entries).select("key"), "key")
    return _across(entries, (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("size_a") + F.col("size_b")))


def _between_components(docs: DataFrame, shared: DataFrame, labels: DataFrame, percent: int, words: int) -> DataFrame:
    """Candidates that are not in one component yet, with their components and the number of lists they share."""
    entries = shared.join(labels.withColumnRenamed("node", "doc"), "doc", "left")
    entries = entries.withColumn("component", F.coalesce("component", "doc"))
    entries = written(entries.join(_mixed_lists(entries), "key"), "mixed-entries")
    crowded = written(entries.where(F.col("n") > SHORT_LIST).select("doc", "component").distinct(), "crowded")
    short = _across(entries.where(F.col("n") <= SHORT_LIST).drop("n"), _alike_in_size("size_a", "size_b", percent))
    pairs = short if crowded.isEmpty() else short.union(_refined(docs, crowded, percent, words))
    return written(pairs.groupBy("a", "b", "component_a", "component_b").count(), "apart")


def near_duplicate_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, words: int = WORDS
) -> DataFrame:
    """Group documents by links between similar shingle sets.

    Two documents are linked when the sets of their ``words``-word shingles (ASCII letters
    in lower case) overlap in at least ``percent`` percent of their union. A text with fewer
    words is one shingle. Null and empty texts have an empty set and no links.

    Returns one row per document: ``key`` (a long, not null, unique), ``n_shingles`` and
    ``component_id``, the smallest key reachable by links. Other columns are left out.
    """
    arrow.small_batches(docs.sparkSession)
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    profiles = written(_profiles(docs, words), "profiles")
    counts = buckets.total_counts(profiles.where("slice is not null").select("slice", "part", "counts"))
    sets = profiles.where("doc is not null").select("doc", "size", "set_a", "set_b")
    sketches = profiles.where("doc is not null").select("doc", "size", "sketch")
    ranks = np.minimum(4 * np.log2(counts + 1), 255).astype(np.uint64)
    signature = spark.sparkContext.broadcast(Signature(ranks, _boundary(sets, percent), percent))

    # Equal sets are one group from the start, and its smallest document stands for it.
    groups = sets.where("size > 0").groupBy("size", "set_a", "set_b").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = written(groups.where("n > 1").drop("n"), "equal-sets")
    copies = written(sets.join(groups, ["size", "set_a", "set_b"]).where("doc != first").select("doc", "first"), "copies")

    listed = Window.partitionBy("key").orderBy("size", "doc")
    shared = _listed(docs, signature, words).select(
        "*", F.lag("doc").over(listed).alias("previous"), F.lead("doc").over(listed).alias("next")
    )
    shared = shared.where("previous is not null or next is not null").join(copies, "doc", "left")
    shared = written(shared.select("key", "size", F.coalesce("first", "doc").alias("doc")).distinct(), "shared-keys")

    equal = copies.select(F.col("first").alias("a"), F.col("doc").alias("b"))
    links = equal.union(written(_linked(docs, written(_centres(shared, percent), "centres-of"), sketches, percent, words), "links"))
    labels = connected_components(links)
    apart = _between_components(docs, shared, labels, percent, words)
    first = apart.groupBy(F.least("component_a", "component_b").alias("low"), F.greatest("component_a", "component_b").alias("high"))
    first = written(first.agg(F.max_by(F.struct("a", "b"), F.struct("count", "a", "b")).alias("pair")).select("pair.*"), "first-pairs")
    late = written(_linked(docs, first, sketches, percent, words), "links")
    if not late.isEmpty():
        links = links.union(late)
        labels = connected_components(links)
    rest = apart.select("a", "b").join(first, ["a", "b"], "left_anti")
    for side in "ab":
        own = labels.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
        rest = rest.join(own, side, "left").withColumn(f"component_{side}", F.coalesce(f"component_{side}", side))
    rest = written(rest.where("component_a != component_b").select("a", "b"), "last-pairs")
    late = written(_linked(docs, rest, sketches, percent, words), "links")
    if not late.isEmpty():
        labels = connected_components(links.union(late))
    found = sets.join(labels.withColumnRenamed("node", "doc"), "doc", "left")
    return found.select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
