"""A manifest that proves each document's place in a dataset: a Merkle tree with a proof for every leaf.

Documents are leaves. Within each run (by default a language) they ascend by id, and every
two neighbours are hashed into a parent until one node is left. The runs' top nodes are
joined in the same way into the root. A document's proof holds, for each level, what it is
hashed with, so the document and its proof alone give the root again if nothing was changed.

The tree is worked through by time-forward processing. A sweep takes nodes in the order of
their labels (level, then place) from a priority queue; each sends its digest to its parent,
where it lies in the queue until the sweep gets there. A second sweep in reverse order sends
each node's proof to its children, which put their own sibling in front of it. A task sweeps
a block of 4,096 neighbours. Digests for nodes above that, and proofs from there, are messages
that Spark's shuffle sorts by label, so the queue is never held in one place.

Odd rows: documents with equal ids are ordered by their digests, and each has its own leaf.
A null run is a run of its own and comes first. An empty table gives an empty manifest.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.llm.ordering import running
from leavewise.operators.storage import written

#: Levels of the tree that one task works on, and the leaves below them.
LEVELS = 12
BLOCK = 1 << LEVELS
#: Stands in a proof for the digest that the level below has given.
CHILD = "|"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 over all fields: ``-`` for null, else the length in bytes, a colon and the value."""
    values = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*parts), 256)


def sweep(digests: Sequence[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Send digests upwards through ``levels`` levels; the top digest, and what reached each node in order of labels."""
    queue = [(1, place >> 1, place, digest) for place, digest in enumerate(digests)]
    reached: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] <= levels:
        level, place = label = queue[0][:2]
        reached[label] = []
        while queue and queue[0][:2] == label:
            reached[label].append(heapq.heappop(queue)[3])
        digest = sha256("".join(reached[label]).encode()).hexdigest()
        heapq.heappush(queue, (level + 1, place >> 1, place, digest))
    return queue[0][3], reached


def sweep_back(count: int, levels: int, reached: dict[tuple[int, int], list[str]], proof: list[str]) -> list[list[str]]:
    """Send the top node's ``proof`` downwards; the proofs of the ``count`` lowest nodes."""
    proofs = {(levels, 0): proof}
    for (level, place), digests in reversed(reached.items()):
        above = proofs.pop((level, place))
        for k in range(len(digests)):
            proofs[level - 1, 2 * place + k] = ["".join([*digests[:k], CHILD, *digests[k + 1 :]]), *above]
    return [proofs[0, place] for place in range(count)]


def levels_of(block: int, count: int) -> int:
    """Levels above the nodes of a block. Only a run's sole block can have fewer than LEVELS."""
    return LEVELS if block or count == BLOCK else (count - 1).bit_length()


def _upwards(key: tuple, nodes: pa.Table) -> pa.Table:
    nodes, block = nodes.sort_by("position"), key[1].as_py()
    top, _ = sweep(nodes["digest"].to_pylist(), levels_of(block, len(nodes)))
    return pa.table({"run": nodes["run"][:1].combine_chunks(), "position": [block], "digest": [top]})


def _downwards(nodes: pa.Table, tops: pa.Table) -> pa.Table:
    nodes, top = nodes.sort_by("position"), tops.to_pylist()[0]
    digests, levels = nodes["digest"].to_pylist(), levels_of(top["position"], len(nodes))
    proofs = sweep_back(len(nodes), levels, sweep(digests, levels)[1], top["proof"])
    nodes = nodes.append_column("subroot", pa.array([top["subroot"]] * len(nodes), pa.string()))
    return nodes.append_column("proof", pa.array(proofs, pa.list_(pa.string())))


def _blocks(nodes: DataFrame):
    return nodes.groupBy("run", F.shiftright("position", LEVELS).alias("block"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the nodes LEVELS above them, and so on, until each run has a single one."""
    found = [nodes, _raised(nodes.select("run", "position", "digest"))]
    while (found[-1].agg(F.max("position")).first()[0] or 0) > 0:
        found.append(_raised(found[-1]))
    return found


def _raised(nodes: DataFrame) -> DataFrame:
    return written(_blocks(nodes).applyInArrow(_upwards, nodes.schema), "manifest-nodes")


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Carry the proofs of ``tops`` (``run``, ``position``, ``subroot``, ``proof``) down to the lowest level."""
    for nodes in reversed(levels[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = tops.groupBy("run", F.col("position").alias("block"))
        tops = _blocks(nodes).cogroup(above).applyInArrow(_downwards, f"{schema}, subroot string, proof array<string>")
    return tops


def manifest(leaves: DataFrame, run: str = "lang", key: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves``, which have their digest in ``leaf``.

    ``proof`` has a text for each level, from the lowest up: the digests that are hashed there,
    with ``|`` in place of the one that comes from below. See :func:`folded`. Other columns are kept,
    but for any of these three names.
    """
    kept = [name for name in leaves.columns if name not in ("subroot", "root", "proof")]
    names = {name: f"own_{k}" for k, name in enumerate(kept)}
    slim = leaves.select(F.col(run).alias("run"), F.col("leaf").alias("digest"), *[F.col(a).alias(b) for a, b in names.items()])
    # Written first, so that finding the ranges does not hash every document a second time.
    levels = _levels(running(written(slim, "manifest-leaves"), "run", [names[key], "digest"]))
    # The runs' top nodes are the leaves of a tree of their own, in a single run.
    subroots = levels[-1].select(F.lit("").alias("run"), F.col("run").alias("name"), "digest")
    joint = _levels(running(subroots, "run", ["name"]))
    top = joint[-1].select("digest").first()
    root = F.lit(top["digest"] if top else None).cast("string")
    tops = joint[-1].select("*", F.col("digest").alias("subroot"), F.array().cast("array<string>").alias("proof"))
    above = _proven(joint, tops).select(F.col("name").alias("run"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "proof")
    return _proven(levels, above).select(*[F.col(b).alias(a) for a, b in names.items()], "subroot", root.alias("root"), "proof")


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf's digest and a proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, level: F.sha2(F.replace(level, F.lit(CHILD), digest), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 over all sibling digests of a proof."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(CHILD), F.lit("")), 256)
