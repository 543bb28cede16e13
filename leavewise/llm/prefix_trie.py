"""Which conversations begin alike: a trie of their turns, built from whole sequences.

Every distinct beginning of a conversation is a node; the empty one is the root. A served
or trained prefix can be reused by all conversations below its node.

Identical conversations are collapsed first into one weighted sequence with the list of those
that end there. Only distinct sequences are then cut into prefixes, and their weights are added
up by node. A sequence that is no proper prefix of another is a leaf; an anti-join finds them.

A prefix is known by two 64-bit sums (exclusive or) of hashes of its turns, each hashed with its
place. Such sums can be carried from one stretch of turns to the next, so a long conversation is
spread over tasks. A node's smallest member owns it, which makes member and depth a key of nodes
that has no hot values. Totals below a node add up what its sequences own, and need no walk
through the levels.

Odd rows: a null role or text is empty; turns with equal numbers are ordered by a digest of role
and text; rows without a conversation id are left out. Other columns are ignored. Without any
conversation there are no nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.ordering import run_digests, running
from leavewise.operators.storage import written

#: Turns of a conversation that one window holds.
STRETCH = 12
NODE = ("depth", "a", "b")


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn as the end of a prefix: ``conv_id``, ``depth`` from 1, its key ``a``, ``b``, its parent's key and ``n_bytes``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    slim = turns.where("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    placed = running(slim, "conv_id", ["turn", "digest"]).select(
        "conv_id",
        (F.col("position") + 1).alias("depth"),
        F.shiftright("position", STRETCH).alias("stretch"),
        F.xxhash64("position", "digest").alias("own_a"),
        F.xxhash64("digest", "position").alias("own_b"),
        "n_bytes",
    )
    # Sums within a stretch, and over the stretches before it.
    inside = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    sums = sums.select("conv_id", "stretch", *[F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in "ab"])
    found = placed.select("*", *[F.bit_xor(f"own_{k}").over(inside).alias(k) for k in "ab"]).join(sums, ["conv_id", "stretch"])
    keys = {k: F.col(k).bitwiseXOR(F.col(f"before_{k}")) for k in "ab"}
    above = [keys[k].bitwiseXOR(F.col(f"own_{k}")).alias(f"above_{k}") for k in "ab"]
    return found.select("conv_id", "depth", *[keys[k].alias(k) for k in "ab"], *above, "n_bytes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ``conv_id`` values, for conversations without any turn.
    Returns for each node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``; ``n_convs``,
    its members; ``n_children``; ``n_leaves``, the childless nodes from here down; ``saved_tokens``, the
    bytes of text from here down that need no second pass if each prefix is kept; and ``ends_sha256``
    over the ids, ascending and joined by commas, of the conversations that end here.
    """
    none = F.lit(0).cast("long")
    paths = written(prefixes(turns), "trie-prefixes")
    ends = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        idle = conversations.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(idle.select("conv_id", *[none.alias(name) for name in NODE]))
    ends = written(ends, "trie-ends")

    # Equal conversations become one sequence, under the smallest id among them.
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    sequences = written(sequences, "trie-sequences")
    root = {"depth": none, "a": none, "b": none, "above_a": none, "above_b": none, "n_bytes": none}
    steps = paths.join(sequences.select("conv_id", F.col("depth").alias("length"), "weight"), "conv_id")
    steps = steps.unionByName(sequences.select("conv_id", F.col("depth").alias("length"), "weight", *[v.alias(k) for k, v in root.items()]))
    steps = written(steps, "trie-steps")
    inner = steps.where("depth < length").select(*NODE).distinct()
    leaves = written(sequences.join(inner, list(NODE), "left_anti").select("conv_id", F.lit(1).alias("leaf")), "trie-leaves")

    nodes = steps.join(leaves, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        *[F.first(name).alias(name) for name in ("above_a", "above_b", "n_bytes")],
    )
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes"))
    nodes = running(nodes, "conv_id", ["depth"], ["saved"]).drop("position")

    # What lies below a node: all that its sequences own, less what its owner has further up.
    owned = written(nodes.groupBy("conv_id").agg(F.sum("saved").alias("owned")), "trie-owned")
    below = steps.join(owned, "conv_id").groupBy(*NODE).agg(F.sum("owned").alias("below"))
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_a").alias("a"), F.col("above_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    ids = ends.select(*NODE, "conv_id", F.col("conv_id").cast("string").alias("ends_sha256"))
    ids = run_digests(ids, NODE, ["conv_id"], ["ends_sha256"], between=",")
    full = nodes.join(below, list(NODE)).join(children, list(NODE), "left").join(ids, list(NODE), "left")
    parents = nodes.select(*[F.col(name).alias(f"parent_{name}") for name in (*NODE, "conv_id")])
    on_parent = (F.col("depth") - 1 == F.col("parent_depth")) & (F.col("above_a") == F.col("parent_a")) & (F.col("above_b") == F.col("parent_b"))
    return full.join(parents, on_parent, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", none).alias("n_children"),
        "n_leaves",
        (F.col("below") - F.col("saved_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
