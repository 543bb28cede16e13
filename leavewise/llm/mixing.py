"""Mix sources to target weights, in blocks of fixed length.

The words of each source form one long stream of documents, cut into blocks of
``BLOCK`` words. A source's target says how many words of the mix come from it, and so how
many slots. Each slot draws the output shard it goes to, so the counts of sources in a
shard are multinomial while every source's total stays exact. The slots of a source are
mapped to its blocks through a pseudorandom permutation of the block indexes, a new one
for each pass over the source, and then joined with the blocks by index.

Everything is made of built-in functions. A source may hold any share of the words: its
documents are put in sequence in groups of bounded size, and its blocks spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.storage import written

#: Words of a block.
BLOCK = 512
#: Words that an output shard aims at.
SHARD_WORDS = 1 << 24
#: Documents that are put in sequence at once.
GROUP_DOCUMENTS = 4096
#: Units that a copy of a document is counted in when copies are rounded.
COPY_UNITS = 1 << 20
#: Slots that one row is expanded into at once.
SLOTS_AT_ONCE = 4096
#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: Rounds in which block indexes are swapped.
ROUNDS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has one row per ``source`` with its number of words, ``source_size``. Sources get
    ``weights`` in turn, in ascending order of their name's code points, null last. They share
    ``share`` times all words by weight. No target exceeds ``most`` times its source's size; what
    is left over is shared by weight among the others, until no target is above.

    Adds ``source_no`` (from 0) and ``target``.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(in_order) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    ranked = sizes.select("source", "source_size", number.alias("source_no"), weight.cast("double").alias("weight"))
    # Sources reach their limit in order of size by weight. Each row's level is what a unit of
    # weight gets if exactly the sources before it are at their limit. It is right for the first
    # source that stays within its limit, and lower for all later ones.
    limit = most * F.col("source_size")
    rest = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    free = F.greatest(F.lit(0.0), share * F.sum("source_size").over(everything) - F.sum(limit).over(everything) + F.sum(limit).over(rest))
    ranked = ranked.withColumn("level", free / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    target = F.least(limit, F.coalesce(level * F.col("weight"), limit))
    return ranked.select("source", "source_size", "source_no", target.alias("target"))


def _in_sequence(docs: DataFrame) -> DataFrame:
    """Each document's first word in the stream of its source: adds ``start``."""
    many = written(docs.groupBy("source_no").agg(F.ceil(F.count(F.lit(1)) / GROUP_DOCUMENTS).alias("groups")), "groups")
    docs = docs.join(many, "source_no").withColumn("group", F.pmod(F.xxhash64("doc_id"), F.col("groups"))).drop("groups")
    # Dealt by source alone, a large source would be one task.
    docs = docs.repartition("source_no", "group")
    groups = docs.groupBy("source_no", "group").agg(F.sum("size").alias("group_size"))
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("source_no", "group", F.coalesce(F.sum("group_size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_no", "group").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return docs.join(groups, ["source_no", "group"]).withColumn("start", F.col("before") + F.col("inside")).drop("before", "inside", "group")


def permuted(place: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of the numbers below ``size``, another for each ``key``, puts ``place``.

    In each round every number has one partner, and a coin that both see alike decides whether they
    swap. That permutes any size exactly, with no product that could overflow.
    """

    def swapped(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - at, size)
        coin = F.xxhash64(*key, turn, F.greatest(at, partner))
        return F.when(coin.bitwiseAND(F.lit(1)) == 1, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, swapped)


def _slots(targets: DataFrame) -> DataFrame:
    """The slots of the mix: ``shard``, ``slot``, ``source_no``, the ``block`` in it and how many of its words count."""
    blocks, words = F.ceil(F.col("source_size") / BLOCK), F.round("target").cast("long")
    passes, rest = F.floor(words / F.col("source_size")), words % F.col("source_size")
    shards = F.ceil(F.sum("target").over(Window.partitionBy()) / SHARD_WORDS)
    slots = targets.withColumn("shards", shards).where("source_size > 0").select(
        "shards",
        "source_no", "source_size", blocks.alias("blocks"), rest.alias("rest"), (passes * blocks).alias("full"), (passes * blocks + F.ceil(rest / BLOCK)).alias("slots")
    )
    some = F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOTS_AT_ONCE})"))
    slots = slots.where("slots > 0").select("*", some.alias("part")).repartition("source_no", "part")
    own = F.explode(F.expr(f"sequence(part * {SLOTS_AT_ONCE}, least(slots, (part + 1) * {SLOTS_AT_ONCE}) - 1)"))
    slots = slots.select("*", own.alias("slot"))
    # The short block at the end of a source comes last in every pass, so a part of a pass
    # takes just the words that it should.
    turn, place = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    whole = F.greatest(F.floor(F.col("source_size") / BLOCK), F.lit(1))
    block = F.when(place < whole, permuted(place, whole, F.col("source_no"), turn)).otherwise(place)
    left = F.when(F.col("slot") < F.col("full"), BLOCK).otherwise(F.least(F.lit(BLOCK), F.col("rest") - (F.col("slot") - F.col("full")) * BLOCK))
    shard = F.pmod(F.xxhash64("source_no", "slot"), F.greatest("shards", F.lit(1)))
    return slots.select(shard.alias("shard"), "slot", "source_no", block.alias("block"), left.alias("words"))


def mix(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """The mix as stretches of documents, ordered by ``shard``, ``source_no`` and ``slot`` when written so.

    ``docs`` has ``doc_id``, ``source_no`` and ``size``; ``targets`` comes from ``source_targets``.
    Returns ``shard``, ``slot``, ``source_no``, ``doc_id``, ``first`` (the stretch's first word in the
    document, from 0) and ``taken`` (its words). The same input gives the same mix.
    """
    placed = _in_sequence(docs.where("size > 0"))
    touched = F.explode(F.expr(f"sequence(start div {BLOCK}, (start + size - 1) div {BLOCK})"))
    parts = placed.select("source_no", "doc_id", "start", "size", touched.alias("block"))
    found = _slots(targets).join(parts, ["source_no", "block"])
    begin = F.greatest("start", F.col("block") * BLOCK)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * BLOCK + F.col("words"))
    found = found.select("shard", "slot", "source_no", "doc_id", (begin - F.col("start")).alias("first"), (end - begin).alias("taken"))
    return found.where("taken > 0")


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _taken_words(docs: DataFrame) -> DataFrame:
    """The columns of ``mixed_documents`` and ``source_no``."""
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = written(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    sized = sizes.withColumnRenamed("source", "own_source").join(targets, F.col("own_source").eqNullSafe(F.col("source")))
    taken = mix(sized.select("doc_id", "source_no", "size"), targets).groupBy("doc_id").agg(F.sum("taken").alias("taken"))
    return sized.join(taken, "doc_id", "left").select("doc_id", "size", "source_no", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``, ``size`` in words,
    the ``source_size`` and ``target`` of its source, and ``taken``, repeats counted. An empty or null
    text has size 0 and is never taken. Rows with equal ``doc_id`` share what is taken of them.
    """
    return _taken_words(docs).drop("source_no")


def document_copies(docs: DataFrame) -> DataFrame:
    """How often each document comes when the mix takes whole documents only: ``doc_id`` and ``copies``, above 0.

    Documents taken a whole number of times come as often. Of those taken in part, a running sum
    of the parts is rounded in order of size, so what one document has too much, others of about
    its size have too little, and the words of each source add up to its target. The sum starts
    anew after about ``GROUP_DOCUMENTS`` documents and is then off by one document at most.
    """
    taken = _taken_words(docs).where("taken > 0")
    part = F.round(F.col("taken") % F.col("size") * COPY_UNITS / F.col("size")).cast("long")
    # Only documents on the edge of a block are taken in part, so there are no more of them than blocks.
    groups = F.ceil(F.col("source_size") / (BLOCK * GROUP_DOCUMENTS))
    place = F.xxhash64("doc_id")
    taken = taken.withColumn("part", part).withColumn("group", F.when(F.col("part") > 0, F.pmod(place, groups)).otherwise(place))
    running = Window.partitionBy("source_no", "group", F.col("part") > 0).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    taken = taken.withColumn("parts", F.sum("part").over(running) + COPY_UNITS // 2)
    rounded = F.floor(F.col("parts") / COPY_UNITS) - F.floor((F.col("parts") - F.col("part")) / COPY_UNITS)
    copies = F.floor(F.col("taken") / F.col("size")) + rounded
    return taken.select("doc_id", copies.cast("int").alias("copies")).where("copies > 0")
