"""Remove text that also occurs elsewhere, by refining buckets of equal strings over all documents.

A byte is removed when it lies in a string of ``length`` bytes that also starts anywhere
else, in the same document or another. This is the question that a suffix array of the
whole collection answers, asked here of a sparse set of suffixes by bucket refinement:

1. Every window of ``length`` bytes is represented by its anchor, the q-gram with the
   smallest hash in it. Equal windows have equal anchors at equal offsets, so only one
   suffix in a few hundred bytes is sorted into buckets, at first by its q-gram.
2. A bucket is refined by the identifiers of longer stretches at fixed offsets from the
   anchor. A suffix alone in its bucket has no repeat and drops out. Where the stretch
   that spans a whole range of windows is itself shared, the range is settled at once.
3. What is still open is cut into shorter ranges and refined again with the identifiers
   found so far, down to single windows. The result is exact.

A bucket's identifier is a hash of the bytes it stands for, so tasks agree on it without
ranking anything in one place, and a bucket's size is a count that combines before the
shuffle. The counts of buckets are written down before ranges are joined with them, one row
a bucket. Spark then sends a small table of counts to the ranges where they lie, and beside a
large one it can split a bucket that has very many members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm import arrow
from leavewise.llm.words import BASE, INVERSE, mixed, powers
from leavewise.operators.storage import written

#: Bytes of the q-grams that the first buckets hold.
GRAM = 50
#: Windows per range in each later round of refinement.
STEPS = (16, 1)
RANGES = "core bigint, hull bigint, doc bigint, anchor int, low int, high int"
RANGE_NAMES = [field.split()[0] for field in RANGES.split(", ")]


class Stretches:
    """Hashes of any stretches of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Equal for equal bytes with equal marks."""
        own = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mixed(own + mixed((ends - starts).astype(np.uint64) << np.uint64(32) ^ marks.astype(np.uint64)))

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchored_ranges(stretches: Stretches, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: row, anchor, first window and last window of each."""
    size, lengths = int(offsets[-1]), np.diff(offsets)
    rows = np.flatnonzero(lengths >= length)
    if not len(rows):
        return (np.zeros(0, np.int64),) * 4
    hashes = stretches.grams(gram)
    # The leftmost of equal q-grams is the anchor: a position fills the low bits of each value.
    low = np.uint64((1 << size.bit_length()) - 1)
    best = sliding_minimum(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), length - gram + 1) & low
    counts = lengths[rows] - length + 1
    windows = np.arange(counts.sum()) + np.repeat(offsets[rows] - np.append(0, np.cumsum(counts)[:-1]), counts)
    own, row = best[windows].astype(np.int64), np.repeat(rows, counts)
    new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (row[1:] != row[:-1])))
    return row[new], own[new], windows[new], windows[np.append(new[1:], len(windows)) - 1]


def identified(
    stretches: Stretches, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, cell: tuple[np.ndarray, np.ndarray], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of ranges of windows.

    ``core`` covers what all windows of the range's ``cell`` (first and last offset from the
    anchor) share: if no other range has it, none of the windows repeats. ``hull`` covers
    every byte of the range's windows: if another range has it, all of them repeat.
    """
    core = stretches(anchor + cell[1], anchor + cell[0] + length, cell[0])
    return core.view(np.int64), stretches(low, high + length, low - anchor).view(np.int64)


def _first_ranges(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                data, offsets = arrow.text_bytes(arrow.text_column(part, "text"))
                stretches = Stretches(data)
                row, anchor, low, high = anchored_ranges(stretches, offsets, length, gram)
                whole = np.full(len(row), gram - length), np.zeros(len(row), np.int64)
                keys = identified(stretches, anchor, low, high, whole, length)
                places = [(p - offsets[row]).astype(np.int32) for p in (anchor, low, high)]
                columns = [*keys, part.column("doc").to_numpy()[row], *places]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], RANGE_NAMES)

    return docs.mapInArrow(find, RANGES)


def _shorter_ranges(texts: DataFrame, length: int, gram: int, step: int) -> DataFrame:
    """Cut the open ranges of each document at multiples of ``step`` from their anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                data, offsets = arrow.text_bytes(arrow.text_column(part, "text"))
                spans = part.column("spans")
                row = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
                *places, known = spans.flatten().flatten()
                anchor, low, high = (c.to_numpy().astype(np.int64) + offsets[row] for c in places)
                first, last = (low - anchor) // step, (high - anchor) // step
                pieces = last - first + 1
                own = np.repeat(np.arange(len(row)), pieces)
                place = np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[own]
                cell = np.maximum(place * step, gram - length), np.minimum(place * step + step - 1, 0)
                anchor, row = anchor[own], row[own]
                low, high = np.maximum(low[own], anchor + cell[0]), np.minimum(high[own], anchor + cell[1])
                keys = identified(Stretches(data), anchor, low, high, cell, length)
                places = [(p - offsets[row]).astype(np.int32) for p in (anchor, low, high)]
                columns = [*keys, part.column("doc").to_numpy()[row], *places, known.to_numpy(zero_copy_only=False)[own]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*RANGE_NAMES, "known"])

    return texts.mapInArrow(cut, f"{RANGES}, known boolean")


def _counted(ranges: DataFrame) -> DataFrame:
    """Count the buckets of ranges, whose ``known`` says that their windows repeat.

    Keeps ranges that share a core with one that isn't known. ``repeats`` says whether the
    windows are known to repeat now. ``stays`` marks what the next round needs: open ranges,
    and for each string that an open range may share a part of, one range that has it.
    """
    cores = ranges.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("known").alias("all_known"))
    cores = written(cores.where("n > 1 and not all_known").select("core"), "shared-cores")
    ranges = written(ranges.join(cores, "core"), "ranges")
    hulls = ranges.groupBy("hull").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "low")).alias("one"))
    hulls = written(hulls.where("n > 1").select("hull", "one"), "shared-hulls")
    ranges = ranges.join(hulls, "hull", "left").withColumn("repeats", F.col("known") | F.col("one").isNotNull())
    ranges = written(ranges, "ranges")
    still_open = written(ranges.where("not repeats").select("core", F.lit(True).alias("near_open")).distinct(), "open-cores")
    one = F.col("one").isNull() | (F.col("one") == F.struct("doc", "low"))
    ranges = ranges.join(still_open, "core", "left")
    return ranges.withColumn("stays", F.col("near_open").isNotNull() & one)


def repeated_windows(docs: DataFrame, length: int, gram: int = GRAM) -> DataFrame:
    """Ranges of windows of ``length`` bytes that occur more than once: ``doc``, ``low`` and ``high`` (starts)."""
    found = _counted(_first_ranges(docs, length, gram).withColumn("known", F.lit(False)))
    repeated = found.where("repeats").select("doc", "low", "high")
    for step in STEPS:
        spans = F.collect_list(F.struct("anchor", "low", "high", "repeats")).alias("spans")
        found = _counted(_shorter_ranges(docs.join(found.where("stays").groupBy("doc").agg(spans), "doc"), length, gram, step))
        repeated = repeated.union(found.where("repeats and not known").select("doc", "low", "high"))
    return repeated


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    gram: int = GRAM,
    key: str = "doc_id",
    text: str = "text",
    as_text: bool = False,
    words: int | None = None,
) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string occurring more than once in all texts.

    Texts are taken as UTF-8 bytes (null as empty) and never joined. Repeats are judged on
    the input, so all copies of a passage go. Overlapping occurrences count. ``length`` must
    be greater than ``gram``.

    Returns one row per row of ``docs``: ``key`` (a long, not null), ``n_bytes``, ``starts``
    and ``ends`` of the removed runs, and ``kept``, the remaining bytes. Other columns are
    left out. Rows with the same key and text are copies of each other. With ``as_text``, ``kept``
    is a string, without characters that a cut has left in part.

    With ``words``, a repeated passage shorter than ``length`` is cut too if it has at least that
    many words, in at least half of ``length`` bytes.
    """
    arrow.small_batches(docs.sparkSession)
    shortest = length // 2 if words else length
    if shortest <= gram:
        raise ValueError(f"the shortest string to cut must be longer than {gram} bytes")
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    spans = repeated_windows(docs, shortest, gram).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "n_bytes", "starts", "ends", "kept"]
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                rows = []
                for doc, own, found in zip(part.column("doc"), arrow.text_column(part, "text"), part.column("spans"), strict=True):
                    data = own.as_buffer().to_pybytes()
                    starts = ends = np.zeros(0, np.int64)
                    if found.is_valid:
                        low, high = (c.to_numpy() for c in found.values.flatten())
                        order = np.argsort(low)
                        low, reach = low[order], np.maximum.accumulate(high[order].astype(np.int64) + shortest)
                        new = np.append(True, low[1:] > reach[:-1])
                        starts, ends = low[new].astype(np.int64), reach[np.append(new[1:], True)]
                        if words:
                            runs = zip(starts.tolist(), ends.tolist(), strict=True)
                            cut = [b - a >= length or len(data[a:b].split()) >= words for a, b in runs]
                            starts, ends = starts[cut], ends[cut]
                    kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True))
                    rows.append((doc.as_py(), len(data), starts, ends, kept.decode(errors="ignore") if as_text else kept))
                types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string() if as_text else pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc bigint, n_bytes bigint, starts array<int>, ends array<int>, kept {'string' if as_text else 'binary'}"
    return docs.join(spans, "doc", "left").mapInArrow(remove, schema).withColumnRenamed("doc", key)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of the rest."""
    return remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
