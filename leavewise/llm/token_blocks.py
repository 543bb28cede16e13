"""Token ids packed in the fewest bits, in blocks that can be read on their own.

A dataset of token blocks is a Parquet folder. Documents lie in ascending order of
their key; a row is a block of whole documents. It holds the ids of the block packed
at ``width`` bits each (the bits that the vocabulary needs, lowest bit first), the keys
of its documents and where each one ends among the ids. Eight ids always fill
``width`` whole bytes, so any stretch of a block can be unpacked without the rest,
with a few numpy operations.

Columns: ``shard`` and ``block`` (order of the blocks), ``first_key``, ``n_ids``,
``width``, ``keys``, ``ends``, ``packed``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leavewise.llm import arrow
from leavewise.llm.units import UnitIds, as_codes
from leavewise.operators.storage import new_table_path, written

#: Ids that a block aims at. A longer document is a block of its own.
BLOCK_IDS = 1 << 18
#: Unicode's white space, which the tokenizer's split pattern calls \\s.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Texts in which more than one space or line break stands between words, or anything that could be taken for it.
ODD_SPACE = r"^[ \n]|[ \n][ \n]|[\x00\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Punctuation at the end of a word. After a letter or digit it is split off before any merge.
WORD_END = r"([0-9A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ])([!-/:-@\[-`{-~]+)([ \n])"
BLOCK_SCHEMA = (
    "shard int, block int, first_key bigint, n_ids int, width int, keys array<bigint>, ends array<int>, packed binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack unsigned ids at ``width`` (1 to 32) bits each, lowest bit first."""
    rows = -(-len(ids) // 8)
    padded = np.zeros(rows * 8, np.uint64)
    padded[: len(ids)] = ids
    padded = padded.reshape(rows, 8)
    out = np.zeros((rows, width + 8), np.uint8)
    for lane in range(8):
        at, shift = divmod(lane * width, 8)
        shifted = padded[:, lane] << np.uint64(shift)
        for byte in range((shift + width + 7) // 8):
            out[:, at + byte] |= (shifted >> np.uint64(8 * byte)).astype(np.uint8)
    return out[:, :width].tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, reading only the bytes that hold them."""
    first, last = start // 8, -(-stop // 8)
    data = np.frombuffer(packed, np.uint8, (last - first) * width, first * width).reshape(-1, width)
    out = np.zeros((last - first, 8), np.uint64)
    for lane in range(8):
        at, shift = divmod(lane * width, 8)
        value = np.zeros(last - first, np.uint64)
        for byte in range((shift + width + 7) // 8):
            value |= data[:, at + byte].astype(np.uint64) << np.uint64(8 * byte)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[start - 8 * first : stop - 8 * first].astype(np.uint32)


class Vocabulary:
    """A tokenizer of the tokenizers library that remembers the words it has encoded."""

    def __init__(self, path: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        plain = self.tokenizer.normalizer is None and getattr(self.tokenizer.pre_tokenizer, "use_regex", False)
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)").search if plain else re.compile("").search
        # No token reaches across the start of a run of white space.
        self.runs = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
        self.units = UnitIds(self.encode_units)
        # In a byte-level vocabulary a token's name has this letter for a space.
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(1 << self.width)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Encode many units as one text, and deal out its ids at the spaces that units start with.

        Units that bring their own start, or white space inside, are encoded alone.
        """
        alone = [k for k, u in enumerate(units) if not u or u[0] in "\0\n"]
        own = [(units[k][1:] if units[k][:1] == "\0" else units[k]) or " " * (not units[k]) for k in alone]
        odd = set(alone)
        plain = [u for k, u in enumerate(units) if k not in odd] if odd else units
        ids = np.array(self.encode([" " + " ".join(plain)])[0] if plain else [], np.int32)
        codes, starts = ids.tobytes(), [*(4 * np.flatnonzero(self.spaced[ids])).tolist(), 4 * len(ids)]
        parts = [codes[a:b] for a, b in pairwise(starts)]
        found = dict(zip(alone, as_codes(self.encode(own)), strict=True))
        rest = iter(parts)
        return [found[k] if k in odd else next(rest) for k in range(len(units))] if odd else parts

    def cut(self, texts: pa.Array) -> list[list[str]]:
        """The units of each text. One without white space in front stands for a space and itself.

        A line break in front is the unit's own; a unit that follows nothing, or a word that it
        ends, starts with NUL. Words are thus met once, whatever punctuation follows them.
        """
        odd = pc.match_substring_regex(texts, ODD_SPACE)
        texts = pc.if_else(odd, texts, pc.replace_substring_regex(texts, WORD_END, "\\1 \0\\2\\3"))
        return [
            ["\0" + u for u in self.runs(text)] if strange or not text else ("\0" + text.replace("\n", " \n")).split(" ")
            for text, strange in zip(texts.to_pylist(), odd.to_pylist(), strict=True)
        ]

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as encoding it whole gives them."""
        whole = {k: t for k, t in enumerate(texts.to_pylist()) if self.special(t)}
        found = self.units([[] if k in whole else units for k, units in enumerate(self.cut(texts))])
        for k, ids in zip(whole, self.encode(list(whole.values())), strict=True):
            found[k] = np.array(ids, np.int32)
        return found


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The tokenizer at ``path``, loaded once per Python worker."""
    return Vocabulary(path)


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode whole texts, end each with ``end_id`` and write them as token blocks to ``path``.

    Documents are dealt out by ranges of ``key`` (a long, not null), so blocks lie in
    ascending order. A null or empty text is just the end id. Repeated keys keep all
    their rows. Other columns of ``docs`` are not written.
    """
    tokenizer = arrow.shipped_file(docs.sparkSession, tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, number = vocabulary(tokenizer()), TaskContext.get().partitionId(), 0
        keys: list[int] = []
        ids: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(i) for i in ids])
            row = [shard, number, keys[0], held, words.width, keys, ends, pack(np.concatenate(ids), words.width)]
            return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(row, schema, strict=True)], schema=schema)

        schema = pa.schema(
            [(n, pa.int32()) for n in ("shard", "block")]
            + [("first_key", pa.int64()), ("n_ids", pa.int32()), ("width", pa.int32())]
            + [("keys", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("packed", pa.binary())]
        )
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                found = words.ids(arrow.text_column(part, "text"))
                for k, own in zip(part.column("key").to_pylist(), found, strict=True):
                    if held and held + len(own) + 1 > BLOCK_IDS:
                        yield block()
                        keys, ids, held, number = [], [], 0, number + 1
                    keys.append(k)
                    ids.append(np.append(own, np.int32(end_id)))
                    held += len(own) + 1
        if held:
            yield block()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a dataset, each with ``start``: how many ids all blocks before it hold.

    Only one total per shard is ever put in sequence; the rest is summed within shards.
    """
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("inside"))
    starts = starts.join(shards, "shard").select("shard", "block", (F.col("before") + F.col("inside")).alias("start"))
    # Written down, this small table has a known size, and the blocks needn't be shuffled to meet it.
    return blocks.join(written(starts, "block-starts"), ["shard", "block"])


def block_documents(blocks: DataFrame) -> DataFrame:
    """Unpack blocks: one row per document with its place in the dataset and a checksum of its ids.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_ids`` and ``crc32`` of the
    ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, n_ids, start = (batch.column(c)[row].as_py() for c in ("width", "n_ids", "start"))
                ids = unpack(batch.column("packed")[row].as_buffer(), width, 0, n_ids).astype("<u4")
                ends = batch.column("ends")[row].values.to_numpy()
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = [batch.column("keys")[row].values, pa.array(starts + start), pa.array(ends - starts, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["key", "start", "n_ids", "crc32"])

    wanted = blocks.select("width", "n_ids", "start", "keys", "ends", "packed")
    return wanted.mapInArrow(documents, "key bigint, start bigint, n_ids bigint, crc32 bigint")


def token_file_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as token blocks to the shared folder, and list the documents read back from there."""
    path = new_table_path(docs.sparkSession, "token-blocks")
    write_token_blocks(docs, path, tokenizer)
    found = block_documents(read_token_blocks(docs.sparkSession, path))
    return found.select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.col("crc32").alias("ids_crc32")
    )
