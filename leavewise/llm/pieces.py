"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

A text is normalised by longest-prefix matches in the model's compiled character
map, and the source position of every normalised byte is recorded on the way.
The normalised text is cut where no piece of the vocabulary can reach across
(before a run of spaces, around a line break), so each distinct unit is encoded
once per Python worker and found again by a lookup. Every piece is then projected
back to the bytes of the original text that it stands for.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.llm import arrow
from leavewise.llm.arrow import shipped_file
from leavewise.llm.units import UnitIds, as_codes

SPACE = "▁"
#: The kind of vocabulary entries that a user forced to stay whole.
USER_DEFINED = 4


class CharacterMap:
    """Replacements by longest matching prefix, read from a model's compiled double-array trie."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist()
        self.replacements = blob[4 + size :]
        self.firsts = {b for b in range(256) if self._step(self._children(0), b) is not None}

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``data[start:]`` and its replacement."""
        found, base, at = None, self._children(0), start
        while at < len(data) and (node := self._step(base, data[at])) is not None:
            base, at = self._children(node), at + 1
            if self.units[node] >> 8 & 1:
                found = (at - start, self.units[base] & 0x7FFFFFFF)
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]


#: Distinct words that a task remembers, about 60 MB.
REMEMBERED = 300_000


class PieceModel:
    """One SentencePiece model that remembers the units it has encoded."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.full = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.full.serialized_model_proto())
        spec, trainer = proto.normalizer_spec, proto.trainer_spec
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.fallback = trainer.byte_fallback
        names = [p.piece for p in proto.pieces]
        if any(SPACE in n.lstrip(SPACE) for n in names) or any(p.type == USER_DEFINED for p in proto.pieces):
            units = r"(?s).+"
        elif self.fallback and not any("\n" in n for n in names):
            units = rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        else:
            units = rf"(?s){SPACE}*[^{SPACE}]+|{SPACE}+"
        self.cut = re.compile(units).findall
        # The same vocabulary without a normaliser, for text that is normalised already.
        spec.Clear()
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.bare = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        single = [self.bare.is_byte(i) for i in range(len(names))]
        self.widths = np.array([1 if b else len(n.encode()) for n, b in zip(names, single, strict=True)])
        self.source_widths = np.array(
            [1 if b else len(n.replace(SPACE, " ").encode()) for n, b in zip(names, single, strict=True)]
        )
        # Text that needs no normalising is cut into words that each stand for a space and the
        # word; a line break starts a word without a space.
        self.plain = self.map is None and self.prefix and not self.squeeze and r"\n|" in units and self.fallback
        self.words = UnitIds(
            lambda new: as_codes(self.bare.encode([w if w[:1] == "\n" else SPACE + w for w in new], num_threads=1)), REMEMBERED
        )
        self.units = UnitIds(lambda new: as_codes(self.bare.encode(new, num_threads=1)), REMEMBERED)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the original byte it comes from."""
        data, space = text.encode(), SPACE.encode()
        out: list[bytes] = []
        origins: list[int] = []
        at, after_space = 0, self.squeeze
        while at < len(data):
            found = self.map.longest(data, at) if self.map and data[at] in self.map.firsts else None
            if found is None:
                width = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
                found = (width, data[at : at + width])
            for part in re.findall(rb" |[^ ]+", found[1]):
                if part == b" " and after_space:
                    continue
                if not out and self.prefix:
                    out.append(space)
                    origins += [at] * 3
                out.append(space if part == b" " else part)
                origins += [at] * len(out[-1])
                after_space = self.squeeze and part == b" "
            at += found[0]
        while self.squeeze and out and out[-1] == space:
            out.pop()
            del origins[-3:]
        return b"".join(out).decode(), np.array([*origins, len(data)], np.int64)

    def decode(self, ids: Iterable[list[int] | None]) -> list[str]:
        """The text of each list of ids, by the library's decoder."""
        return [self.full.decode(row) if row else "" for row in ids]

    def is_plain(self, text: str) -> bool:
        """Whether the text can be cut at its single spaces, without normalising."""
        return self.plain and text[:1] not in ("", " ") and "  " not in text and SPACE not in text

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and where each piece ends among the text's bytes.

        A piece starts where the one before it ends.
        """
        easy = [t for t in texts if self.is_plain(t)]
        words = iter(self.words([t.replace("\n", " \n").split(" ") for t in easy]))
        others = [self.normalise(t) for t in texts if not self.is_plain(t)]
        units = iter(self.units([self.cut(t) for t, _ in others]))
        rest = iter(others)
        for text in texts:
            if self.is_plain(text):
                ids = next(words)
                yield ids, np.cumsum(self.source_widths[ids]) - 1
                continue
            (text, origins), ids = next(rest), next(units)
            widths = self.widths[ids]
            if not self.fallback and self.bare.unk_id() in ids:
                pieces = self.bare.encode(text, out_type="immutable_proto").pieces
                ids = np.array([p.id for p in pieces], np.int32)
                widths = np.array([len(p.surface.encode()) for p in pieces])
            yield ids, origins[np.cumsum(widths)]


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Encode whole texts as the SentencePiece library does, with each piece's original bytes.

    Returns one row per row of ``docs``: ``key``, ``ids`` and ``ends``. Piece ``i`` covers
    the UTF-8 bytes from ``ends[i - 1]`` (0 for the first) up to ``ends[i]``. A null or
    empty text has no pieces. Other columns of ``docs`` are left out. With ``decoded``, the column
    ``text`` holds what the ids decode to; :func:`decode_pieces` does that for ids alone.
    """
    arrow.small_batches(docs.sparkSession)
    model = shipped_file(docs.sparkSession, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model())
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                found = list(pieces.encode(arrow.text_column(part, "text").to_pylist()))
                lengths = [len(ids) for ids, _ in found]
                ids = np.concatenate([f[0] for f in found])
                ends = np.concatenate([f[1] for f in found]).astype(np.int32)
                columns = {"key": part.column("key"), "ids": arrow.lists(ids, lengths), "ends": arrow.lists(ends, lengths)}
                if decoded:
                    columns["text"] = pa.array(pieces.decode(own.tolist() for own, _ in found), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, ids array<int>, ends array<int>" + (", text string" if decoded else "")
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Turn piece ids back into text with the library's decoder: all columns of ``encoded`` and ``text`` (or replaced).

    A null or empty list gives an empty text.
    """
    model = shipped_file(encoded.sparkSession, model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model())
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = pieces.decode(part.column(ids).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    rows = encoded.drop("text")
    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField("text", T.StringType())]))


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """Per document: number of pieces, digests of the ids and of the text decoded from them, and of the pieces' places.

    ``n_source_bytes`` is where the last piece ends, so it is the length of the text in bytes; ``ends_hash``
    is a 64-bit hash of all ends among the original bytes.
    """
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = encode_pieces(docs, model, decoded=True)
    encoded = encoded.withColumn("n_source_bytes", F.coalesce(F.expr("get(ends, size(ends) - 1)"), F.lit(0)).cast("long"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
        "n_source_bytes",
        F.xxhash64("ends").alias("ends_hash"),
    )
