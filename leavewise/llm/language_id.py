"""Language identification in two steps: the language family first, then the language within it.

Both steps use linear support vector machines over hashed character trigrams. One
machine for each pair of families votes on the family; one for each pair of closely
related languages then votes within the winning family. A machine's value for a text
is the mean weight of its trigrams, so whole texts of any length are scored with a
few array lookups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm import arrow

UNDETERMINED = "und"
#: Hash buckets for trigrams.
BUCKETS = 1 << 12
#: Branches of related languages, by ISO 639-1 code. A language that isn't listed is its own family.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy", "yi"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "baltic": ["lt", "lv"],
    "celtic": ["ga", "gd", "cy", "br"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "ky", "uz", "tt"],
    "indic": ["hi", "bn", "mr", "ne", "pa", "gu", "ur", "si"],
    "iranian": ["fa", "ku", "ps", "tg"],
    "semitic": ["ar", "he", "mt", "am"],
    "dravidian": ["ta", "te", "kn", "ml"],
    "malayic": ["id", "ms"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
#: Bytes as trigrams see them: lower-case letters and the bytes of other scripts; all else is a space.
SEEN = np.full(256, 32, np.uint32)
SEEN[65:91] = np.arange(97, 123)
SEEN[97:123] = np.arange(97, 123)
SEEN[128:] = np.arange(128, 256)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte's trigram bucket, where each text starts, and how many ASCII letters it has."""
    data, offsets = arrow.text_bytes(texts)
    seen = SEEN[data]
    before = np.concatenate([[32, 32], seen[:-1]]).astype(np.uint32)[: len(seen) + 1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    one, two = before[1 : len(seen) + 1].copy(), before[: len(seen)].copy()
    one[firsts] = two[firsts] = 32
    seconds = firsts[firsts + 1 < len(seen)] + 1
    two[seconds] = 32
    codes = (two << np.uint32(16) | one << np.uint32(8) | seen) * np.uint32(2654435761)
    sums = np.append(0, np.cumsum(LETTERS[data]))
    return (codes >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32), offsets, sums[offsets[1:]] - sums[offsets[:-1]]


def separator(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 150) -> np.ndarray:
    """Weights, then the offset, of a linear machine with squared hinge loss. y is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = y.astype(x.dtype)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    share = share.astype(x.dtype)
    # The steepest curvature of the loss, by a few power iterations and with some room.
    steepest = np.ones(x.shape[1], x.dtype)
    for _ in range(12):
        norm = np.linalg.norm(steepest)
        steepest = x.T @ (share * (x @ (steepest / norm)))
    rate = 1 / (3 * float(np.linalg.norm(steepest)) + penalty)
    w = last = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - rate * (penalty * ahead - 2 * x.T @ (share * slack * y))
    return w


@dataclass
class LanguageModel:
    """Machines between families and between the languages of each family."""

    families: dict[str, list[str]]
    weights: np.ndarray
    offsets: np.ndarray
    machines: dict[tuple[str, str, str], int]

    @classmethod
    def fit(cls, counts: np.ndarray, langs: list[str]) -> LanguageModel:
        """Learn from trigram counts (a row per text) and the texts' languages."""
        families: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
        x = counts.astype(np.float32)
        x /= np.maximum(1, x.sum(axis=1, keepdims=True))
        scale = 1 / (x.std(axis=0) + 1e-4) if len(x) else np.ones(BUCKETS)
        centre = x.mean(axis=0) if len(x) else np.zeros(BUCKETS)
        x -= centre
        x *= scale / np.float32(np.sqrt(BUCKETS))
        own = np.array(langs)
        family = np.array([FAMILY_OF.get(lang, lang) for lang in langs])
        pairs = [(a, b, family) for a, b in combinations(sorted(families), 2)]
        pairs += [(a, b, own) for group in families.values() for a, b in combinations(group, 2)]
        weights, offsets, machines = [], [], {}
        for a, b, names in pairs:
            rows = (names == a) | (names == b)
            w = separator(x[rows], np.where(names[rows] == a, 1.0, -1.0))
            plain = w[:-1] * scale / np.sqrt(BUCKETS)
            machines["families" if names is family else "languages", a, b] = len(weights)
            weights.append(plain)
            offsets.append(w[-1] - plain @ centre)
        return cls(families, np.array(weights).reshape(-1, BUCKETS), np.array(offsets), machines)

    def votes(self, kind: str, names: list[str], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner among ``names`` for each text, and how sure the machines are of it, 0 to 1."""
        support = np.zeros((len(values), len(names)))
        for i, j in combinations(range(len(names)), 2):
            sure = 1 / (1 + np.exp(-3 * np.clip(values[:, self.machines[kind, names[i], names[j]]], -20, 20)))
            support[:, i] += sure
            support[:, j] += 1 - sure
        best = support.argmax(axis=1)
        return best, support[np.arange(len(values)), best] / max(1, len(names) - 1) if len(names) > 1 else np.ones(len(values))

    def predict(self, texts: pa.Array) -> tuple[list[str | None], np.ndarray]:
        """The language of each text and a score from 0 to 1; ``und`` and 0 where no letter is found.

        A model that has learnt no language gives null and 0 for texts with letters.
        """
        codes, offsets, letters = trigrams(texts)
        lengths = np.diff(offsets)
        values = np.tile(self.offsets, (len(lengths), 1))
        full = np.flatnonzero(lengths)
        for k, weights in enumerate(self.weights):
            values[full, k] += np.add.reduceat(weights[codes], offsets[:-1][full]) / lengths[full] if len(full) else 0
        langs, scores = np.full(len(lengths), UNDETERMINED, object), np.zeros(len(lengths))
        known = letters > 0
        for k in np.flatnonzero(~known & (lengths > 0)):
            known[k] = any(c.isalpha() for c in texts[int(k)].as_py())
        names = sorted(self.families)
        if not names:
            langs[known] = None
            return langs.tolist(), scores
        family, sure = self.votes("families", names, values)
        for k, name in enumerate(names):
            rows = np.flatnonzero(known & (family == k))
            best, within = self.votes("languages", self.families[name], values[rows])
            langs[rows] = np.array(self.families[name], object)[best]
            scores[rows] = sure[rows] * within
        return langs.tolist(), scores


def trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each labelled text its trigram counts, as the bytes of 32-bit integers."""
    for batch in batches:
        for part in arrow.chunks(batch, "text"):
            codes, offsets, _ = trigrams(arrow.text_column(part, "text"))
            rows = [np.bincount(codes[a:b], minlength=BUCKETS).astype("<u4").tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(rows, pa.binary())], ["lang", "counts"])


def hash_bound(share: float) -> int:
    """The signed 64-bit hash below which about ``share`` of all hashes lie, however small the share is."""
    return min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1)


def fit_languages(labelled: DataFrame, sample_rows: int = 2000) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; rows without a language or text are left out.

    At most about ``sample_rows`` rows are used, as many from each language where it has them.
    They are picked by a hash of ``doc_id``, so a rerun picks the same.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel.fit(np.zeros((0, BUCKETS)), [])
    place = F.xxhash64("doc_id")
    each = sample_rows / len(sizes)
    picked = F.lit(False)
    for lang, n in sizes.items():
        picked = picked | ((F.col("lang") == lang) & (place <= hash_bound(each / n)))
    found = rows.where(picked).select("lang", "text").mapInArrow(trigram_counts, "lang string, counts binary").collect()
    found = sorted(found)
    counts = np.array([np.frombuffer(r["counts"], "<u4") for r in found]).reshape(-1, BUCKETS)
    return LanguageModel.fit(counts, [r["lang"] for r in found])


def predicted_language(spark: SparkSession, model: LanguageModel, text: str | Column = "text") -> Column:
    """``lang_pred`` and ``score`` of each text, as one struct.

    A text that is null, empty or has no letter gets ``und`` and 0. Others get null and 0 if the model
    knows no language. Only texts go to Python and only results come back; other columns stay where they are.
    """
    arrow.small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [shared.value.predict(arrow.text_column(part, "text")) for part in arrow.chunks(batch, "text")]
        langs = pa.array([lang for names, _ in found for lang in names], pa.string())
        scores = pa.array(np.concatenate([[], *[values for _, values in found]]), pa.float64())
        return pa.StructArray.from_arrays([langs, scores], ["lang_pred", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score`` added (or replaced), from ``text`` alone."""
    found = docs.drop("lang_pred", "score").withColumn("found", predicted_language(docs.sparkSession, model))
    return found.select(*[c for c in found.columns if c != "found"], "found.*")


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model that never saw a quarter of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
