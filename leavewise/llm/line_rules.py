"""Quality rules for documents: limits on their own counts, and on lines that many documents share.

Menus, notices and disclaimers are lines that recur across the documents of a host. Lines
are normalised (ASCII lower case, runs of white space as one space) and hashed, and the
distinct documents that have a line are counted for each host. Lines above the limit are
taken out, and a document that loses most of its words with them is rejected.

Copies of a document are not evidence of a notice: documents count as distinct when their
normalised lines, taken together, differ. Near copies differ, so drop those first where a host
has many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.llm import arrow
from leavewise.llm.text_stats import Lines, lines_of, text_stats
from leavewise.llm.words import mixed, run_hashes, words_of
from leavewise.operators.storage import written

#: A line is a notice when at least this many distinct documents of a host have it, however large the host.
LIMIT = 20
#: The smallest share of its words, in percent, that a document must keep.
LEFT_PERCENT = 50
MIN_WORDS = 10
#: The largest share of words inside repeated runs of five, in percent.
REPEAT_PERCENT = 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _line_hashes(texts: pa.Array, lines: Lines) -> np.ndarray:
    """A hash of each line that doesn't depend on case or on the white space between words."""
    return run_hashes(words_of(texts, lower=True).hashes, lines.first_word, lines.end_word).view(np.int64)


def _hashed(docs: DataFrame) -> DataFrame:
    """The hashes of each document's lines, in order."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                texts = arrow.text_column(part, "text")
                lines = lines_of(words_of(texts))
                each = np.bincount(lines.row, minlength=part.num_rows)
                columns = [part.column("key"), part.column("host"), arrow.lists(_line_hashes(texts, lines), each)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "host", "lines"])

    return docs.mapInArrow(describe, f"{_types(docs)}, lines array<bigint>")


def _types(docs: DataFrame) -> str:
    return ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in ("key", "host"))


def without_lines(text: str, taken: np.ndarray) -> str:
    """``text`` without some of its lines; ``taken`` has a flag for each line with a word."""
    flags = iter(taken.tolist())
    return "\n".join(line for line in text.split("\n") if not line.strip(" \t\v\f\r") or not next(flags))


def _taken_out(docs: DataFrame) -> DataFrame:
    """Take the lines that ``notices`` lists out of each text, and count what was there and what went."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                texts = arrow.text_column(part, "text")
                stats, _, lines = text_stats(texts)
                notices = part.column("notices")
                owner = np.repeat(np.arange(part.num_rows), pc.fill_null(notices.value_lengths(), 0).to_numpy(zero_copy_only=False))
                # A document's own notices only: the row is mixed into both sides.
                listed = _of_row(notices.flatten().to_numpy(zero_copy_only=False), owner)
                taken = np.isin(_of_row(_line_hashes(texts, lines), lines.row), listed)
                words = np.bincount(lines.row, (lines.end_word - lines.first_word) * taken, part.num_rows).astype(np.int64)
                ends = np.cumsum(stats["n_lines"])
                left = texts.to_pylist()
                for row in np.flatnonzero(words).tolist():
                    left[row] = without_lines(left[row], taken[ends[row] - stats["n_lines"][row] : ends[row]])
                columns = [part.column("key"), *(pa.array(stats[c].astype(np.int64)) for c in COUNTS), pa.array(words), pa.array(left, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", *COUNTS, "n_notice_words", "left"])

    counts = ", ".join(f"{c} bigint" for c in [*COUNTS, "n_notice_words"])
    return docs.mapInArrow(take, f"key {docs.schema['key'].dataType.simpleString()}, {counts}, left string")


def _of_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int64).view(np.uint64) ^ mixed(row.astype(np.uint64) + np.uint64(1))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))


def apply_line_rules(
    docs: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text", limit: int = LIMIT, left_percent: int = LEFT_PERCENT
) -> DataFrame:
    """Take lines that many documents of a host share out of every text, and judge what is left.

    Returns one row per row of ``docs``: ``key``, the counts in ``COUNTS`` over the whole text,
    ``n_notice_words`` (words in lines that at least ``limit`` distinct documents of the host have),
    ``base_failed``, ``kept``, and ``left``, the text without those lines. A null or empty text has no
    words and fails; what is left of it is empty. Rows without a host form one host.
    """
    arrow.small_batches(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("text"))
    found = written(_hashed(docs), "lines")
    lines = found.select("key", "host", F.xxhash64("lines").alias("document"), F.explode("lines").alias("hash"))
    lines = lines.withColumn("line", F.xxhash64("host", "hash"))
    shared = lines.groupBy("line").agg(F.count_distinct("document").alias("documents"))
    # Written down first, so that Spark can split a line that very many documents have.
    notices = written(shared.where(F.col("documents") >= limit).select("line"), "notices")
    own = lines.join(notices, "line").groupBy(F.col("key").alias("of"), F.col("host").alias("at")).agg(F.collect_set("hash").alias("notices"))
    same = F.col("key").eqNullSafe(F.col("of")) & F.col("host").eqNullSafe(F.col("at"))
    judged = _taken_out(docs.join(own, same, "left").select("key", "text", "notices"))
    left = F.col("n_words") - F.col("n_notice_words")
    depleted = (left < MIN_WORDS) | (100 * left < left_percent * F.col("n_words"))
    verdict = [base_failed().alias("base_failed"), (~base_failed() & ~depleted).alias("kept")]
    return judged.select(F.col("key").alias(key), *COUNTS, "n_notice_words", *verdict, "left")
