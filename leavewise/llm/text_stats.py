"""Counts that describe whole texts, computed for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leavewise.llm.words import Words, mixed, run_hashes, words_of

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True
MARKS = np.zeros(256, bool)
MARKS[list(b".,;:!?")] = True


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    sums = np.append(0, np.cumsum(flags, dtype=np.int64))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeats_within(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value whether its row has it twice or more, and whether it is the first of its kind there."""
    _, first, inverse, counts = np.unique(
        values ^ mixed(row.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True, return_counts=True
    )
    is_first = np.zeros(len(values), bool)
    is_first[first] = True
    return counts[inverse] > 1, is_first


@dataclass
class Lines:
    """The lines that have a word: their text, first and last word (exclusive), and a hash of their bytes."""

    row: np.ndarray
    first_word: np.ndarray
    end_word: np.ndarray
    hashes: np.ndarray


def lines_of(words: Words) -> Lines:
    """Split texts at line breaks and keep the lines with a word."""
    data, offsets = words.data, words.offsets
    rows = np.flatnonzero(np.diff(offsets))
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[rows], breaks + 1]))
    starts = starts[starts < len(data)]
    row = np.searchsorted(offsets, starts, side="right") - 1
    next_start = np.append(starts[1:], len(data))
    ends = np.where(data[next_start - 1] == 10, next_start - 1, next_start) if len(starts) else starts
    first, end = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = end > first
    return Lines(row[full], first[full], end[full], run_hashes(data, starts[full], ends[full]))


def text_stats(texts: pa.Array) -> tuple[dict[str, np.ndarray], Words, Lines]:
    """Counts for each text, with its words and lines.

    ``n_repeat_words`` counts words inside runs of five that the text has at least twice, the
    first included; ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    words = words_of(texts)
    data, offsets, counts = words.data, words.offsets, words.counts
    lines = lines_of(words)
    _, first_line = repeats_within(lines.hashes, lines.row)
    shingles, first = words.shingles(5)
    row = np.repeat(np.arange(len(counts)), np.diff(first))
    twice, _ = repeats_within(shingles, row)
    twice &= counts[row] >= 5
    at = (np.arange(len(shingles)) - first[row] + words.first[row])[twice]
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + 5, -1)
    covered = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))
    word_row = np.repeat(np.arange(len(counts)), counts)
    _, first_word = repeats_within(words.hashes, word_row)
    characters = (data & 0xC0) != 0x80
    stats = {
        "n_words": counts,
        "word_chars": per_text(characters & ~np.isin(data, np.array([9, 10, 11, 12, 13, 32], np.uint8)), offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(lines.row[~first_line], minlength=len(counts)),
        "n_repeat_words": covered[words.first[1:]] - covered[words.first[:-1]],
        "n_upper": per_text(UPPER[data], offsets),
        "n_digits": per_text(DIGITS[data], offsets),
        "n_marks": per_text(MARKS[data], offsets),
        "n_lines": np.bincount(lines.row, minlength=len(counts)),
        "n_distinct": np.bincount(word_row[first_word], minlength=len(counts)),
    }
    return stats, words, lines
