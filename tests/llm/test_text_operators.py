"""Operators on texts against brute-force versions, on small rows with odd cases among them."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leavewise.llm.language_id import hash_bound
from leavewise.llm.line_rules import apply_line_rules
from leavewise.llm.mixing import mixed_documents, permuted, source_targets
from leavewise.llm import near_duplicates, repeats
from leavewise.llm.near_duplicates import near_duplicate_components
from leavewise.llm.repeats import remove_repeats

WORD = r"[^\x20\x09-\x0D]+"
#: Names that the operators use inside; as extra columns they must not get in the way.
CLASHES = "'x' as key, 1 as size, 'y' as doc, 2 as taken, 'z' as component_id, 3 as block, 'h' as host".split(", ")


def made_up_texts() -> list[tuple[int, str | None, str | None]]:
    """Invented documents: near copies, exact copies, short, empty, null and repetitive texts."""
    random = np.random.default_rng(5)
    words = [f"w{k}" for k in range(400)]
    rows: list[tuple[int, str | None, str | None]] = []
    for group in range(12):
        base = list(random.choice(words, 30 + 25 * (group % 5)))
        for _ in range(5):
            own = list(base)
            for place in random.integers(0, len(own), group % 3):
                own[place] = str(random.choice(words))
            rows.append((len(rows), " ".join(own), f"s{group % 4}" if group else None))
    odd = [None, "", " \n\t ", "one", "One", "a b c", "a  B\nc", "a b c d e", "a b c d e f", "é　ü x", "spam " * 90, "A\x00b " * 7]
    return rows + [(len(rows) + k, text, "s1") for k, text in enumerate(odd)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    return frame.selectExpr("*", *CLASHES)


def brute_force_groups(texts) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text, _ in texts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = {key: key for key in sets}
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {key: (len(sets[key]), low[key]) for key in sets}


def test_near_duplicates_equal_all_pairs(docs, texts):
    expected = brute_force_groups(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs).collect()}
    assert found == expected
    assert len({low for _, low in expected.values()}) < len(expected)


def test_sketches_never_overstate_a_difference():
    random = np.random.default_rng(4)
    for size in (0, 1, 70, 700, 5000):
        one = random.integers(0, 1 << 63, size).astype(np.uint64)
        near = np.append(one[size // 4 :], random.integers(0, 1 << 63, size // 8).astype(np.uint64))
        far = random.integers(0, 1 << 63, size).astype(np.uint64)
        for other in (one, near, far):
            found = near_duplicates.least_difference(near_duplicates.sketch(one), near_duplicates.sketch(other))
            assert found <= len(np.setxor1d(one, other))
        if size >= 70:
            assert 175 * found > 25 * 2 * size


def test_copies_of_one_form_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Invented forms: half of them stay near the original text, half have too many words of their own for a link."""
    random = np.random.default_rng(8)
    rows = []
    for key in range(240):
        words = [f"form{k}" for k in range(120)]
        changes = int(random.integers(0, 3)) if key % 2 else int(random.integers(5, 9))
        for place in random.choice(120, changes, replace=False):
            words[place] = f"own{key}x{place}" if random.random() < 0.8 else f"shared{place}"
        rows.append((key, " ".join(words), "s"))
    compared = []
    linked = near_duplicates._linked

    def counting(docs, pairs, *args):
        compared.append(pairs.count())
        return linked(docs, pairs, *args)

    monkeypatch.setattr(near_duplicates, "_linked", counting)
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force_groups(rows)
    assert sum(compared) < 5 * len(rows)


@pytest.mark.parametrize(("length", "gram"), [(12, 4), (60, 20)])
def test_removed_bytes_equal_counted_windows(docs, texts, length, gram):
    data = {key: (text or "").encode() for key, text, _ in texts}
    windows = Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    for row in remove_repeats(docs, length, gram).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for p in range(len(own) - length + 1):
            if windows[own[p : p + length]] > 1:
                gone[p : p + length] = True
        assert bytes(row.kept) == bytes(np.frombuffer(own, np.uint8)[~gone]), row.doc_id
        assert sum(b - a for a, b in zip(row.starts, row.ends)) == gone.sum()
        assert row.n_bytes == len(own)


def test_texts_that_are_only_long_enough_together_stay_whole(spark):
    rows = [(key, "the same short text " * 5) for key in range(9)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == rows


def test_line_rules_count_as_plain_python(docs, texts):
    found = {r.doc_id: r for r in apply_line_rules(docs).collect()}
    for key, text, _ in texts:
        text = text or ""
        words = re.findall(WORD, text)
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_documents_made_of_a_shared_notice_are_rejected(spark):
    notice = "all rights reserved by the made up company of this test"
    rows = [(k, f"{notice}\n" + " ".join(f"d{k}w{j}" for j in range(2 if k == 0 else 40)), "host") for k in range(30)]
    found = {r.doc_id: r for r in apply_line_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert not found[0].kept and all(found[k].kept for k in range(1, 30))
    assert {r.n_notice_words for r in found.values()} == {11}


def test_short_documents_with_a_notice_of_many_lines_are_distinct(spark):
    notice = "\n".join(f"line {k} of the notice that this test made up" for k in range(30))
    rows = [(k, f"{notice}\nown words of document d{k}", "host") for k in range(21)]
    # Copies of one document are no evidence.
    rows += [(100 + k, "\n".join(f"one long line {j} of a made up article" for j in range(5)), "host") for k in range(30)]
    found = {r.doc_id: r for r in apply_line_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(found[k].n_notice_words == 300 and not found[k].kept for k in range(21))
    assert all(found[100 + k].n_notice_words == 0 for k in range(30))


def test_notice_lines_are_taken_out_of_the_text(spark):
    notice = "All rights  reserved by the made up company"
    own = ["\n".join(" ".join(f"d{k}w{j}p{part}" for j in range(12)) for part in "ab") for k in range(25)]
    rows = [(k, f"{notice}\n\n{text}\r\n{notice.upper()} \n", "host") for k, text in enumerate(own)]
    # Elsewhere the same line is no notice. Ids may repeat or be missing.
    rows += [(0, f"{notice}\n{own[0]}", "other"), (1, rows[1][1], "host"), (None, rows[2][1], "host"), (30, None, "host")]
    found = apply_line_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    left = [(k, f"\n{text}\r\n", 16) for k, text in enumerate(own)]
    left += [(0, f"{notice}\n{own[0]}", 0), (1, left[1][1], 16), (None, left[2][1], 16), (30, "", 0)]
    assert Counter((r.doc_id, r.left, r.n_notice_words) for r in found) == Counter(left)
    assert all(r.kept == (r.doc_id != 30) for r in found)


def test_a_notice_counts_alike_in_a_large_host(spark):
    notice = "all rights reserved by the made up company of this test"
    rows = spark.range(40_000).selectExpr("id as doc_id", f"if(id < 30, concat('{notice}', '\\nown ', id), concat('d', id)) as text", "'host' as source")
    found = apply_line_rules(rows).where("n_notice_words > 0").collect()
    assert sorted(r.doc_id for r in found) == list(range(30))


def test_finding_repeats_needs_little_memory_beside_a_batch():
    class InPlace:
        """Hands out what a task would run."""

        def mapInArrow(self, function, schema):
            return function

    texts = [f"{k} " * 5_000 for k in range(10_000, 10_200)]
    batch = pa.RecordBatch.from_pydict({"doc": list(range(200)), "text": texts})
    tracemalloc.start()
    found = sum(part.num_rows for part in repeats._first_ranges(InPlace(), 400, 50)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found >= 200 and peak < 64e6, (found, peak)


def test_mix_meets_targets_and_repeats_itself(docs, texts):
    first = {r.doc_id: r for r in mixed_documents(docs).collect()}
    assert first == {r.doc_id: r for r in mixed_documents(docs.repartition(5)).collect()}
    taken, target = Counter(), {}
    for key, text, source in texts:
        row = first[key]
        assert row["size"] == len(re.findall(WORD, text or "")) and row.taken <= 2 * row["size"]
        taken[source] += row.taken
        target[source] = row.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_targets_stop_at_twice_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 0), ("c", 1000), (None, 7), ("é", 100)], "source string, source_size bigint")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found == {"a": 20.0, "b": 0.0, "c": 1675.5 - 20 - 200 - 14, "é": 200.0, None: 14.0}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for operator in (near_duplicate_components, remove_repeats, apply_line_rules, mixed_documents):
        assert operator(none).collect() == []


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_words_are_encoded_once_whatever_ends_them():
    import os

    from tokenizers import Tokenizer

    from leavewise.llm.token_blocks import Vocabulary

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up lines with odd punctuation and white space.
    texts = ["a word, a word. a word\n", "word?! word... 'word' it's. é, 7; \n", "a \0word\0, \n\nword .", "\n", "", "x<|endoftext|>, y"]
    words = Vocabulary(path)
    found = [ids.tolist() for ids in words.ids(pa.array(texts, pa.large_string()))]
    assert found == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert "word" in words.units.known and not {"word,", "word."} & set(words.units.known)


def test_pieces_and_token_blocks_equal_the_libraries(docs, texts):
    import os

    import sentencepiece
    from tokenizers import Tokenizer

    from leavewise.llm.pieces import encode_pieces, piece_digests
    from leavewise.llm.token_blocks import token_file_index

    folder = os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in piece_digests(docs, model).collect()}
    ends = {r.doc_id: r.ends for r in encode_pieces(docs, model).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    blocks = {r.doc_id: r for r in token_file_index(docs, os.path.join(folder, "byte_bpe_50k.json")).collect()}
    start = 0
    for key, text, _ in texts:
        ids = library.encode(text or "")
        assert (found[key].n_tokens, found[key].ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert found[key].decoded_sha256 == sha(library.decode(ids))
        assert ends[key] == sorted(ends[key]) and (ends[key] or [0])[-1] == len((text or "").encode())
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (blocks[key].start, blocks[key].n_tokens) == (start, len(ids))
        assert blocks[key].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packed_ids_can_be_read_from_any_place():
    from leavewise.llm.token_blocks import pack, unpack

    for width in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(width).integers(0, 1 << width, 101).astype(np.uint32)
        packed = pack(ids, width)
        assert len(packed) == 13 * width
        assert (unpack(packed, width, 37, 90) == ids[37:90]).all()


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_blocks_are_permuted(spark, size):
    frame = spark.range(size).selectExpr("id", f"{size}L as size", "explode(array(1, 2)) as pass")
    rows = frame.select("pass", "id", permuted(F.col("id"), F.col("size"), F.col("pass")).alias("to")).collect()
    orders = [[r.to for r in sorted(rows) if r["pass"] == k] for k in (1, 2)]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 7 or orders[0] != orders[1]


def test_permuting_ten_billion_blocks_and_more(spark):
    for size in (10**10, 2**62):
        frame = spark.range(2000).selectExpr(f"{size} - 1 - id as id", f"{size}L as size")
        found = [r.to for r in frame.select(permuted(F.col("id"), F.col("size"), F.lit(3)).alias("to")).collect()]
        assert len(set(found)) == 2000 and min(found) >= 0 and max(found) < size
        assert max(found) - min(found) > size // 2


def test_samples_of_very_many_rows_are_not_empty():
    for rows in (10, 10**9, 10**15):
        bound = hash_bound(500 / rows)
        assert -(2**63) <= bound < 2**63
        assert abs((bound + 2**63) / 2**64 - min(1, 500 / rows)) < 1e-3 * 500 / rows
