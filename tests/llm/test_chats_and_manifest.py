"""Training examples, dataset manifest and prefix trie against brute-force versions. All texts are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from leavewise.llm import chat_format
from leavewise.llm.chat_format import conversation_digests, example_texts, read_turns, reply_examples
from leavewise.llm.manifest import folded, leaf_digest, manifest, proof_digest
from leavewise.llm.ordering import running
from leavewise.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"
#: Extra columns with names that the operators use inside.
CLASHES = ["'x' as position", "1 as depth", "'y' as a", "2 as example", "'z' as proof", "3 as run"]
CHATS = [
    (1, 0, "system", "be kind"),
    (1, 1, "user", "what does </turn> or <\\turn user> do?"),
    (1, 2, "assistant", "it ends a turn: <\\\\/turn>\n"),
    (1, 3, "user", ""),
    (1, 4, "assistant", None),
    (1, 5, "assistant", "two in a row é　"),
    (2, 1, "user", "never answered <"),
    (2, None, "a role>\n of two lines", "before the first"),
    (3, 0, "assistant", "same"),
    (3, 0, "assistant", "same"),
    (4, 0, None, "x" * 70_000),
    (5, 0, "system", "be kind"),
    (6, 0, "system", "be kind"),
    (6, 1, "user", "what does </turn> or <\\turn user> do?"),
    (-8, 0, "system", "be kind"),
]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def in_order(rows) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        found[conv_id].append((role or "", text or ""))
    return found


def test_examples_hold_all_earlier_turns_and_train_one_reply(spark):
    turns = spark.createDataFrame(CHATS, TURNS).selectExpr("*", *CLASHES)
    examples = reply_examples(turns)
    whole = {(r.conv_id, r.example): r for r in example_texts(examples).collect()}
    read = {(r.conv_id, r.position): (r.role, r.text) for r in read_turns(examples).collect()}
    stored = {(r.conv_id, r.position): r.text for r in examples.collect()}
    expected = set()
    for conv_id, said in in_order(CHATS).items():
        assert [read[conv_id, k] for k in range(len(said))] == said
        replies = [k for k, (role, _) in enumerate(said) if role == "assistant"]
        for number, place in enumerate(replies, 1):
            example = whole[conv_id, number]
            expected.add((conv_id, number))
            assert example.text == "".join(stored[conv_id, k] for k in range(place + 1))
            assert example.text.count("</turn>") == place + 1
            trained = example.text[example.loss_start : example.loss_end]
            assert example.text[example.loss_end :] == "</turn>\n"
            assert trained.replace("<\\", "<", 1) == said[place][1]
    assert set(whole) == expected


def test_conversations_read_back_as_they_were(spark):
    got = {r.conv_id: r for r in conversation_digests(reply_examples(spark.createDataFrame(CHATS, TURNS))).collect()}
    chats = in_order(CHATS)
    assert set(got) == set(chats)
    for conv_id, said in chats.items():
        trained = "".join(text for role, text in said if role == "assistant")
        row = got[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), digest(trained))
    assert conversation_digests(reply_examples(spark.createDataFrame([], TURNS))).count() == 0


def test_digests_are_read_from_whole_examples(spark, monkeypatch):
    made = []

    def noted(examples, **options):
        made.append(example_texts(examples, **options))
        return made[-1]

    monkeypatch.setattr(chat_format, "example_texts", noted)
    got = {r.conv_id: r for r in conversation_digests(reply_examples(spark.createDataFrame(CHATS, TURNS))).collect()}
    whole = defaultdict(list)
    for row in made[0].collect():
        whole[row.conv_id].append(row)
    assert set(got) == set(whole)
    for conv_id, rows in whole.items():
        replies = [row for row in rows if row.example is not None]
        assert got[conv_id].n_examples == len(replies) == sum(role == "assistant" for role, _ in in_order(CHATS)[conv_id])
        assert got[conv_id].example_chars == sum(len(row.text) for row in replies)
        assert got[conv_id].formatted_chars == max(len(row.text) for row in rows)


def test_places_go_on_across_ranges(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, "big").alias("name"), (-F.col("id")).alias("id"), (F.col("id") % 7).alias("n"))
    got = running(rows.repartition(5), "name", ["id"], ["n"]).collect()
    for name in (None, "big"):
        before = 0
        for place, row in enumerate(sorted((r for r in got if r.name == name), key=lambda r: r.id)):
            assert (row.position, row.n_before) == (place, before)
            before += row.n
    assert len(got) == 20_000


def tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a Merkle tree and each leaf's proof, level by level."""
    proofs, below = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        pairs = [digests[k : k + 2] for k in range(0, len(digests), 2)]
        for k, leaves in enumerate(below):
            pair = list(pairs[k // 2])
            pair[k % 2] = "|"
            for leaf in leaves:
                proofs[leaf].append("".join(pair))
        below = [sum(below[k : k + 2], []) for k in range(0, len(below), 2)]
        digests = [digest("".join(pair)) for pair in pairs]
    return digests[0], proofs


@pytest.mark.parametrize("sizes", [{"x": 1}, {"x": 4096, None: 1, "é": 3}, {"x": 8195, "b": 5, "": 2}])
def test_manifest_equals_the_tree_built_level_by_level(spark, sizes):
    rows = [(k, lang) for lang, count in sizes.items() for k in range(count)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string").selectExpr("*", *CLASHES)
    proven = manifest(docs.withColumn("leaf", leaf_digest("doc_id", "lang")))
    got = proven.select("*", folded("leaf").alias("again"), folded(F.sha2(F.lit("changed"), 256)).alias("other"), proof_digest().alias("siblings"))
    got = {(r.lang, r.doc_id): r for r in got.collect()}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    runs = {}
    for lang in order:
        name = "-" if lang is None else f"{len(lang.encode())}:{lang}"
        runs[lang] = tree([digest(f"{len(str(k))}:{k}{name}") for k in range(sizes[lang])])
    root, above = tree([runs[lang][0] for lang in order])
    assert len(got) == len(rows)
    for lang, upper in zip(order, above):
        for k, proof in enumerate(runs[lang][1]):
            row = got[lang, k]
            assert (row.subroot, row.root, row.proof) == (runs[lang][0], root, proof + upper)
            assert row.again == root != row.other
            assert row.siblings == digest("".join(proof + upper).replace("|", ""))


def test_manifest_of_nothing_and_of_equal_ids(spark):
    fields = "doc_id bigint, lang string, leaf string"
    assert manifest(spark.createDataFrame([], fields)).count() == 0
    leaves = [(1, "x", digest("a")), (1, "x", digest("b")), (1, "x", digest("a")), (None, "x", digest("c"))]
    got = manifest(spark.createDataFrame(leaves, fields)).withColumn("again", folded("leaf")).collect()
    assert len(got) == 4 and all(row.again == row.root for row in got)


def brute_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(set)
    for conv_id, said in chats.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].add(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    saved, leaves = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    return {
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
            digest(",".join(str(k) for k in sorted(convs) if len(chats[k]) == len(node))),
        )
        for node, convs in members.items()
    }


def test_trie_equals_brute_force(spark):
    ids = spark.createDataFrame([(1,), (77,), (78,), (None,)], "conv_id bigint")
    turns = spark.createDataFrame([*CHATS, (None, 0, "user", "of no conversation")], TURNS).selectExpr("*", *CLASHES)
    got = [tuple(row) for row in prefix_trie(turns, ids).collect()]
    expected = brute_trie(in_order(CHATS) | {77: [], 78: []})
    assert len(got) == len(expected) and set(got) == expected


def test_trie_of_odd_collections(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    alone = prefix_trie(empty, spark.createDataFrame([(5,)], "conv_id bigint")).collect()
    assert [tuple(row) for row in alone] == [(5, 0, None, 1, 0, 1, 0, digest("5"))]


def test_trie_of_conversations_longer_than_a_stretch(spark):
    long = spark.range(9000).selectExpr("id % 2 as conv_id", "id div 2 as turn", "'user' as role", "if(id = 8999, 'other', 'ab') as text")
    nodes = {(r.conv_id, r.depth): r for r in prefix_trie(long).collect()}
    assert len(nodes) == 4502
    assert nodes[0, 4499].n_convs == 2 and nodes[0, 4499].n_children == 2 and nodes[0, 0].saved_tokens == 4499 * 2
    assert nodes[1, 4500].parent_conv_id == 0 and nodes[0, 100].saved_tokens == 4400 * 2
