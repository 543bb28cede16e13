r"""Format conversations for training, one example for each reply.

Every assistant turn becomes an example of its own: all turns before it are its context,
and only its text counts towards the loss. The examples of one conversation all begin
alike, so :func:`reply_examples` lays them out by their common prefix: each turn's formatted
text once, in order, and with each reply the span of its example's text that is trained.
:func:`example_texts` makes the examples themselves, each with its whole context, and
:func:`conversation_digests` reads the conversations back from these.

A turn reads ``<turn role>``, a new line, its text and ``</turn>``. Where a text itself
holds such a mark, a backslash goes in after ``<``; where backslashes stand there already,
they get one more. Taking one out again restores every text exactly.

Odd rows: a null role or text is empty. Turns are in the order of their numbers, null
first, and turns with equal numbers in that of their formatted texts; repeated rows count
each time. Rows without a conversation id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.llm import arrow
from leavewise.llm.ordering import run_digests, running

END = "</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\(/?turn)", "<$1$2")


def reply_examples(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and lay out an example for each reply.

    Returns a row for each turn: ``conv_id``, ``position`` from 0, formatted ``text``, and
    ``n_chars_before``, the length of the formatted turns before it. Where the turn is a reply,
    ``example`` numbers its example from 1. That example's text is the formatted text of the
    conversation up to and with this row, and its loss falls on the characters from ``loss_start``
    up to ``loss_end``, counted from 0. For other turns the three are null.
    """
    role = F.coalesce("role", F.lit(""))
    start = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))
    rows = turns.select(
        "conv_id",
        "turn",
        F.concat(start, escaped(F.coalesce("text", F.lit(""))), F.lit(END)).alias("text"),
        F.length(start).alias("n_start"),
        (role == trained_role).cast("long").alias("replies"),
    )
    rows = running(rows.withColumn("n_chars", F.length("text").cast("long")), "conv_id", ["turn", "text"], ["n_chars", "replies"])
    reply, before = F.col("replies") == 1, F.col("n_chars_before")
    return rows.select(
        "conv_id",
        "position",
        "text",
        "n_chars_before",
        F.when(reply, F.col("replies_before") + 1).alias("example"),
        F.when(reply, before + F.col("n_start")).alias("loss_start"),
        F.when(reply, before + F.col("n_chars") - len(END)).alias("loss_end"),
    )


def example_texts(examples: DataFrame, untrained: bool = False) -> DataFrame:
    """Each example in full: ``conv_id``, ``example``, ``text``, ``loss_start`` and ``loss_end``.

    ``new_start`` is where the text goes on from that of the conversation's example before. With
    ``untrained``, a conversation that doesn't end in a reply also comes as a whole, with ``example``
    and its loss null. A task holds the text of one conversation. The output grows with the square
    of a conversation's number of replies.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        conv_id, text, chars, used = None, [], 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if untrained and chars > used:
                        rows.append((conv_id, None, "".join(text), None, None, used))
                    conv_id, text, chars, used = row["conv_id"], [], 0, 0
                text.append(row["text"])
                chars += len(row["text"])
                if row["example"] is not None:
                    text = ["".join(text)]
                    rows.append((conv_id, row["example"], text[0], row["loss_start"], row["loss_end"], used))
                    size, used = size + chars, chars
                if size > arrow.CHUNK_BYTES or len(rows) >= 1000:
                    yield packed(rows)
                    rows, size = [], 0
        if untrained and chars > used:
            rows.append((conv_id, None, "".join(text), None, None, used))
        if rows:
            yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    whole = pa.int64()
    names = ["conv_id", "example", "text", "loss_start", "loss_end", "new_start"]
    schema = pa.schema([(name, pa.string() if name == "text" else whole) for name in names])
    ordered = examples.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(expand, ", ".join(f"{name} {'string' if name == 'text' else 'bigint'}" for name in names))


def read_turns(examples: DataFrame) -> DataFrame:
    """``role`` and ``text`` of each turn, read from the formatted text, and ``trained``, what is under the loss mask.

    ``trained`` is null where nothing is trained. The columns of ``examples`` but ``text`` are kept.
    """
    head = F.regexp_extract("text", r"^<turn (\S*)>\n", 1)
    body = F.regexp_extract("text", r"(?s)^<turn \S*>\n(.*)</turn>\n$", 1)
    mask = F.substring("text", F.col("loss_start") - F.col("n_chars_before") + 1, F.col("loss_end") - F.col("loss_start"))
    kept = [name for name in examples.columns if name != "text"]
    return examples.select(
        *kept,
        F.url_decode(head).alias("role"),
        unescaped(body).alias("text"),
        unescaped(mask).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation holds when it is read back from its examples, to compare with the source or with another copy.

    ``n_turns``; ``turns_sha256`` over role, new line, text, new line of each turn; ``loss_chars`` and
    ``loss_sha256`` of all trained text; ``formatted_chars`` with each turn once; ``n_examples``; and
    ``example_chars``, the length of all its examples in full.
    """

    def said(turn: Column) -> Column:
        role = F.url_decode(F.regexp_extract(turn, r"^<turn (\S*)>\n", 1))
        return F.concat(role, F.lit("\n"), unescaped(F.regexp_replace(turn, r"^<turn \S*>\n", "")), F.lit("\n"))

    trained = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    n_chars = F.length("text").cast("long")
    reply = F.col("example").isNotNull()
    rows = example_texts(examples, untrained=True).select(
        "conv_id",
        "new_start",
        # Texts hold no end mark of their own, so only turns end in one.
        F.split(F.substring("text", F.col("new_start") + 1, n_chars - F.col("new_start")), END).alias("turns"),
        F.coalesce(unescaped(trained), F.lit("")).alias("loss_sha256"),
        (n_chars - F.col("new_start")).alias("formatted_chars"),
        reply.cast("long").alias("n_examples"),
        F.when(reply, n_chars).otherwise(0).alias("example_chars"),
    )
    turns = F.slice("turns", 1, F.size("turns") - 1)
    rows = rows.withColumns({
        "turns_sha256": F.array_join(F.transform(turns, said), ""),
        "n_turns": F.size(turns).cast("long"),
        "loss_chars": F.length("loss_sha256").cast("long"),
    })
    sums = ["n_turns", "loss_chars", "formatted_chars", "n_examples", "example_chars"]
    return run_digests(rows, ["conv_id"], ["new_start"], ["turns_sha256", "loss_sha256"], sums)
