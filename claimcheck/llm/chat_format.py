r"""Conversations as training text, with a mask of what a model learns to say.

A conversation becomes one string. Turns follow each other by number; neighbouring turns of
one role share a header::

    ### user: first question</part>second question</turn>
    ### assistant: answer</turn>

Control strings inside texts and roles are escaped, each by a backslash and a letter that
stands for it, so every mark in the output is a real one and ``read_turns`` gives back the
turns exactly. The loss mask lists the spans of the trained roles' texts in the string, in
characters (code points) from 0, the end exclusive; marks and headers are never in it.

A null text or role counts as empty. A turn without a number comes last; turns with equal
numbers follow by role, then text. Repeated rows are turns of their own. Extra columns are
ignored. Only Spark expressions run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck.llm.running import bind, in_blocks, running

HEADER, COLON, PART, TURN = "### ", ": ", "</part>", "</turn>\n"
#: What each escape stands for. The backslash comes first: all others add one.
ESCAPES = {"\\s": "\\", "\\h": "###", "\\p": "</part>", "\\t": "</turn>"}
ROLE_ESCAPES = ESCAPES | {"\\c": ":"}


def escape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), escapes.items(), text)


def unescape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), reversed(escapes.items()), text)


def format_conversations(turns: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``loss_spans`` (``start``, ``end``).
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn = F.struct(F.isnull("turn").alias("last"), "turn", filled("role").alias("role"), filled("text").alias("text"))
    convs = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        same = lambda k: F.coalesce(F.get("turns", k)["role"] == t["role"], F.lit(False))
        header = F.concat(F.lit(HEADER), escape(t["role"], ROLE_ESCAPES), F.lit(COLON))
        return F.struct(
            F.when(same(i - 1), "").otherwise(header).alias("head"),
            escape(t["text"]).alias("body"),
            F.when(same(i + 1), PART).otherwise(TURN).alias("mark"),
            t["role"].isin(*trained).alias("trained"),
        )

    convs = convs.withColumn("pieces", F.transform("turns", piece))

    def spans(pieces: Column) -> Column:
        starts = running(F.transform(pieces, lambda p: F.length(p["head"]) + F.length(p["body"]) + F.length(p["mark"])), 0, lambda a, b: a + b)

        def span(p: Column, at: Column) -> Column:
            start = at + F.length(p["head"])
            return F.when(p["trained"], F.struct(start.alias("start"), (start + F.length(p["body"])).alias("end")))

        return F.array_compact(F.zip_with(pieces, starts, span))

    return convs.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["mark"])), "").alias("formatted"),
        spans(F.col("pieces")).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, TURN, -1), lambda block: block != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, COLON, 1)
        role = unescape(F.substr(head, F.lit(len(HEADER) + 1)), ROLE_ESCAPES)
        texts = F.split(F.substr(block, F.length(head) + len(COLON) + 1), PART, -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""

    def read(block: Column) -> Column:
        # Finding a place in a text takes longer the further in it is, so each block of spans has its own part of the text.
        first, last = F.get(block, F.lit(0))["start"], F.element_at(block, -1)["end"]
        part = F.substr(formatted, first + 1, last - first)
        return bind(part, lambda t: F.array_join(F.transform(block, lambda s: unescape(F.substr(t, s["start"] - first + 1, s["end"] - s["start"]))), ""))

    return F.array_join(F.transform(F.filter(in_blocks(loss_spans), lambda b: F.size(b) > 0), read), "")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return counts and digests of what they hold."""
    rows = formatted.withColumns({"turns": read_turns(F.col("formatted")), "trained": read_trained_text(F.col("formatted"), F.col("loss_spans"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
