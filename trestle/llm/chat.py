"""Chat conversations as training text, with typed content parts and a loss mask.

A message holds parts of type text, image, audio or document. Texts are escaped
and go in as they are; any other part leaves a placeholder in its place and an
entry in the list of attachments with its reference and the number of tokens the
placeholder stands for.

Template of a turn: ``<|turn|>role<|text|>content<|end|>``; a placeholder reads
``<|part:image|>``. Every ``<`` inside a role or a text is written ``<~``, so no
text, nor two texts side by side, can pass for a control string, and ``unescape``
gives back exactly what was escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.llm.columns import pick

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that one attachment takes up when its part does not say.
ATTACHMENT_TOKENS = {"image": 576, "audio": 750, "document": 1024}


def escape(text: Column) -> Column:
    """Text in which no control string can occur."""
    return F.replace(text, F.lit("<"), F.lit("<~"))


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.replace(text, F.lit("<~"), F.lit("<"))


def text_part(text: Column) -> Column:
    """A list of one content part of type text."""
    return F.array(
        F.struct(
            F.lit("text").alias("type"),
            text.alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("bigint").alias("tokens"),
        )
    )


def _visit(part: Column) -> Column:
    """What a part puts into the text: the escaped text, or a placeholder of its type."""
    placeholder = F.concat(F.lit("<|part:"), escape(F.coalesce(part["type"], F.lit("unknown"))), F.lit("|>"))
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def _expanded(part: Column) -> Column:
    usual = F.coalesce(*[F.when(part["type"] == kind, n) for kind, n in ATTACHMENT_TOKENS.items()], F.lit(1))
    return F.coalesce(part["tokens"], usual).cast("bigint")


def format_chats(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text per conversation from its messages in order of turn.

    ``messages`` has conv_id, turn, role and parts (an array of structs type,
    text, ref, tokens; see ``text_part``). Messages of the same turn are ordered
    by role and content, a NULL turn comes first, and repeated rows are repeated
    messages. NULL roles, texts and part lists are empty.

    Columns: conv_id; formatted; loss_spans, one (turn, start, length) per
    message of role ``learn_from``, giving the characters to learn as an offset
    from 0 into that turn's text as ``split_turns`` cuts it; attachments, the
    other parts in order as (turn, type, ref, tokens); attachment_tokens, their sum.
    """
    rows = pick(messages, "conv_id", "turn", "role", "parts").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts"
    )
    others = F.filter("parts", lambda part: ~part["type"].eqNullSafe("text"))
    turns = rows.select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            F.coalesce(F.array_join(F.transform("parts", _visit), ""), F.lit("")).alias("content"),
            F.coalesce(
                F.transform(
                    others,
                    lambda part: F.struct(
                        F.coalesce(part["type"], F.lit("unknown")).alias("type"),
                        part["ref"].alias("ref"),
                        _expanded(part).alias("tokens"),
                    ),
                ),
                F.array().cast("array<struct<type:string,ref:string,tokens:bigint>>"),
            ).alias("attached"),
        ).alias("message"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))

    def opening(message: Column) -> Column:
        return F.concat(F.lit(TURN), escape(message["role"]), F.lit(TEXT))

    formatted = F.array_join(
        F.transform("messages", lambda m: F.concat(opening(m), m["content"], F.lit(END))), ""
    )
    spans = F.filter(
        F.transform(
            "messages",
            lambda m, at: F.when(
                m["role"] == learn_from,
                F.struct(
                    at.cast("bigint").alias("turn"),
                    F.length(opening(m)).cast("bigint").alias("start"),
                    F.length(m["content"]).cast("bigint").alias("length"),
                ),
            ),
        ),
        lambda span: span.isNotNull(),
    )
    attachments = F.flatten(
        F.transform(
            "messages",
            lambda m, at: F.transform(
                m["attached"],
                lambda part: F.struct(
                    at.cast("bigint").alias("turn"), part["type"].alias("type"), part["ref"].alias("ref"), part["tokens"].alias("tokens")
                ),
            ),
        )
    )
    return chats.select(
        "conv_id",
        formatted.alias("formatted"),
        spans.alias("loss_spans"),
        attachments.alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, part: total + part["tokens"]),
    )


def split_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, each with its control strings."""
    return F.filter(F.split(formatted, r"(?<=<\|end\|>)"), lambda turn: turn != "")


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, unescaped, read from a formatted conversation.

    Placeholders of attachments stay in the text as they are.
    """

    def parts(turn: Column) -> Column:
        return F.split(F.substring(turn, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2)

    def without_end(text: Column) -> Column:
        return F.regexp_replace(text, r"<\|end\|>$", "")

    return F.transform(
        split_turns(formatted),
        lambda turn: F.struct(
            unescape(parts(turn)[0]).alias("role"), unescape(without_end(parts(turn)[1])).alias("text")
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, one turn after the other."""
    turns = split_turns(formatted)
    return F.array_join(
        F.transform(
            loss_spans,
            lambda span: unescape(
                F.substring(turns[span["turn"].cast("int")], span["start"].cast("int") + 1, span["length"].cast("int"))
            ),
        ),
        "",
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, taken from the output alone.

    They let two runs, or a run and its source, be compared without moving the
    texts. Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line
    feed per turn), loss_chars, loss_sha256, formatted_chars.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
