r"""Formats conversations for training, and reads them back, with built-in expressions only.

    <|im_start|>user\nHello<|im_sep|>Anyone there?<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n

Adjacent turns of one role share a message, with a separator between them. Within a role or a text,
`<|` is written `<\|`, `<\|` is written `<\\|`, and so on, so no content can pass for a marker.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.documents import let
from cupel.operators.ordered import RunningTotal, scan_groups

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# A line break would end a role early, so there it has a marker of its own.
_ROLE_BREAK_MARKER = "<|break|>"


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", max_turns: int = 512
) -> DataFrame:
    """Format the conversations in rows of `conv_id`, `turn`, `role` and `text`.

    The result has `conv_id`, `part`, the `formatted` text and its `loss_spans`. The spans, each a
    `start` from 0 and a `length` in code points, cover the texts of `trained_role`. A conversation
    of more than `max_turns` rows goes on in further parts, numbered from 0, each well formed by
    itself. So no task gathers more rows than that, however long a conversation is.

    Rows go by `turn`, a null first, and ties by role and text. A repeated row is a turn of its own.
    A null role or text is empty, and the rows without an id are one conversation. Other columns are
    ignored.
    """
    filled = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    rows = turns.select("conv_id", "turn", *filled).toDF(
        "conv_id", "turn", "role", "text"
    )
    numbered = scan_groups(
        rows, ["conv_id"], ["turn", "role", "text"], {"place": RunningTotal(F.lit(1))}
    )
    part = F.floor((F.col("place") - 1) / max_turns).alias("part")
    turn = F.struct("place", "role", _escape_markers(F.col("text")).alias("text"))
    collected = numbered.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    marked = collected.withColumn(
        "marked", _with_markers(_merge_consecutive_turns(F.col("turns")), trained_role)
    )
    written = F.transform(
        "marked", lambda each: F.concat(each["lead"], each["text"], each["tail"])
    )
    return marked.select(
        "conv_id",
        "part",
        F.array_join(written, "").alias("formatted"),
        _loss_spans(F.col("marked")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The `role` and `text` of each turn in a formatted chat, as they were given."""

    def turns_of(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = F.replace(
            F.substr(header, F.lit(len(START) + 1)),
            F.lit(_ROLE_BREAK_MARKER),
            F.lit("\n"),
        )
        texts = F.split(F.substr(message, F.length(header) + 2), re.escape(SEPARATOR))

        def spoken_by(name: Column) -> Column:
            return F.transform(
                texts,
                lambda text: F.struct(
                    name.alias("role"), _unescape_markers(text).alias("text")
                ),
            )

        return let(_unescape_markers(role), spoken_by)

    return F.flatten(
        F.transform(F.array_remove(F.split(formatted, re.escape(END)), ""), turns_of)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The text under each span of the loss mask, as it was given."""
    return F.transform(
        loss_spans,
        lambda span: _unescape_markers(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


def _escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Fold sorted turns into messages, each with a `role` and the `texts` said in a row."""

    def add(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        longer = last.withField("texts", F.array_append(last["texts"], turn["text"]))
        fresh = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged = F.array_append(F.slice(messages, 1, F.size(messages) - 1), longer)
        return F.when(last["role"] == turn["role"], merged).otherwise(
            F.array_append(messages, fresh)
        )

    return F.aggregate(
        turns, F.array().cast("array<struct<role: string, texts: array<string>>>"), add
    )


def _with_markers(messages: Column, trained_role: str) -> Column:
    """Each `text` with the `lead` before it, the `tail` after it, and whether it `is_trained`."""

    def mark(message: Column) -> Column:
        role = F.replace(
            _escape_markers(message["role"]), F.lit("\n"), F.lit(_ROLE_BREAK_MARKER)
        )
        header = F.concat(F.lit(START), role, F.lit("\n"))
        last = F.size(message["texts"]) - 1
        return F.transform(
            message["texts"],
            lambda text, place: F.struct(
                F.when(place == 0, header).otherwise(SEPARATOR).alias("lead"),
                text.alias("text"),
                F.when(place == last, END).otherwise("").alias("tail"),
                (message["role"] == trained_role).alias("is_trained"),
            ),
        )

    return F.flatten(F.transform(messages, mark))


def _loss_spans(marked: Column) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = state["written"] + F.length(turn["lead"])
        length = F.length(turn["text"])
        more = F.array_append(
            state["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        return F.struct(
            (start + length + F.length(turn["tail"])).alias("written"),
            F.when(turn["is_trained"], more).otherwise(state["spans"]).alias("spans"),
        )

    no_spans = F.array().cast("array<struct<start: int, length: int>>")
    outset = F.struct(F.lit(0).alias("written"), no_spans.alias("spans"))
    return F.aggregate(marked, outset, advance)["spans"]
