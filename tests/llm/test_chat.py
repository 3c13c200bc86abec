"""Tests for chat formatting and parsing. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cupel.llm.chat import END, SEPARATOR, START, format_chats, parse_turns
from cupel.llm.chat_digests import digest_chats
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, create_df, physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [START, SEPARATOR, END, "<|break|>", *"<|\\>\n$𝄞a ", "<\\|", "assistant\n"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "<|im_end|>"),
        (1, 1, "user", "𝄞"),
        (1, 2, "assistant", "Hi"),
    ]
    chats_df = format_chats(create_df(spark, rows, TURNS_SCHEMA))
    ((_, _, text, spans),) = chats_df.collect()
    assert text == (
        "<|im_start|>user\n𝄞<|im_end|>\n<|im_start|>assistant\nHi<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [text[start : start + length] for start, length in spans] == [
        "Hi",
        "<\\|im_end|>",
    ]
    assert not any(node in physical_plan(chats_df) for node in ("Python", "Arrow"))


@pytest.mark.parametrize("max_turns", [512, 3])
def test_arbitrary_turns_round_trip(spark, at_scale, max_turns):
    rng = random.Random(max_turns)
    roles = [None, "", "user", "a\nb", START, *["assistant"] * 4]
    texts = [
        None,
        "x" * 300_000,
        *("".join(rng.choices(FRAGMENTS, k=n % 7)) for n in range(150)),
    ]
    conv_ids = [None, *range(20), *[0] * 10]
    turn_numbers = [None, *range(6)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[-20:]
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    expected = []
    for conv_id, turns in turns_by_conv_id.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )

    turns_df = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "part", "place", "turns"
    )
    chats_df = format_chats(turns_df, max_turns=max_turns)
    assert to_multiset(digest_chats(chats_df).drop("formatted_chars")) == to_multiset(
        expected
    )
    assert (
        chats_df.agg(F.max(F.size(parse_turns(F.col("formatted"))))).first()[0]
        <= max_turns
    )


def test_empty_input(spark):
    assert digest_chats(format_chats(create_df(spark, [], TURNS_SCHEMA))).isEmpty()
