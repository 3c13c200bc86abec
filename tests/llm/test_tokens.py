"""Per-word encoding, checked against full-text encoding by the tokenizers library."""

import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm import tokens
from cupel.llm.tokens import (
    DocumentTokenizer,
    WordCache,
    to_id_array,
    get_tokenizer_path,
)
from tests.llm.support import generate_prose, unpacked

FRAGMENTS = [*"aZ1.,' \n\t\x1c\x85  ᠎ 　́Σ世", " ", " ", "'s", "<|endoftext|>"]
FRAGMENTS += [*"Éßàíÿ×", " the", " Über"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = DocumentTokenizer.from_file(get_tokenizer_path(request.param), end_id=7)
    return tokenizer.start(), Tokenizer.from_str(tokenizer.definition)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(encoders, texts):
    encode, reference = encoders
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert list(map(unpacked, encode(pa.array(texts)).to_pylist())) == expected


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    definition = json.loads(
        get_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    definition = json.dumps(
        {**definition, "normalizer": {"type": "Prepend", "prepend": "#"}}
    )
    (actual,) = (
        DocumentTokenizer(definition, 0).start()(pa.array(["one two"])).to_pylist()
    )
    assert unpacked(actual) == [
        *Tokenizer.from_str(definition).encode("one two").ids,
        0,
    ]


def test_plain_word_tokenizer_matches_reference_for_all_letter_pairs(encoders):
    _, reference = encoders
    letters = re.findall(
        tokens._PLAIN_LETTER_PATTERN, bytes(range(256)).decode("latin-1")
    )
    text = "".join(
        f" {first}{second}" for first in letters for second in ["", *letters]
    )
    expected = reference.encode(text, add_special_tokens=False).ids
    assert tokens._build_plain_word_tokenizer(reference).encode(text).ids == expected


def test_added_token_is_matched_inside_plain_word():
    reference = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    reference.add_tokens(["blorp"])
    (actual,) = (
        DocumentTokenizer(reference.to_str(), 0)
        .start()(pa.array(["a unblorped"]))
        .to_pylist()
    )
    assert unpacked(actual) == [*reference.encode("a unblorped").ids, 0]


def test_special_tokens_can_be_encoded_as_plain_text():
    tokenizer = DocumentTokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json"), 0, plain_specials=True
    )
    assert 50256 not in unpacked(
        tokenizer.start()(pa.array(["a <|endoftext|>"]))[0].as_py()
    )


def test_word_cache_is_bounded_and_returns_correct_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 20)
    rng = random.Random(0)
    cache = WordCache(
        lambda data: np.flatnonzero(data == 32),
        lambda words: to_id_array(words.tolist()),
    )
    for text in [generate_prose(rng, 30) for _ in range(3)] * 2:
        assert unpacked(cache.encode(pa.array([text]))[0].as_py()) == list(
            text.encode()
        )
        assert len(cache.words) <= 50
