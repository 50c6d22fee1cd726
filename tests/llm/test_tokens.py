import json
import string
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tonesift.llm import encoding, queries
from tonesift.llm.encoding import Encoder, read_tokenizer_definition
from tonesift.llm.tokens import ChunkingConfig, with_token_counts

FRAGMENTS = [
    *[
        "a",
        "word",
        " the",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\x1c",
        "\x85",
        "'",
        "'ll",
        "'s",
        "l",
    ],
    *[
        "1",
        "234",
        "!",
        "...",
        "é",
        "e",
        "\u0301",
        "\u0323",
        "Σ",
        "İ",
        "漢",
        "😀",
        "\u1100",
        "\u1161",
    ],
    *["<|endoftext|>", "<|", "|>", "x" * 90, " " * 90, "7" * 90],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=60, max_size=200).map("".join)


@pytest.fixture(scope="module", params=["bytes", "words", "prefixed", "normalized"])
def both(request) -> tuple[Encoder, Tokenizer]:
    """Return an Encoder and its reference Tokenizer. The last two variants cannot be encoded word by word."""
    name = (
        queries.PACKING_TOKENIZER
        if request.param == "words"
        else queries.COUNTING_TOKENIZER
    )
    config = json.loads(read_tokenizer_definition(name))
    if request.param == "prefixed":
        config["pre_tokenizer"]["add_prefix_space"] = True
    if request.param == "normalized":
        config["normalizer"] = json.loads(
            read_tokenizer_definition(queries.PACKING_TOKENIZER)
        )["normalizer"]
    return Encoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@settings(deadline=None, max_examples=150)
@given(text=TEXTS, chunk=st.integers(128, 200), overlap=st.integers(1, 64))
def test_chunked_encoding_matches_reference_tokenizer(both, text, chunk, overlap):
    encoder, reference = both
    assert [
        token for part in encoder.in_chunks(text, chunk, overlap) for token in part
    ] == reference.encode(text).ids


@settings(deadline=None, max_examples=100)
@given(text=TEXTS)
def test_cached_word_encoding_matches_reference_tokenizer(both, text):
    encoder, reference = both
    texts = ["", text, *EDGE_CASE_TEXTS[1:], text[::-1], ""]
    actual = encoder.whole([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text).ids for text in texts
    ]


def test_chunks_grow_only_to_span_an_oversized_word(both):
    encoder, reference = both
    text = f"{generate_prose(0, 2000)} {'ab' * 3000} {generate_prose(1, 2000)}"
    parts = list(encoder.in_chunks(text, 1000, 100))
    assert [token for part in parts for token in part] == reference.encode(text).ids
    assert len(parts) > 20 and sum(len(part) > 1000 for part in parts) <= 2


def test_word_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_WORDS", 10)
    encoder, reference = both
    for text in (generate_prose(seed, 100, n_known=50) for seed in range(3)):
        assert encoder.whole([text.encode()])[0].tolist() == reference.encode(text).ids
    assert encoder.whole([]) == [] and encoder.whole([b""])[0].size == 0


def test_word_is_cached_once_regardless_of_case_and_punctuation():
    definition = read_tokenizer_definition(queries.PACKING_TOKENIZER)
    encoder = Encoder(definition)
    words = ["".join(letters) + "é" for letters in product("abcde", repeat=3)]
    text = " ".join(
        f"{word} {word.title()}, ({word}) {word}.\n{word}7" for word in words
    )
    assert (
        encoder.whole([text.encode()])[0].tolist()
        == Tokenizer.from_str(definition).encode(text).ids
    )
    assert {word.decode() for word in encoder._known} == {*words, *",().7"}


def test_character_pair_encoding_matches_reference_tokenizer():
    definition = read_tokenizer_definition(queries.PACKING_TOKENIZER)
    ascii_chars = [chr(code) for code in range(0x80)]
    multibyte_chars = [chr(code) for code in range(0x80, 0x500)]
    texts = [
        " ".join(f"{first}{second} a{first}{second}s" for second in ascii_chars)
        for first in ascii_chars
    ]
    texts += [
        " ".join(f"{first}{second} {second}{first}" for first in "aZ7'<é")
        + f" {second}"
        for second in multibyte_chars
    ]
    texts += [
        " ".join(letter + chr(accent) for letter in string.ascii_letters)
        for accent in range(0x300, 0x370)
    ]
    texts += ["a<|endoftext|>B,", "a<|ENDOFTEXT|>B,", "IT'S we'LLx ?'s ''ve"]
    # Synthetic invalid UTF-8 sequences.
    texts = [
        b"caf\xc3 \xa9s \xe2\xc3\xa9, \xc3,\xa9",
        *(text.encode() for text in texts),
        b"a\xc3",
    ]
    reference = Tokenizer.from_str(definition)
    actual = Encoder(definition).whole(texts)
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text.decode(errors="replace")).ids for text in texts
    ]


def test_spaces_before_added_token_are_merged():
    config = json.loads(read_tokenizer_definition(queries.COUNTING_TOKENIZER))
    config["model"] |= {"vocab": {"a": 0, "Ġ": 1, "ĠĠ": 2}, "merges": [["Ġ", "Ġ"]]}
    assert Encoder(json.dumps(config)).whole([b"a  <|endoftext|>  a"])[0].tolist() == [
        0,
        2,
        3,
        1,
        1,
        0,
    ]


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    reference = Tokenizer.from_str(
        read_tokenizer_definition(queries.COUNTING_TOKENIZER)
    )
    expected = []
    for doc in read_parquet_rows(corpus_dir, "documents"):
        n_tokens = len(reference.encode(doc["text"] or "", add_special_tokens=False))
        expected.append(
            (doc["doc_id"], len((doc["text"] or "").encode()), n_tokens, n_tokens > 512)
        )
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, " the" * 500)] * 2 + [(None, None)])
    )
    actual = with_token_counts(
        docs,
        read_tokenizer_definition(queries.COUNTING_TOKENIZER),
        ChunkingConfig(100, 200, 60),
    )
    assert actual.select("doc_id", "n_tokens", "ids").collect() == [
        (1, 500, "mine")
    ] * 2 + [(None, 0, "mine")]
