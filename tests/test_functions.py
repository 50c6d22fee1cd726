"""Test column expressions against examples and Python's built-in string and JSON handling."""

import itertools
import json
import math
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size

from tests import brute_force
from tests.samples import INF, NAN, PAYLOADS, timestamp_at
from tonesift.functions import payloads, scores, text, times, tokens

X = "x"
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, values, arrow_type=pa.string()) -> list:
    """Evaluate ``expression`` on each value using Spark codegen, as for a stored table."""
    df = spark.createDataFrame(
        pa.table({"n": range(len(values)), X: pa.array(values, arrow_type)})
    )
    return (
        df.repartition(1)
        .select("n", expression(col(X)).alias("y"))
        .toArrow()
        .sort_by("n")["y"]
        .to_pylist()
    )


def test_cleaning_examples(spark):
    cases = {
        "Đồ_uống ngon": "ồuống ngon",
        "Giá 25k , ổn !": "Giá k  ổn ",
        "tốt 😍": "tốt ",
        "123": "",
        "a\xa0b\nc": "a\xa0b\nc",
        "qua\N{COMBINING ACUTE ACCENT}": "qua",
        "über ça é": "ber a é",
        None: None,
    }
    assert evaluate_expression(spark, text.clean_text, list(cases)) == list(
        cases.values()
    )
    expected_non_empty = [
        None if cleaned is None else cleaned != "" for cleaned in cases.values()
    ]
    assert (
        evaluate_expression(spark, text.survives_cleaning, list(cases))
        == expected_non_empty
    )


def test_cleaning_and_splitting_match_python_for_all_code_points(spark):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert evaluate_expression(spark, text.clean_text, [all_chars]) == [
        brute_force.clean(all_chars)
    ]
    assert evaluate_expression(spark, text.words, [all_chars]) == [all_chars.split()]


def test_clean_text_accepts_special_characters_as_extra_letters(spark):
    assert evaluate_expression(
        spark, lambda x: text.clean_text(x, "]^-\\&😍"), ["a]^-\\&&,1😍😡"]
    ) == ["a]^-\\&&😍"]


@few_examples
@given(
    st.lists(
        st.text(" \t\n\x1c\x85\xa0\u2003\u200b\ufeffaĐố_😍", max_size=8),
        min_size=100,
        max_size=100,
    )
)
def test_stripping_matches_python_and_cleaning_is_idempotent(spark, texts):
    assert evaluate_expression(spark, text.strip_text, texts) == [
        value.strip() for value in texts
    ]
    assert evaluate_expression(
        spark, lambda x: text.clean_text(text.clean_text(x)), texts
    ) == list(map(brute_force.clean, texts))


@few_examples
@given(st.lists(st.binary(max_size=6), min_size=100, max_size=100))
def test_invalid_utf8_replacement_matches_python(spark, byte_strings):
    expected = [value.decode(errors="replace") for value in byte_strings]
    assert (
        evaluate_expression(spark, text.decode_utf8, byte_strings, pa.binary())
        == expected
    )


def test_decode_utf8_matches_python_for_boundary_byte_sequences(spark):
    # Generate corrupt input from all four-byte sequences of UTF-8 range boundary values.
    boundary_bytes = b"a\x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5"
    byte_strings = [
        bytes(sequence) for sequence in itertools.product(boundary_bytes, repeat=4)
    ]
    expected = [value.decode(errors="replace") for value in byte_strings]
    assert (
        evaluate_expression(spark, text.decode_utf8, byte_strings, pa.binary())
        == expected
    )


def test_long_text_is_not_truncated(spark):
    body = "a" + " " * 500_000 + '\\"' * 200_000 + "z"
    assert evaluate_expression(spark, text.strip_text, [f" {body} "]) == [body]
    assert evaluate_expression(
        spark, payloads.read_payload, [json.dumps({"comment": body})]
    ) == [{"kind": "json", "comment": body}]


def test_contains_word_matches_whole_words_case_sensitively(spark):
    cases = {
        "said": True,
        "An said: x": True,
        "😍said\n": True,
        "Said unsaid đsaid said_ ²said 𝐀said said𝐀": False,
    }
    assert evaluate_expression(
        spark, lambda x: text.contains_word(x, "said"), list(cases)
    ) == list(cases.values())


def assert_matches_reference_parser(spark, values):
    actual = [
        (payload["kind"], payload["comment"])
        for payload in evaluate_expression(spark, payloads.read_payload, values)
    ]
    assert dict(zip(values, actual)) == {
        value: brute_force.parse_payload(value) for value in values
    }


def test_payload_examples(spark):
    assert_matches_reference_parser(
        spark, [None, *(value.decode(errors="replace") for value in PAYLOADS[1:])]
    )


def test_last_top_level_comment_key_is_used_regardless_of_type(spark):
    members = [
        '"comment":"a"',
        '"comment":{"k":1,"k":2}',
        '"comment":[{"k":1,"k":2}]',
        '"x":{"comment":"b"}',
    ]
    members += [
        r'"c\u006Fmmen\u0074" : "\u00e9\ud83d\ude0d\"\\"',
        '"Comment":"c"',
        '"x":[1,"comment",",{"]',
    ]
    assert_matches_reference_parser(
        spark, [f"{{{a},{b}}}" for a, b in itertools.product(members, repeat=2)]
    )


def test_parses_large_and_deeply_nested_payloads(spark):
    nested_json = '[{"a":' * 1_001 + "0" + "}]" * 1_001
    extra_fields = [f'"n":{nested_json}', f'"n":{"9" * 5_000}', f'"{"n" * 50_001}":0']
    values = [
        *(f'{{"comment":"a",{field}}}' for field in extra_fields),
        nested_json,
        nested_json[:-1] + "}",
    ]
    parsed = evaluate_expression(spark, payloads.read_payload, values)
    assert [payload["kind"] for payload in parsed] == ["json"] * 3 + [
        "not_object",
        "plain",
    ]
    assert [payload["comment"] for payload in parsed[:3]] == ["a"] * 3
    long_comment = "a😍\n" * 70_000 + "x" * 20_000_000
    assert (
        evaluate_expression(
            spark, payloads.read_payload, [json.dumps({"comment": long_comment})]
        )[0]["comment"]
        == long_comment
    )


_FRAGMENTS = [
    *"{}[],:\" \n\\'-.e01",
    '"comment"',
    '"comment":',
    '"a"',
    "null",
    "true",
    "NaN",
    "Infinity",
    "\\u00e9",
]
_DOCUMENTS = st.recursive(
    st.none()
    | st.booleans()
    | st.floats()
    | st.integers()
    | st.text('a"\\\n é', max_size=3),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["comment", "a"]), children),
    max_leaves=4,
).map(json.dumps)


@few_examples
@given(st.lists(_DOCUMENTS, min_size=10, max_size=10))
def test_valid_and_malformed_json_parsing_matches_python(spark, documents):
    # Mutate each document by inserting or substituting every fragment at every position.
    documents = [
        *documents,
        *(f'{{"comment": {document}, "comment": "x"}}' for document in documents[:3]),
    ]
    mutated_documents = {
        document[:pos] + fragment + document[pos + n_deleted :]
        for document in documents
        for pos in range(len(document) + 1)
        for fragment in ["", *_FRAGMENTS]
        for n_deleted in (0, 1)
    }
    assert_matches_reference_parser(spark, sorted(mutated_documents))


@few_examples
@given(st.lists(st.text(min_size=1), min_size=50, max_size=50))
def test_comment_serialization_round_trips(spark, comments):
    assert (
        evaluate_expression(
            spark,
            lambda x: payloads.read_payload(payloads.encode_message(x))["comment"],
            comments,
        )
        == comments
    )


def test_messages_leave_non_ascii_text_unescaped(spark):
    assert evaluate_expression(spark, payloads.encode_message, ["tốt 😍", None]) == [
        '{"comment":"tốt 😍"}',
        '{"comment":null}',
    ]


def test_softmax(spark):
    logits = [
        [0, -2],
        [1000, 1000],
        [-INF, 0],
        [NAN, 0],
        [INF, 0],
        [-INF, -INF],
        [0, None],
        [0],
        [0, 0, 0],
        None,
    ]
    p1 = evaluate_expression(
        spark, lambda x: scores.class_probability(x, 1), logits, pa.list_(pa.float64())
    )
    assert p1 == [pytest.approx(0.119203, abs=1e-6), 0.5, 1.0, *[None] * 7]


def test_label_uses_strict_threshold_instead_of_argmax(spark):
    p1 = [0.3, math.nextafter(0.3, 1), 0.4, None]
    assert evaluate_expression(spark, scores.threshold_label, p1, pa.float64()) == [
        0,
        1,
        1,
        None,
    ]
    with pytest.raises(ValueError):
        scores.threshold_label(col(X), 30)


def test_log_loss_is_numerically_stable_for_extreme_margins(spark):
    losses = evaluate_expression(
        spark,
        lambda x: scores.log_loss(x, lit(1)),
        [0.0, -2000.0, 2000.0],
        pa.float64(),
    )
    assert losses == pytest.approx([math.log(2), 2000, 0])


def test_model_inputs_are_padded_and_truncated_to_fixed_length(spark):
    token_ids = [[], [7], [0], [7, 8, 9], [7, 8, 9, 6]]
    array_type = pa.list_(pa.int64())
    assert evaluate_expression(
        spark, lambda x: tokens.input_ids(x, 1, 2, 0, width=5), token_ids, array_type
    ) == [
        [1, 2, 0, 0, 0],
        [1, 7, 2, 0, 0],
        [1, 0, 2, 0, 0],
        [1, 7, 8, 9, 2],
        [1, 7, 8, 9, 2],
    ]
    masks = evaluate_expression(
        spark, lambda x: tokens.attention_mask(size(x), width=5), token_ids, array_type
    )
    assert masks == [
        [1] * n_tokens + [0] * (5 - n_tokens) for n_tokens in (2, 3, 3, 5, 5)
    ]


def test_dates_use_utc_and_milliseconds_are_floored(spark):
    dates = evaluate_expression(
        spark,
        times.utc_date,
        [timestamp_at(microseconds=-1), timestamp_at()],
        pa.timestamp("us", "UTC"),
    )
    assert dates == [timestamp_at(days=-1).date(), timestamp_at().date()]
    assert evaluate_expression(
        spark, times.whole_millis, [-1001, -1, 0, 999, 1000], pa.int64()
    ) == [-2, -1, 0, 0, 1]


def test_parse_instant_requires_utc_offset(spark):
    valid = [
        "2024-03-04T07:00:00+07:00",
        "2024-03-04T00:00Z",
        "2024-03-03T23:00:00.0-0100",
    ]
    invalid = [
        "2024-03-04T00:00:00",
        "2024-03-04",
        "2024-13-04T00:00:00Z",
        "now",
        "",
        None,
    ]
    assert (
        evaluate_expression(spark, times.parse_instant, valid + invalid)
        == [timestamp_at()] * 3 + [None] * 6
    )
