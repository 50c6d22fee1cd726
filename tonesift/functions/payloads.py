"""Serialize comments as JSON and extract comments from arbitrary message payloads.

Spark's JSON functions cannot validate JSON: they accept single quotes and trailing text, and reject deep
nesting and long numbers or field names. Validation therefore uses regexes, and Spark only unescapes strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    from_json,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    when,
)

COMMENT_FIELD = "comment"

# Listed individually because Java matches single characters in a character class much faster than a range.
_CONTROL_CHARS = "".join(rf"\x{code:02X}" for code in range(0x20))

# RFC 8259 tokens, plus the non-finite numbers that many JSON serializers emit.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = rf'"(?:[^"\\{_CONTROL_CHARS}]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|NaN|-?Infinity"
_KEY = f"{_WHITESPACE}{_STRING}{_WHITESPACE}:"

# A scalar or empty container, with any opening brackets before it and closing brackets after it.
_LEAF = (
    rf"(?:{_WHITESPACE}(?:\[(?!{_WHITESPACE}\])|\{{{_KEY}))*+"
    rf"{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}})[\]}} \t\r\n]*+"
)
_VALID_TOKEN_SEQUENCE = rf"\A{_LEAF}(?:,(?:{_KEY})?+{_LEAF})*+\z"
_STRUCTURAL_TOKEN = rf"[{{,]{_KEY}{_WHITESPACE}(?:{_STRING})?+|{_STRING}|[\[\]{{}},]"
_COMMENT_KEY = (
    rf'\A.{_WHITESPACE}"'
    + "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in COMMENT_FIELD)
    + f'"{_WHITESPACE}:{_WHITESPACE}'
)

# The common case: an object with only a non-empty comment field. It needs no further validation.
_FAST_PATH_PAYLOAD = rf'\A\{{"{COMMENT_FIELD}": ?(?!""){_STRING}\}}\z'

# Strings are unescaped in chunks of this size. A chunk never splits an escape sequence or surrogate pair.
_CHUNK_CHARS = 100_000
_CHUNK = (
    rf"(?:\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.|[^\\\"]){{1,{_CHUNK_CHARS}}}+"
)


def encode_message(text: Column) -> Column:
    """Serialize text as the JSON object ``{"comment": ...}``, leaving non-ASCII characters unescaped."""
    return to_json(struct(text.alias(COMMENT_FIELD)), {"ignoreNullFields": "false"})


def decode_sent_comment(payload: Column) -> Column:
    """Extract the ``comment`` field, even if it is empty. This is the inverse of ``encode_message``."""
    return from_json(payload.cast("string"), f"{COMMENT_FIELD} string")[
        COMMENT_FIELD
    ].alias("comment")


def read_payload(value: Column) -> Column:
    """Parse a payload of any size or nesting depth into a struct of its ``kind`` and the ``comment`` to classify.

    ==============  ===================================================  ==================
    kind            payload                                              comment
    ==============  ===================================================  ==================
    ``null``        null                                                 null
    ``empty``       empty string                                         null
    ``plain``       not JSON, such as text typed by hand                 the whole payload
    ``not_object``  JSON other than an object                            null
    ``json``        an object whose last ``comment`` is non-empty text   that text
    ``no_comment``  any other object                                     null
    ==============  ===================================================  ==================
    """

    def build_result(state: Column) -> Column:
        return (
            when(~state["open"].eqNullSafe(""), _payload("plain", value))
            .when(~value.rlike(r"\A\s*\{"), _payload("not_object"))
            .when(
                length(state["literal"]) > 2,
                _payload("json", _unescape(state["literal"])),
            )
            .otherwise(_payload("no_comment"))
        )

    last_quoted = substring_index(substring_index(value, '"', -2), '"', 1)
    fast_path_comment = when(
        value.contains("\\"), decode_sent_comment(value)
    ).otherwise(last_quoted)
    initial_state = struct(lit("").alias("open"), lit("").alias("literal"))
    return (
        when(value.isNull(), _payload("null"))
        .when(value == "", _payload("empty"))
        .when(
            (octet_length(value) <= _CHUNK_CHARS) & value.rlike(_FAST_PATH_PAYLOAD),
            _payload("json", fast_path_comment),
        )
        .when(~value.rlike(_VALID_TOKEN_SEQUENCE), _payload("plain", value))
        .otherwise(
            aggregate(
                regexp_extract_all(value, lit(_STRUCTURAL_TOKEN), 0),
                initial_state,
                _update_parse_state,
                build_result,
            )
        )
    )


def _update_parse_state(seen: Column, token: Column) -> Column:
    """Update the stack of ``open`` brackets (null after a mismatch) and the last top-level comment's ``literal``."""
    stack = seen["open"]
    first_char = substring(token, 1, 1)
    next_stack = (
        when(first_char == '"', stack)
        .when(first_char.isin("[", "{"), concat(first_char, stack))
        .when(~stack.startswith(when(token.isin(",", "]"), "[").otherwise("{")), None)
        .when(first_char == ",", stack)
        .otherwise(substr(stack.cast("binary"), lit(2)).cast("string"))
    )
    is_comment = (next_stack == "{") & token.rlike(_COMMENT_KEY)
    literal = when(is_comment, regexp_replace(token, _COMMENT_KEY, "")).otherwise(
        seen["literal"]
    )
    return struct(next_stack.alias("open"), literal.alias("literal"))


def _unescape(literal: Column) -> Column:
    joined_chunks = array_join(regexp_extract_all(literal, lit(_CHUNK), 0), '","')
    return array_join(
        from_json(concat(lit('["'), joined_chunks, lit('"]')), "array<string>"), ""
    )


def _payload(kind: str, comment: Column | None = None) -> Column:
    return struct(lit(kind).alias("kind"), lit(comment).cast("string").alias("comment"))
