"""Decoding, stripping, cleaning and splitting text."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Unicode whitespace plus the four separator control characters, as a string and as a regex character class body.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1C-\x1F"

# Lowercase non-ASCII Vietnamese letters, in precomposed form.
VIETNAMESE_LETTERS = (
    "àáảãạăắằẳẵặâấầẩẫậèéẻẽẹêếềểễệìíỉĩịòóỏõọôốồổỗộơớờởỡợùúủũụưứừửữựỳýỷỹỵđ"
)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def strip_text(text: Column) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def decode_file_text(content: Column) -> Column:
    """Decode a text file's bytes, normalize line endings to LF and strip surrounding whitespace."""
    text = decode_utf8(content)
    for line_break in ("\r\n", "\r"):
        text = replace(text, lit(line_break), lit("\n"))
    return strip_text(text)


def clean_text(text: Column, letters: str = VIETNAMESE_LETTERS) -> Column:
    """Remove all characters except ASCII letters, whitespace and ``letters``."""
    return regexp_replace(text, _disallowed_char_pattern(letters), "")


def survives_cleaning(text: Column, letters: str = VIETNAMESE_LETTERS) -> Column:
    """Check whether ``clean_text`` would return non-empty text, stopping at the first allowed character."""
    return text.rlike(f"[{_escape_regex(string.ascii_letters + WHITESPACE + letters)}]")


def clean_by_language(
    text: Column, language: Column, letters: Mapping[str, str]
) -> Column:
    """Clean each text, allowing its language's extra ``letters``. Unlisted languages have no extra letters."""
    cleaned = clean_text(text, "")
    for language_code, extra_letters in letters.items():
        cleaned = when(
            language == language_code, clean_text(text, extra_letters)
        ).otherwise(cleaned)
    return cleaned


def deleted_characters(text: Column, letters: str = VIETNAMESE_LETTERS) -> Column:
    """Return the code points that ``clean_text`` removes, in order, as an array of strings."""
    return regexp_extract_all(text, lit(_disallowed_char_pattern(letters)), 0)


def words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return regexp_extract_all(text, lit(f"[^{_WHITESPACE_CLASS}]+"), 0)


def words_with_whitespace(text: Column) -> Column:
    """Split text into words with their leading whitespace. Any trailing whitespace becomes the last element."""
    return regexp_extract_all(
        text,
        lit(f"[{_WHITESPACE_CLASS}]*+[^{_WHITESPACE_CLASS}]++|[{_WHITESPACE_CLASS}]++"),
        0,
    )


def contains_word(text: Column, word: str) -> Column:
    """Check for a case-sensitive match of ``word`` with no adjacent letter, number or underscore."""
    whole_word_pattern = (
        rf"(?:\A|[^\p{{L}}\p{{N}}_]){_escape_regex(word)}(?![\p{{L}}\p{{N}}_])"
    )
    return text.contains(word) & text.rlike(whole_word_pattern)


def has_text(text: Column) -> Column:
    """Check that text is neither null nor empty, as required for scoring. Whitespace alone counts as text."""
    return text.isNotNull() & (text != "")


def _disallowed_char_pattern(letters: str) -> str:
    """Build a regex that matches one character removed by cleaning.

    Java uses a lookup table for single Latin-1 characters in a character class but scans all others linearly,
    which would make cleaning ten times slower. Those are matched separately with a binary search.
    """
    alphabet = sorted({*string.ascii_letters, *WHITESPACE, *letters})
    latin1 = "".join(char for char in alphabet if char <= "\xff")
    return f"[^{_escape_regex(latin1)}](?<!{_binary_search_char_class(alphabet[len(latin1) :])})"


def _binary_search_char_class(chars: list[str]) -> str:
    """Build a character class that binary-searches sorted non-ASCII characters using nested range checks."""
    if len(chars) <= 3:
        return f"[{''.join(chars)}]"
    middle = len(chars) // 2
    return f"[[{chars[0]}-{chars[-1]}]&&[{_binary_search_char_class(chars[:middle])}{_binary_search_char_class(chars[middle:])}]]"


def _escape_regex(chars: str) -> str:
    """Escape characters so that they match literally, inside or outside a regex character class."""
    return "".join(
        char if char.isalnum() else rf"\x{{{ord(char):X}}}" for char in chars
    )
