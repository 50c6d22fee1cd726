"""Split texts into fragments that a case- and whitespace-insensitive tokenizer encodes independently.

"Word", "word," and "word.\\nNext" then share one fragment, so far fewer distinct fragments need encoding.
Texts are split only at guaranteed token boundaries. The tokenizer itself handles any remaining splits.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_SPACE, _LETTER, _DIGIT, _APOSTROPHE, _PUNCTUATION, _OTHER = range(6)
_CHAR_CLASS_MEMBERS = (
    string.whitespace,
    string.ascii_lowercase,
    string.digits,
    "'",
    string.punctuation,
)
_BYTE_CLASSES = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASS_MEMBERS)
            if chr(code) in chars
        ),
        _OTHER,
    )
    for code in range(256)
)

# Two-byte lowercase Latin, Greek and Cyrillic letters, which are unchanged by NFC and lowercasing.
_MULTIBYTE_LETTERS = [
    chr(code)
    for code in (*range(0xC0, 0x180), *range(0x3AC, 0x3CF), *range(0x430, 0x460))
]
_IS_MULTIBYTE_LETTER = np.zeros((256, 256), bool)
_IS_MULTIBYTE_LETTER[
    tuple(zip(*(letter.encode() for letter in _MULTIBYTE_LETTERS if letter.islower())))
] = True

# For each byte class, the classes that start a new fragment after it. An apostrophe may attach to following letters.
_BOUNDARIES_AFTER = {
    _SPACE: (_LETTER, _DIGIT, _APOSTROPHE, _PUNCTUATION, _OTHER),
    _LETTER: (_DIGIT, _APOSTROPHE, _PUNCTUATION),
    _DIGIT: (_LETTER, _DIGIT, _APOSTROPHE, _PUNCTUATION),
    _PUNCTUATION: (_LETTER, _DIGIT),
}
_IS_BOUNDARY = bytes(
    pair % 16 in _BOUNDARIES_AFTER.get(pair // 16, ()) for pair in range(256)
)


def split_into_fragments(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the fragments of all texts, with A-Z lowercased where safe, and each text's bounds in that array."""
    original = bytearray(b" ").join([b"", *texts])
    data = original.lower()
    classes = _classify_bytes(data)
    # Some combining accents compose only with the lowercase letter, so preserve case before a possible accent.
    preserve_case = np.flatnonzero(classes[1:] == _OTHER)
    np.frombuffer(data, np.uint8)[preserve_case] = np.frombuffer(original, np.uint8)[
        preserve_case
    ]
    is_start = np.frombuffer(
        (classes[:-1] * 16 + classes[1:]).tobytes().translate(_IS_BOUNDARY), bool
    )
    bounds = np.searchsorted(
        np.flatnonzero(is_start), np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    data = data.translate(None, string.whitespace.encode())
    offsets = np.append(np.flatnonzero(is_start[classes[1:] != _SPACE]), len(data))
    return split_at_offsets(data, offsets), bounds


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as a binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def is_lowercase_word(words: Sequence[bytes]) -> np.ndarray:
    """Return a mask of the fragments with only lowercase letters, which need no normalization or splitting."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return (
        np.maximum.reduceat(
            _classify_bytes(b" ".join(words)), lengths.cumsum() - lengths
        )
        == _LETTER
    )


def _classify_bytes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8).copy()
    multibyte_starts = np.flatnonzero(codes[:-1] >= 0xC3)
    multibyte_starts = multibyte_starts[
        _IS_MULTIBYTE_LETTER[codes[multibyte_starts], codes[multibyte_starts + 1]]
    ]
    classes[multibyte_starts] = classes[multibyte_starts + 1] = _LETTER
    return classes
