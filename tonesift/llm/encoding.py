"""Tokenizers in the JSON format of the ``tokenizers`` library, loaded once per worker, with word-level caching."""

import json
import os
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, compress, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer, pre_tokenizers

from tonesift.llm.fragments import (
    is_lowercase_word,
    split_at_offsets,
    split_into_fragments,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limited because the definition is sent to every worker.
MAX_DEFINITION_BYTES = 2**26

MAX_REMEMBERED_WORDS = 650_000

_WORDS_PER_BATCH = 128

# Upper bound on how far a split pattern looks ahead past the end of a pre-token.
_LOOK_AHEAD = 8

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_UNCASED_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLITTER, _BYTE_LEVEL | {"use_regex": False}],
    },
)

# (normalizer, pre-tokenizer) pairs known to give the same ids when a text is split before a word's leading space.
_WORD_LEVEL_PIPELINES = [(None, _BYTE_LEVEL | {"use_regex": True}), _UNCASED_PIPELINE]

# Whether a character with this leading byte is guaranteed not to be whitespace.
_IS_WORD_START = np.array(
    [code > 0x20 and code not in (0xC2, 0xE1, 0xE2, 0xE3) for code in range(256)]
)


def read_tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Read the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to send to every worker")
    return path.read_text("utf-8")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    return Encoder(definition)


class Encoder:
    """Produces the same token ids as ``tokenizers``, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Without special tokens a post-processor leaves the ids unchanged, but it may trim the offsets.
        config = json.loads(definition) | dict.fromkeys(
            ["truncation", "padding", "post_processor"]
        )
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        added_tokens = config["added_tokens"]
        self._margin = _LOOK_AHEAD + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        matches_spaces = any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        self._wordwise = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _WORD_LEVEL_PIPELINES and not matches_spaces
        # A space before an added token belongs to the preceding whitespace, so do not split there.
        self._begins_word = _IS_WORD_START.copy()
        self._begins_word[[token["content"].encode()[0] for token in added_tokens]] = (
            False
        )
        self._known: dict[bytes, bytes] = {}

        is_uncased = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) == _UNCASED_PIPELINE
        self._fragmentwise = is_uncased and not any(
            token["normalized"] for token in added_tokens
        )
        self._added = [token["content"].encode().lower() for token in added_tokens]
        self._for_plain_words = Tokenizer(self._tokenizer.model)
        self._for_plain_words.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )

    def whole(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. If words encode independently, each distinct word is encoded once."""
        if not self._wordwise:
            return [
                np.array(
                    self._with_offsets(text.decode(errors="replace")).ids, np.uint32
                )
                for text in texts
            ]
        if not self._fragmentwise:
            return self._by_words(texts)
        # Fragmenting would split an added token, or lowercase an uppercase variant into a false match.
        has_added = np.array(
            [any(map(text.lower().count, self._added)) for text in texts], bool
        )
        by_words = iter(self._by_words(list(compress(texts, has_added))))
        by_fragments = iter(
            self._joined_ids(
                *split_into_fragments(list(compress(texts, ~has_added))),
                self._encode_fragments,
            )
        )
        return [next(by_words if found else by_fragments) for found in has_added]

    def in_chunks(self, text: str, chunk: int, overlap: int) -> Iterator[list[int]]:
        """Yield the token ids of a very large text incrementally, using overlapping chunks of ``chunk`` characters.

        Adjacent chunks are spliced where their pre-token boundaries agree. The overlap is doubled until
        a splice point is found or, in the worst case, the left chunk covers the rest of the text.
        """
        start, stop, skipped = 0, chunk, 0
        left = self._with_offsets(text[:stop])
        while stop < len(text):
            right_start = stop - overlap
            while stop < len(text):
                right_stop = right_start + max(chunk, 2 * (stop - right_start))
                right = self._with_offsets(text[right_start:right_stop])
                if splice := self._splice(
                    left, right, right_start - start, stop - right_start
                ):
                    yield left.ids[skipped : splice[0]]
                    left = right
                    start = right_start
                    stop = right_stop
                    skipped = splice[1]
                    break
                stop += stop - right_start
                left = self._with_offsets(text[start:stop])
        yield left.ids[skipped:]

    def _splice(
        self, left: Encoding, right: Encoding, shift: int, overlap: int
    ) -> tuple[int, int] | None:
        """Return each chunk's token index at the first of three consecutive shared pre-token boundaries, or None.

        Tokens never span pre-tokens, and pre-tokenization runs left to right without lookbehind. The left
        chunk's pre-tokens are correct except near its truncated end. From a shared boundary onwards, the right
        chunk therefore tokenizes like the full text, even if its truncated start affected earlier tokens.
        """
        low, high = self._margin, overlap - self._margin
        left_starts = _piece_starts(left, shift, low, high)
        right_starts = _piece_starts(right, 0, low, high)
        offsets = sorted(left_starts.keys() | right_starts.keys())
        for window in zip(offsets, offsets[1:], offsets[2:]):
            if all(
                offset in left_starts and offset in right_starts for offset in window
            ):
                return left_starts[window[0]], right_starts[window[0]]
        return None

    def _with_offsets(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _by_words(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        text_ends = np.cumsum([0, *map(len, texts)])
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(codes[:-1] == 0x20)
        is_boundary[spaces] = self._begins_word[codes[spaces + 1]]
        is_boundary[text_ends] = True
        offsets = np.flatnonzero(is_boundary)
        return self._joined_ids(
            split_at_offsets(data, offsets),
            np.searchsorted(offsets, text_ends),
            self._encode_words,
        )

    def _joined_ids(
        self, words: pa.Array, bounds: np.ndarray, encode: Callable
    ) -> list[np.ndarray]:
        """Concatenate the token ids of the words between consecutive bounds, calling ``encode`` on cache misses."""
        words = words.dictionary_encode()
        encoded = self._recall(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(), encode
        )
        _, ends, ids = (
            pa.array(encoded, pa.large_binary()).take(words.indices).buffers()
        )
        ends = np.frombuffer(ends, np.int64)[bounds] // 4
        return np.split(np.frombuffer(ids, np.uint32, ends[-1]), ends)[1:-1]

    def _recall(self, words: list[bytes], encode: Callable) -> list[bytes]:
        if len(self._known) > MAX_REMEMBERED_WORDS:
            # Evict the newest cache entries: the words seen first tend to be the most frequent.
            self._known = dict(
                islice(self._known.items(), MAX_REMEMBERED_WORDS * 3 // 4)
            )
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_BATCH):
            indices = cache_misses[start : start + _WORDS_PER_BATCH]
            for index, ids in zip(indices, encode([words[index] for index in indices])):
                encoded[index] = self._known[words[index]] = ids
        return encoded

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words, concatenating them where safe to reduce call overhead, then splitting the ids by offset."""
        batch_starts = (
            index for index, word in enumerate(words) if not self._begins_at_cut(word)
        )
        for start, stop in pairwise(sorted({0, *batch_starts, len(words)})):
            texts = [word.decode(errors="replace") for word in words[start:stop]]
            encoding = self._with_offsets("".join(texts))
            ids, token_starts = array("I", encoding.ids).tobytes(), [
                begin for begin, _ in encoding.offsets
            ]
            offsets = (
                4 * bisect_left(token_starts, begin)
                for begin in accumulate(map(len, texts), initial=0)
            )
            yield from (ids[begin:end] for begin, end in pairwise(offsets))

    def _encode_fragments(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode fragments. Lowercase words skip normalization and regex splitting, which cost more than BPE merges."""
        plain_mask = is_lowercase_word(words)
        encoding = self._for_plain_words.encode(
            b" ".join(compress(words, plain_mask)).decode()
        )
        ids = array("I", encoding.ids).tobytes()
        offsets = 4 * np.searchsorted(
            encoding.word_ids, np.arange(plain_mask.sum() + 1)
        )
        plain_ids = (ids[begin:end] for begin, end in pairwise(offsets.tolist()))
        other_ids = self._encode_words(
            [b" " + word for word in compress(words, ~plain_mask)]
        )
        return (
            next(plain_ids if is_plain else other_ids)
            for is_plain in plain_mask.tolist()
        )

    def _begins_at_cut(self, word: bytes) -> bool:
        return len(word) > 1 and word[0] == 0x20 and self._begins_word[word[1]]


def _piece_starts(
    encoding: Encoding, shift: int, low: int, high: int
) -> dict[int, int]:
    """Map each pre-token's character offset from ``shift``, if in ``[low, high)``, to its first token index."""

    def start_offset(token: int) -> int:
        return encoding.token_to_chars(token)[0] - shift

    tokens = range(1, len(encoding))
    return {
        start_offset(token): token
        for token in tokens[
            bisect_left(tokens, low, key=start_offset) : bisect_left(
                tokens, high, key=start_offset
            )
        ]
        if encoding.token_to_word(token) != encoding.token_to_word(token - 1)
    }
