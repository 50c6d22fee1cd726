"""Byte-pair encoding (BPE) tokenization with a stored vocabulary and merge rules."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonesift.models.base import ModelError, split_at_whitespace

# The start, end, padding and unknown pieces, and the end-of-word suffix.
SPECIAL_PIECES = ("<s>", "</s>", "<pad>", "<unk>")
WORD_END = "</w>"

_MERGED_SENTINEL = -1


class SubwordTokenizer:
    """Splits text on whitespace, then splits each word into vocabulary pieces.

    The words in a batch are deduplicated and processed together as one array of piece indices.
    """

    def __init__(
        self, vocabulary: Mapping[str, int], merge_ranks: Mapping[tuple[str, str], int]
    ):
        missing = [piece for piece in SPECIAL_PIECES if piece not in vocabulary]
        if missing:
            raise ModelError(f"the vocabulary lacks {', '.join(missing)}")
        self.vocabulary = vocabulary
        self.merge_ranks = merge_ranks
        self.start_id, self.end_id, self.pad_id, self.unknown_id = map(
            vocabulary.get, SPECIAL_PIECES
        )

        # Merge rules may use out-of-vocabulary intermediate pieces. The last index is reserved for unknown pieces.
        rules = [
            (left, right, left + right)
            for left, right in sorted(merge_ranks, key=merge_ranks.get)
        ]
        piece_to_index = {
            piece: index for index, piece in enumerate(set(vocabulary).union(*rules))
        }
        self._token_ids = np.array(
            [
                *(vocabulary.get(piece, self.unknown_id) for piece in piece_to_index),
                self.unknown_id,
            ]
        )
        self._pairs = _pack_keys(
            (piece_to_index[left], piece_to_index[right]) for left, right, _ in rules
        )
        self._results = np.array(
            [piece_to_index[merged] for _, _, merged in rules], np.int64
        )
        self._seams = _pack_keys(
            {
                (ord(left[-1]), ord(right[0]))
                for left, right, _ in rules
                if left and right
            }
        )

        char_pieces = [
            piece for piece in piece_to_index if len(piece.removesuffix(WORD_END)) == 1
        ]
        self._singles = _pack_keys(
            (ord(piece[0]), piece.endswith(WORD_END)) for piece in char_pieces
        )
        self._single_numbers = np.array(
            [*map(piece_to_index.get, char_pieces), len(piece_to_index)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return all token ids for each text, excluding the start and end tokens."""
        words = split_at_whitespace(texts)
        word_tokens = self.encode_words(words.values)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(words.offsets), word_tokens.values
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        distinct = words.dictionary_encode()
        code_points, word_indices = _code_points(distinct.dictionary)
        is_word_end = np.diff(word_indices, append=-1) != 0
        pieces = self._single_numbers[
            _lookup_indices(_pack_key(code_points, is_word_end), self._singles)
        ]
        # No rule merges across most code point pairs, so even very long words split into short segments.
        is_unmergeable = _lookup_indices(
            _pack_key(code_points, np.roll(code_points, -1)), self._seams
        ) == len(self._seams)
        self._join_neighbours(
            pieces, stretch_of=np.roll(is_word_end | is_unmergeable, 1).cumsum()
        )

        remaining = pieces != _MERGED_SENTINEL
        ends = np.bincount(
            word_indices[remaining], minlength=len(distinct.dictionary)
        ).cumsum()
        return pa.ListArray.from_arrays(
            np.append(0, ends), self._token_ids[pieces[remaining]]
        ).take(distinct.indices)

    def _join_neighbours(self, pieces: np.ndarray, stretch_of: np.ndarray) -> None:
        """Apply the highest-priority matching merge rule in each segment until no rule matches.

        ``stretch_of`` holds the segment id of each piece. Modifies ``pieces`` in place.
        """
        no_rule = len(self._pairs)
        active = np.arange(len(pieces))
        while len(active):
            current = pieces[active]
            starts = np.flatnonzero(np.diff(stretch_of[active], prepend=-1))
            ranks = _lookup_indices(
                _pack_key(current, np.roll(current, -1)), self._pairs
            )
            ranks[starts - 1] = no_rule
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(active))
            )
            pending = min_ranks < no_rule
            merge_indices = _drop_overlaps(
                np.flatnonzero(pending & (ranks == min_ranks))
            )
            pieces[active[merge_indices]], pieces[active[merge_indices + 1]] = (
                self._results[ranks[merge_indices]],
                _MERGED_SENTINEL,
            )
            pending[merge_indices + 1] = False
            active = active[pending]


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, and the word index of each code point."""
    text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
    )[0].as_py()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    return code_points, np.repeat(np.arange(len(words)), pc.utf8_length(words))


def _pack_key(high, low):
    """Pack two integers into one 64-bit key, element-wise for arrays."""
    return high << 32 | low


def _pack_keys(pairs: Iterable[tuple[int, int]]) -> pa.Array:
    return pa.array([_pack_key(*pair) for pair in pairs], pa.int64())


def _lookup_indices(keys: np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each key in ``value_set``, or ``len(value_set)`` if it is not found."""
    return np.array(pc.index_in(keys, value_set).fill_null(len(value_set)))


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first, so merges do not overlap."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
