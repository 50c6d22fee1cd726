"""A linear bag-of-words classifier compatible with the scoring operators."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonesift.functions.text import WHITESPACE
from tonesift.models.base import TextModel, split_at_whitespace


@dataclass(frozen=True, eq=False)
class WordTokenizer:
    """Cleans text and encodes each word as its index in ``words``.

    Cleaning keeps ASCII letters, whitespace and ``letters``. Out-of-vocabulary words map to ``len(words)``.
    """

    words: pa.Array
    letters: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        alphabet = "".join(
            rf"\x{{{ord(char):X}}}"
            for char in string.ascii_letters + WHITESPACE + self.letters
        )
        words = split_at_whitespace(
            pc.replace_substring_regex(texts, f"[^{alphabet}]", "")
        )
        return pa.ListArray.from_arrays(
            words.offsets,
            pc.index_in(words.values, self.words).fill_null(len(self.words)),
        )


@dataclass(frozen=True, eq=False)
class WordSumModel(TextModel):
    """Computes the class 1 logit as ``prior`` plus the ``weights`` of in-vocabulary words, without truncation."""

    name: str
    tokenizer: WordTokenizer
    weights: np.ndarray
    prior: float
    width: int = 2**31 - 1

    def logits(self, tokens: pa.ListArray) -> np.ndarray:
        token_weights = np.append(self.weights, 0.0)[tokens.flatten()]
        weight_sums = np.bincount(
            tokens.value_parent_indices(), token_weights, len(tokens)
        )
        return np.column_stack([np.zeros(len(tokens)), weight_sums + self.prior])
