"""Model interfaces required by the scoring operators."""

from abc import ABC, abstractmethod
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonesift.functions.text import WHITESPACE


class ModelError(ValueError):
    """Raised when a model's files or tables are missing, too large or inconsistent."""


class Tokenizer(Protocol):
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return all token ids for each text, excluding the start and end tokens."""


class NetworkTokenizer(Tokenizer, Protocol):
    """A tokenizer that also exposes the start, end and padding token ids for a network's input."""

    start_id: int
    end_id: int
    pad_id: int


class TextModel(ABC):
    """A binary text classifier that is serialized to the executors for batch inference."""

    name: str
    tokenizer: Tokenizer
    width: int

    @abstractmethod
    def logits(self, tokens: pa.ListArray) -> np.ndarray:
        """Return the logits for each list of token ids, with shape (n_texts, 2)."""

    def check(self) -> None:
        """Run a smoke test so that a broken model fails the job instead of failing on every record."""
        shape = self.logits(self.tokenizer.encode(pa.array([" "]))).shape
        if shape != (1, 2):
            raise ModelError(
                f"model {self.name} gives logits of shape {shape} for one text"
            )


def split_at_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text into words. Leading, trailing or consecutive whitespace yields empty strings.

    Avoids Arrow's ``utf8_split_whitespace``, which reads past the end of the last text and, depending
    on the byte it finds there, leaves trailing whitespace in that text's last word.
    """
    other_whitespace = WHITESPACE.replace(" ", "")
    return pc.split_pattern(
        pc.replace_substring_regex(texts, f"[{other_whitespace}]", " "), " "
    )
