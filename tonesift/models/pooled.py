"""The classifier stored in a release: mean-pooled token embeddings, a tanh layer and a linear output layer."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonesift.functions.tokens import NUM_SPECIAL_TOKENS, INPUT_WIDTH
from tonesift.models.base import ModelError, TextModel
from tonesift.models.subwords import SubwordTokenizer


@dataclass(frozen=True, eq=False)
class Layer:
    """A fully connected layer; ``weights`` has one row per output."""

    weights: np.ndarray
    bias: np.ndarray

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        # Matrix multiplication sums in a batch-dependent order. Accumulate in a fixed order instead,
        # so identical texts get bitwise-identical scores regardless of the rest of the batch.
        outputs = np.repeat(self.bias[:, None], len(inputs), axis=1)
        for weights, values in zip(self.weights.T, inputs.T):
            outputs += np.outer(weights, values)
        return outputs.T


@dataclass(frozen=True, eq=False)
class PooledModel(TextModel):
    """A mean-pooling classifier from a release. ``embeddings`` has one row per entry of ``token_ids``."""

    name: str
    live_from: datetime
    tokenizer: SubwordTokenizer
    token_ids: np.ndarray
    embeddings: np.ndarray
    dense: Layer
    output: Layer
    width: int = INPUT_WIDTH

    def __post_init__(self):
        n_inputs = self.embeddings.shape[1]
        n_hidden = len(self.dense.bias)
        expected = {
            "dense_weights": (self.dense.weights, (n_hidden, n_inputs)),
            "out_weights": (self.output.weights, (2, n_hidden)),
            "out_bias": (self.output.bias, (2,)),
        }
        for param_name, (values, shape) in expected.items():
            if values.shape != shape:
                raise ModelError(
                    f"{param_name} of model {self.name} has shape {values.shape}, not {shape}"
                )
        if not np.isin(list(self.tokenizer.vocabulary.values()), self.token_ids).all():
            raise ModelError(f"model {self.name} lacks an embedding for some tokens")

    def logits(self, tokens: pa.ListArray) -> np.ndarray:
        return self.output(self.hidden(tokens))

    def hidden(self, tokens: pa.ListArray) -> np.ndarray:
        """Return the hidden layer activations for each text."""
        return np.tanh(self.dense(self.pooled(tokens)))

    def pooled(self, tokens: pa.ListArray) -> np.ndarray:
        """Return each text's mean embedding after truncation, including the start and end tokens."""
        starts, ends = _list_bounds(tokens)
        truncated_ends = np.minimum(ends, starts + self.width - NUM_SPECIAL_TOKENS)
        return self._framed_mean(
            self._sums(tokens.values, starts, truncated_ends), truncated_ends - starts
        )

    def logits_without_each_word(self, words: pa.ListArray) -> np.ndarray:
        """Return leave-one-out logits: for each word of each text, the text's logits with that word removed.

        Pooling is additive, so variants need no re-tokenization: subtract the word's embeddings from
        the text's sum, then add those of the previously truncated tokens that now fit in the input.
        """
        tokens = self.tokenizer.encode_words(words.flatten())
        word_starts, word_ends = _list_bounds(tokens)
        n_words = words.value_lengths().to_numpy()
        text_offsets = tokens.offsets.to_numpy()[
            np.concatenate([[0], np.cumsum(n_words)])
        ]
        starts, ends = text_offsets[:-1], text_offsets[1:]
        truncated_ends = np.minimum(ends, starts + self.width - NUM_SPECIAL_TOKENS)
        text_sums = np.repeat(
            self._sums(tokens.values, starts, truncated_ends), n_words, axis=0
        )
        starts, ends, truncated_ends = (
            np.repeat(bound, n_words) for bound in (starts, ends, truncated_ends)
        )

        n_removed = np.maximum(np.minimum(word_ends, truncated_ends) - word_starts, 0)
        added_starts = np.maximum(word_ends, truncated_ends)
        n_added = np.minimum(n_removed, ends - added_starts)
        removed_sums = self._sums(tokens.values, word_starts, word_starts + n_removed)
        added_sums = self._sums(tokens.values, added_starts, added_starts + n_added)
        pooled = self._framed_mean(
            text_sums + (added_sums - removed_sums),
            truncated_ends - starts - n_removed + n_added,
        )
        return self.output(np.tanh(self.dense(pooled)))

    def _sums(self, ids: pa.Array, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sum the embeddings of ``ids[start:end]`` for each (start, end) pair."""
        lengths = ends - starts
        offsets = lengths.cumsum() - lengths
        non_empty = lengths > 0
        selected_ids = ids.take(
            np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
        )
        rows = (
            pc.index_in(selected_ids, pa.array(self.token_ids))
            .to_numpy()
            .astype(np.intp)
        )
        sums = np.zeros((self.embeddings.shape[1], len(lengths)))
        sums[:, non_empty] = [
            np.add.reduceat(values.take(rows), offsets[non_empty])
            for values in self.embeddings.T
        ]
        return sums.T

    def _framed_mean(self, sums: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        is_start_or_end = np.isin(
            self.token_ids, [self.tokenizer.start_id, self.tokenizer.end_id]
        )
        return (sums + self.embeddings[is_start_or_end].sum(axis=0)) / (
            n_tokens + NUM_SPECIAL_TOKENS
        )[:, None]


def _list_bounds(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each list in ``lists.values``."""
    offsets = lists.offsets.to_numpy()
    return offsets[:-1], offsets[1:]
