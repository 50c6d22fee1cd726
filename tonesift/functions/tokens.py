"""Build fixed-length model inputs from arrays of token IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    concat,
    lit,
    size,
    when,
)

# The model's input sequence length, and the number of positions reserved for the start and end tokens.
INPUT_WIDTH = 256
NUM_SPECIAL_TOKENS = 2


def input_ids(
    token_ids: Column, start_id: int, end_id: int, pad_id: int, width: int = INPUT_WIDTH
) -> Column:
    """Truncate the tokens to fit, add the start and end tokens, and pad to ``width``."""
    truncated_ids = F.slice(token_ids, 1, width - NUM_SPECIAL_TOKENS)
    padding = array_repeat(lit(pad_id), width - unpadded_length(size(token_ids), width))
    return concat(array(lit(start_id)), truncated_ids, array(lit(end_id)), padding)


def attention_mask(n_tokens: Column, width: int = INPUT_WIDTH) -> Column:
    """Build a mask of length ``width``: 1 up to and including the end token, then 0 for padding."""
    sequence_length = unpadded_length(n_tokens, width)
    return concat(
        array_repeat(lit(1), sequence_length),
        array_repeat(lit(0), width - sequence_length),
    )


def unpadded_length(n_tokens: Column, width: int = INPUT_WIDTH) -> Column:
    """Return the number of non-padding positions in a model input."""
    return when(is_truncated(n_tokens, width), width).otherwise(
        n_tokens + NUM_SPECIAL_TOKENS
    )


def is_truncated(n_tokens: Column, width: int = INPUT_WIDTH) -> Column:
    return n_tokens > width - NUM_SPECIAL_TOKENS


def count_token(token_ids: Column, token_id: int) -> Column:
    return size(token_ids) - size(array_remove(token_ids, token_id))
