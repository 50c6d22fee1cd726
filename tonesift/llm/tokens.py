"""Exact token counts and token ids for texts of any length.

A tokenizer uses hundreds of bytes of memory per token, so long texts are encoded in overlapping
chunks, which are merged where their tokenizations provably align (``Encoder.in_chunks``).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tonesift.llm.batches import map_text_slices
from tonesift.llm.encoding import encoder_for

_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class ChunkingConfig:
    """Texts over ``huge`` bytes are encoded ``chunk`` characters at a time, overlapping by at least ``overlap``."""

    huge: int = 2**14
    chunk: int = 2**14
    overlap: int = 256

    def __post_init__(self):
        if not 0 < 2 * self.overlap <= self.chunk:
            raise ValueError("the overlap must be positive, and half a chunk at most")


def with_token_counts(
    docs: DataFrame, definition: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add ``n_tokens``, the token count under the tokenizer ``definition``, with no added tokens or truncation.

    Null or empty text has 0 tokens, and invalid UTF-8 is treated as U+FFFD. Rows are processed independently,
    with no shuffle, so duplicate rows get the same count and other columns may have any type.
    """
    count = _map_token_ids(
        docs.sparkSession,
        definition,
        chunking,
        lambda chunks: sum(map(len, chunks)),
        pa.int64(),
    )
    return docs.withColumn("n_tokens", count)


def token_id_segments(
    spark: SparkSession,
    definition: str,
    end_id: int,
    length: int,
    chunking: ChunkingConfig,
) -> Column:
    """Tokenize ``text``, append ``end_id`` and split into segments of up to ``length`` little-endian uint32 ids."""

    def split_into_segments(chunks: Iterable[Sequence[int]]) -> list[bytes]:
        ids = np.concatenate(
            [*(np.asarray(chunk, "<u4") for chunk in chunks), np.array([end_id], "<u4")]
        )
        return [
            ids[start : start + length].tobytes()
            for start in range(0, len(ids), length)
        ]

    return _map_token_ids(
        spark, definition, chunking, split_into_segments, pa.list_(pa.binary())
    )


def _map_token_ids(
    spark: SparkSession,
    definition: str,
    chunking: ChunkingConfig,
    func: Callable,
    return_type: pa.DataType,
) -> Column:
    """Tokenize ``text`` and apply ``func`` to each row's token ids, passed as one or more chunks."""

    def process_batch(texts: list[bytes]) -> Iterator:
        encoder = encoder_for(definition)
        short_encodings = iter(
            encoder.whole([text for text in texts if len(text) <= chunking.huge])
        )
        for text in texts:
            if len(text) <= chunking.huge:
                yield func([next(short_encodings)])
            else:
                yield func(
                    encoder.in_chunks(
                        text.decode(errors="replace"), chunking.chunk, chunking.overlap
                    )
                )

    return map_text_slices(spark, "text", process_batch, return_type, _SLICE_BYTES)
