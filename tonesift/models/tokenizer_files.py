"""Load tokenizers from the files distributed with pretrained models."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa

from tonesift.models.base import ModelError, NetworkTokenizer
from tonesift.models.subwords import WORD_END, SubwordTokenizer

# Supported tokenizer file layouts, in order of preference.
TOKENIZER_LAYOUTS = (
    ("vocab.txt", "bpe.codes"),
    ("tokenizer.json",),
    ("tokenizer.model",),
)

# These four special pieces implicitly precede the entries in vocab.txt. The continuation marker
# is the suffix of a piece that does not end a word.
_IMPLICIT_SPECIAL_PIECES = ("<s>", "<pad>", "</s>", "<unk>")
_CONTINUATION_MARKER = "@@"


@dataclass(frozen=True)
class LibraryTokenizer:
    """Adapts a third-party batch encoder to the ``NetworkTokenizer`` protocol."""

    encode_batch: Callable[[list[str]], list[list[int]]]
    start_id: int
    end_id: int
    pad_id: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self.encode_batch(texts.to_pylist()), pa.list_(pa.int64()))


def open_tokenizer(paths: Mapping[str, str]) -> NetworkTokenizer:
    """Load a tokenizer from ``paths``, which maps the file names in ``TOKENIZER_LAYOUTS`` to local paths."""
    if "bpe.codes" in paths:
        return _from_codes(paths["vocab.txt"], paths["bpe.codes"])
    if "tokenizer.json" in paths:
        return _from_json(paths["tokenizer.json"])
    return _from_sentencepiece(paths["tokenizer.model"])


def _from_codes(vocab_path: str, codes_path: str) -> SubwordTokenizer:
    """Build a BPE tokenizer from "piece count" lines in id order and "left right count" lines in rank order."""
    vocab_entries = (fields[0] for fields in _fields(vocab_path))
    pieces = [
        (
            entry.removesuffix(_CONTINUATION_MARKER)
            if entry.endswith(_CONTINUATION_MARKER)
            else entry + WORD_END
        )
        for entry in vocab_entries
    ]
    return SubwordTokenizer(
        {
            piece: token_id
            for token_id, piece in enumerate([*_IMPLICIT_SPECIAL_PIECES, *pieces])
        },
        {
            (fields[0], fields[1]): rank
            for rank, fields in enumerate(_fields(codes_path))
        },
    )


def _from_json(path: str) -> LibraryTokenizer:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    special_ids = tokenizer.encode("").ids
    if len(special_ids) != 2:
        raise ModelError(
            "the tokenizer must put one start and one end token around a text"
        )
    pad_ids = [tokenizer.token_to_id(piece) for piece in ("<pad>", "[PAD]")]

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    return LibraryTokenizer(
        encode_batch,
        *special_ids,
        next((pad_id for pad_id in pad_ids if pad_id is not None), 0)
    )


def _from_sentencepiece(path: str) -> LibraryTokenizer:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=path, num_threads=1)
    return LibraryTokenizer(
        processor.encode,
        processor.bos_id(),
        processor.eos_id(),
        max(processor.pad_id(), 0),
    )


def _fields(path: str) -> list[list[str]]:
    return [
        line.split(" ")
        for line in Path(path).read_text(encoding="utf-8").split("\n")
        if line
    ]
