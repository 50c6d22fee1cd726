import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import read_parquet_rows, table, with_conflicting_columns
from tonesift.llm import packing, queries
from tonesift.llm.encoding import read_tokenizer_definition


def validate_sequence_lengths(segments, capacity: int) -> list[int]:
    """Assert that segments fit within ``capacity`` without gaps or overlaps, and return each sequence's token count."""
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40), min_size=1))
def test_packing_plan_assigns_each_rank_once_and_leaves_no_mergeable_sequences(
    histogram,
):
    placed_counts = Counter()
    sequence_lengths = defaultdict(int)
    for (
        length,
        first_rank,
        n_segments,
        first_sequence,
        offset,
        per_sequence,
    ) in packing.shortest_pack_first(histogram, 24):
        assert first_rank == placed_counts[length]
        placed_counts[length] += n_segments
        for i in range(n_segments):
            assert (
                sequence_lengths[first_sequence + i // per_sequence]
                == offset + i % per_sequence * length
            )
            sequence_lengths[first_sequence + i // per_sequence] += length
    assert placed_counts == histogram and max(sequence_lengths.values()) <= 24
    assert len(sequence_lengths) == 1 or sum(sorted(sequence_lengths.values())[:2]) > 24


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            packing.shortest_pack_first(
                {length: 10**12 // length for length in range(1, 513)}, 512
            )
        )
        < 100_000
    )


def test_segments_cover_each_token_once_with_little_padding(spark, corpus_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(queries.PACKING_TOKENIZER))
    docs = read_parquet_rows(corpus_dir, "documents")
    token_ids = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"] or "").ids, 2], "<u4")
        for doc in docs
    }
    segments = sorted(queries.packed_segments(spark, corpus_dir).collect())
    covered_tokens = Counter()
    for segment in segments:
        assert (segment.start, segment.doc_tokens) == (
            covered_tokens[segment.doc_id],
            len(token_ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )
        covered_tokens[segment.doc_id] += segment.length
    assert covered_tokens == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert np.mean(validate_sequence_lengths(segments, 4096)) > 0.97 * 4096


def test_skewed_lengths_pack_tightly_and_invalid_lengths_get_null_placement(spark):
    lengths = [10] * 3000 + [95, None, 0, 101]
    segments = table(
        spark,
        [(doc_id, 0, n) for doc_id, n in enumerate(lengths)],
        "doc_id long, start long, length long",
    )
    placements = sorted(packing.with_placements(segments, 100).collect())
    assert len(validate_sequence_lengths(placements[:-3], 100)) == 301
    assert [(segment.sequence_id, segment.offset) for segment in placements[-3:]] == [
        (None, None)
    ] * 3
    assert (
        sorted(packing.with_placements(segments.repartition(5), 100).collect())
        == placements
    )


def test_build_sequences_handles_duplicate_rows_null_ids_and_null_texts(spark):
    definition = read_tokenizer_definition(queries.PACKING_TOKENIZER)
    docs = with_conflicting_columns(
        table(spark, [(1, "a b c"), (1, "a b c"), (None, None)])
    )
    placements_df = packing.with_placements(
        packing.tokenize_and_split(docs, definition, 2, 12), 12
    )
    (sequence,) = packing.build_sequences(placements_df, 7, 12).collect()
    assert (sequence.n_tokens, sequence.offsets) == (9, [0, 4, 8])
    token_ids = [*Tokenizer.from_str(definition).encode("a b c").ids, 2]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *token_ids,
        *token_ids,
        2,
        7,
        7,
        7,
    ]


def test_power_of_two_lengths_are_not_padded_and_unplaced_segments_are_excluded(spark):
    rows = [(length, 0, length, b"\1\0\0\0" * length) for length in (7, 8, 11)]
    placements_df = packing.with_placements(
        table(spark, rows, "doc_id long, start long, length long, ids binary"), 10
    )
    actual = {
        row.n_tokens: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.build_sequences(placements_df, 0, 10).collect()
    }
    assert actual == {7: [1] * 7 + [0] * 3, 8: [1] * 8}
