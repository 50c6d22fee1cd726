"""Exact substring deduplication, with one FM-index per shard.

Querying every shard with every document would cost O(documents * shards), so text is sharded by content:

1. Each window of words is assigned an anchor (minimizer), the minimum hash of its short n-grams. Identical
   windows have the same anchor, and consecutive windows that share an anchor form a passage.
2. A passage whose anchor occurs nowhere else cannot contain a duplicate. The rest are partitioned by anchor,
   with identical passages collapsed into a single row.
3. Each shard indexes its passages and queries the index with them. Their matching statistics give
   the duplicate spans. Hashes are used only for routing; the index compares the actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    decode,
    encode,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from tonesift.llm.batches import prepare_workers, iter_text_slices, utf8, rebatch_by_key
from tonesift.llm.fm_index import END, FMIndex
from tonesift.llm.frames import (
    explode_salts,
    compute_salt,
    salt_bitmask,
    unwrap_rows,
    with_group_total,
    wrap_rows,
)
from tonesift.llm.words import WordBatch, mix64
from tonesift.sources.scratch import Store, materialize, workspace

WINDOW_WORDS = 35

# Target bytes of text per index. If an anchor's distinct passages exceed this, they are split into single windows.
SHARD_BYTES = 2**21

_MAX_PASSAGE_WINDOWS = 64
_OWNER_SCHEMA = "owner struct<doc_id: long, content: long>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that also occurs at another position.

    Duplicates are detected on the input, within and across documents, and all occurrences are removed. Each
    word is removed with its trailing whitespace; the rest of the text is unchanged. Adds ``n_removed`` and
    ``removed``, the zero-based word spans from ``first`` (inclusive) to ``stop`` (exclusive).

    All rows and columns are preserved. Null texts and texts shorter than the window are unchanged.
    Duplicate rows match each other, so words are removed from all of them. Ids may be null or non-unique.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    prepare_workers(docs.sparkSession)
    doc_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("content")
    )
    texts = docs.select(doc_key.alias("owner"), utf8("text").alias("text"))
    with workspace(docs.sparkSession, "substrings") as store:
        spans = _find_duplicate_spans(
            _find_candidate_passages(texts, window, store), window, store
        )
        removed = materialize(_merged(spans), "repeats")

    rows = wrap_rows(docs, owner=doc_key).join(removed, "owner", "left")
    text = col("row")["text"]
    deduped = arrow_udf(_remove_spans, "binary").asNondeterministic()(
        utf8(when(isnotnull("removed"), text)), "removed"
    )
    spans = coalesce("removed", array())
    return unwrap_rows(
        rows,
        text=coalesce(deduped.cast("string"), text),
        n_removed=aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["first"],
        ),
        removed=spans,
    )


def _find_candidate_passages(texts: DataFrame, window: int, store: Store) -> DataFrame:
    """Return ``owner, start, anchor, passage, copies`` for passages whose anchor occurs at more than one position."""
    with workspace(texts.sparkSession, "anchors") as temp_store:
        schema = f"{_OWNER_SCHEMA}, start int, n_windows int, anchor long, n_places int"
        runs = temp_store(texts.mapInArrow(partial(_find_anchor_runs, window), schema))
        candidate_runs = with_group_total(
            runs,
            "anchor",
            compute_salt("owner", "start"),
            "in_corpus",
            F.sum("n_places"),
            col("in_corpus") > 1,
        )
        run = struct("start", "n_windows", "anchor")
        runs_by_doc = temp_store(
            candidate_runs.groupBy("owner").agg(
                sort_array(collect_set(run)).alias("runs")
            )
        )
        schema = f"{_OWNER_SCHEMA}, start int, anchor long, passage binary"
        passages = texts.join(runs_by_doc, "owner").mapInArrow(
            partial(_extract_passages, window), schema
        )
        return store(passages).withColumn("copies", lit(1))


def _find_duplicate_spans(
    passages: DataFrame, window: int, store: Store, divisible: bool = True
) -> DataFrame:
    """Return ``owner, first, stop`` for spans in ``passages`` of ``window`` or more words that occur at least twice."""
    digest = unhex(sha2("passage", 256)).alias("digest")
    occurrences = passages.withColumn("salt", compute_salt("owner", "start"))
    agg_exprs = F.sum("copies").alias("copies"), salt_bitmask("salt").alias("salts")
    aggregated = occurrences.groupBy("anchor", "passage").agg(*agg_exprs)
    distinct = store(aggregated).select(
        struct(digest, "salts").alias("owner"), "anchor", "passage", "copies"
    )

    anchor_bytes = F.sum(length("passage"))
    is_oversized = col("load") > SHARD_BYTES
    if (
        divisible
        and distinct.groupBy("anchor")
        .agg(anchor_bytes.alias("load"))
        .filter(is_oversized)
        .count()
    ):
        with_sizes = store(
            with_group_total(
                distinct, "anchor", compute_salt("passage"), "load", anchor_bytes
            )
        )
        window_matches = _find_duplicate_spans(
            _explode_windows(with_sizes.filter(is_oversized), window),
            window,
            store,
            divisible=False,
        )
        matches = _search_shards(with_sizes.filter(~is_oversized), window).unionByName(
            window_matches
        )
    else:
        matches = _search_shards(distinct, window)

    salted_matches = matches.select(
        "owner.digest", explode_salts("owner.salts").alias("salt"), "first", "stop"
    )
    joined = occurrences.select("owner", "start", digest, "salt").join(
        salted_matches, ["digest", "salt"]
    )
    return joined.select(
        "owner",
        *((col("start") + col(bound)).alias(bound) for bound in ("first", "stop")),
    )


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    """Emit each window as a passage anchored on its full hash, so only identical windows still share an anchor."""
    words = passages.withColumn("words", split(decode("passage", "ISO-8859-1"), " "))
    starts = words.withColumn(
        "start", explode(sequence(lit(0), size("words") - window))
    )
    passage = encode(
        array_join(F.slice("words", col("start") + 1, window), " "), "ISO-8859-1"
    )
    return starts.select(
        "owner",
        "start",
        xxhash64(passage).alias("anchor"),
        passage.alias("passage"),
        "copies",
    )


def _search_shards(distinct_passages: DataFrame, window: int) -> DataFrame:
    schema = "owner struct<digest: binary, salts: long>, first int, stop int"
    by_anchor = distinct_passages.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        partial(_find_long_matches, window, SHARD_BYTES), schema
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted array per document, returning ``owner, removed``."""
    window_spec = Window.partitionBy("owner").orderBy("first", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn("after_gap", col("first") > prev_max_stop)
    span_groups = flagged.withColumn(
        "stretch", count_if("after_gap").over(window_spec)
    ).groupBy("owner", "stretch")
    merged = span_groups.agg(
        struct(F.min("first").alias("first"), F.max("stop").alias("stop")).alias("span")
    )
    return merged.groupBy("owner").agg(
        sort_array(collect_list("span")).alias("removed")
    )


def _find_anchor_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor, with the number of distinct anchor positions in each."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = WordBatch(texts)
            text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
            windows = np.flatnonzero(
                np.arange(len(text_indices)) + window <= words.bounds[text_indices + 1]
            )
            if not windows.size:
                continue
            anchors, positions = (
                values[windows] for values in _select_anchors(words.hashes(), window)
            )
            starts = windows - words.bounds[text_indices[windows]]
            run_starts = np.flatnonzero(
                (starts == 0) | (anchors != np.roll(anchors, 1))
            )
            offset_in_run = np.arange(len(windows)) - np.repeat(
                run_starts, np.diff(run_starts, append=len(windows))
            )
            run_starts = np.flatnonzero(offset_in_run % _MAX_PASSAGE_WINDOWS == 0)
            is_new_position = np.diff(positions, prepend=-1) != 0
            is_new_position[run_starts] = True
            runs = {
                "owner": batch["owner"][rows].take(text_indices[windows[run_starts]]),
                "start": starts[run_starts].astype(np.int32),
                "n_windows": np.diff(run_starts, append=len(windows)).astype(np.int32),
                "anchor": anchors[run_starts].view(np.int64),
                "n_places": np.add.reduceat(
                    is_new_position, run_starts, dtype=np.int32
                ),
            }
            yield pa.record_batch(runs)


def _select_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's minimizer, using n-grams a third of the window length."""
    ngram_size = (window + 2) // 3
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for step in range(ngram_size):
        ngram_hashes = (
            ngram_hashes * 0x9E3779B97F4A7C15
            + word_hashes[step : step + len(ngram_hashes)]
        )
    ngram_hashes = mix64(ngram_hashes)
    minima = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, window - ngram_size + 1 - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    positions = (minima & 0xFFFFFFFF).view(np.int64)
    return ngram_hashes[positions], positions


def _extract_passages(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            runs, words = batch["runs"][rows].flatten(), [
                text.split() for text in texts
            ]
            text_indices = np.repeat(
                np.arange(len(texts)), pc.list_value_length(batch["runs"][rows])
            )
            starts = runs.field("start").to_numpy()
            spans = zip(
                text_indices.tolist(),
                starts.tolist(),
                (starts + runs.field("n_windows") + window - 1).tolist(),
            )
            passages = pa.array(
                [b" ".join(words[i][start:stop]) for i, start, stop in spans],
                pa.binary(),
            )
            doc_keys = batch["owner"][rows].take(text_indices)
            anchors = runs.field("anchor")
            yield pa.record_batch(
                {
                    "owner": doc_keys,
                    "start": starts,
                    "anchor": anchors,
                    "passage": passages,
                }
            )


def _find_long_matches(
    window: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(
        batches,
        "anchor",
        lambda rows: np.array(pc.binary_length(rows["passage"])),
        shard_bytes,
    ):
        words = pc.split_pattern(shard["passage"].combine_chunks(), " ")
        offsets = words.offsets.to_numpy()
        symbols = np.insert(
            words.flatten().dictionary_encode().indices.to_numpy() + 1, offsets[1:], END
        )
        # A passage with multiple copies is indexed only once, so its self-match counts as a duplicate.
        match_lengths = FMIndex(symbols).matching_statistics(
            symbols, np.where(shard["copies"].to_numpy() > 1, 1, 2)
        )
        positions = np.flatnonzero(
            (match_lengths >= window) & (np.roll(match_lengths, 1) <= match_lengths)
        )
        passage_starts = offsets + np.arange(len(offsets))
        passage_indices = np.searchsorted(passage_starts, positions, side="right") - 1
        starts = (positions - passage_starts[passage_indices]).astype(np.int32)
        passage_keys = shard["owner"].combine_chunks().take(passage_indices)
        yield pa.record_batch(
            {
                "owner": passage_keys,
                "first": starts,
                "stop": starts + match_lengths[positions],
            }
        )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, returning null for texts with no spans."""

    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        word_offsets = np.r_[WordBatch([text]).starts - 1, len(text)]
        boundaries = [
            0,
            *(
                word_offsets[span[bound]]
                for span in spans
                for bound in ("first", "stop")
            ),
            len(text),
        ]
        return b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )

    pairs = zip(texts.to_pylist(), removed.to_pylist())
    return pa.array(
        [remove_from_text(text, spans) if spans else None for text, spans in pairs],
        pa.binary(),
    )
