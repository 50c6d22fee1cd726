"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints are within Hamming distance d only if some variant is within ceil(d / 2) of both. Each
distinct fingerprint emits all such variants, and fingerprints that share one are linked. Variants are
bucketed by their leading bits: each (fingerprint, bucket) pair is shuffled as a single row and expanded
into its variants after the shuffle. At d = 4 that is 137 rows for 2,081 variants.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tonesift.llm import components
from tonesift.llm.batches import map_text_slices, rebatch_by_key
from tonesift.llm.frames import (
    explode_salts,
    compute_salt,
    salt_bitmask,
    unwrap_rows,
    with_group_total,
    wrap_rows,
)
from tonesift.llm.words import run_starts
from tonesift.operators.groups import top_per_group
from tonesift.sources.scratch import Store, materialize, workspace

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 4, 4, 42

# Buckets that would exceed this many variants are split on a longer bit prefix.
MAX_BUCKET_VARIANTS = 2**20

_ROUTING_BITS = 16
_VARIANTS_AT_ONCE = 2**18
_SHINGLES_AT_ONCE = 2**15

# A fingerprint is tiny but emits over a hundred rows, so these tasks cannot be sized by bytes.
_FINGERPRINTS_PER_TASK = 2**17


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's shingles, after
    ASCII lowercasing. A text shorter than a shingle is treated as one shingle. Null or blank text has
    fingerprint 0 and is matched like any other. Fingerprints within Hamming distance ``max_distance`` are
    linked, and each connected component is identified by its smallest id. Duplicate rows and rows with null
    ids are preserved; a component with only null ids gets a null id. Other columns are ignored.
    """
    clustered = _assign_components(docs, col("doc_id"), shingle_words, max_distance)
    return clustered.select(
        col("member").alias("doc_id"), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by the text hash, then the row hash.
    """
    member = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )
    clustered = _assign_components(docs, member, shingle_words, max_distance)
    canonical = clustered.filter(col("member") == col("first")).select("member")
    # Match the stored type so the join key needs no cast and the join can reuse the window's shuffle.
    rows = wrap_rows(docs, member=member.cast(canonical.schema["member"].dataType))
    tie_break = xxhash64(to_json(col("row").withField("text", lit(""))))
    return unwrap_rows(
        top_per_group(rows, ["member"], [tie_break], 1).join(
            canonical, "member", "left_semi"
        )
    )


def fingerprint_roots(
    fingerprints: DataFrame, max_distance: int, store: Store
) -> DataFrame:
    """Map distinct ``fingerprints`` to their component's minimum as ``node, root``, omitting the roots themselves."""
    radius = math.ceil(max_distance / 2)
    n_tasks = (
        fingerprints.sparkSession.sparkContext.defaultParallelism
        + fingerprints.count() // _FINGERPRINTS_PER_TASK
    )
    bucketed = reduce(
        DataFrame.union,
        _bucket_variants(fingerprints.repartition(n_tasks), radius, store),
    )
    by_bucket = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    return components.find_component_roots(
        by_bucket.mapInArrow(
            partial(_generate_edges, max_distance), "node long, root long"
        ),
        store,
    )


def _assign_components(
    docs: DataFrame, member: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``member, fingerprint, first``, where ``first`` is the smallest member of the connected component."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and the distance cannot be negative")
    spark = docs.sparkSession
    fingerprint = map_text_slices(
        spark,
        "text",
        lambda texts: [_compute_simhash(t, shingle_words) for t in texts],
        pa.int64(),
    )
    with workspace(spark, "simhash") as store:
        members = store(
            docs.select(member.alias("member"), fingerprint.alias("fingerprint"))
        )
        members = members.withColumn("salt", compute_salt("member"))
        agg_exprs = F.min("member").alias("own"), salt_bitmask("salt").alias("salts")
        distinct = store(members.groupBy("fingerprint").agg(*agg_exprs))
        roots = fingerprint_roots(
            distinct.select("fingerprint"), max_distance, store
        ).toDF("fingerprint", "root")
        with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        labelled = with_group_total(
            with_roots, "root", compute_salt("fingerprint"), "first", F.min("own")
        )
        salted_labels = labelled.select(
            "fingerprint", "first", explode_salts("salts").alias("salt")
        )
        return materialize(
            members.join(salted_labels, ["fingerprint", "salt"]).drop("salt"),
            "near-duplicates",
        )


def _compute_simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(width, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _bucket_variants(
    fingerprints: DataFrame, radius: int, store: Store
) -> Iterator[DataFrame]:
    """Yield ``fingerprint, bucket, open_bits`` DataFrames; each row represents the variants with prefix ``bucket``.

    Oversized buckets are split repeatedly, if necessary down to a single variant, which only fingerprints in
    its Hamming ball can emit. This bounds bucket size regardless of corpus or near-duplicate cluster size.
    """
    masks = lit(_flip_masks(_ROUTING_BITS, radius).astype(np.int64))
    flips_left = radius - bit_count(col("variant").bitwiseXOR(col("fingerprint")))
    rows = fingerprints.select("fingerprint", col("fingerprint").alias("variant"))
    for open_bits in range(64 - _ROUTING_BITS, -1, -_ROUTING_BITS):
        allowed_masks = F.slice(
            masks,
            1,
            lit(_hamming_ball_sizes(_ROUTING_BITS, radius))[flips_left].cast("int"),
        )
        rows = (
            rows.select("fingerprint", "variant", explode(allowed_masks).alias("mask"))
            .withColumn(
                "variant", col("variant").bitwiseXOR(shiftleft("mask", open_bits))
            )
            .withColumns(
                {
                    "bucket": shiftrightunsigned("variant", open_bits),
                    "open_bits": lit(open_bits),
                }
            )
        )
        bucket_size = F.sum(lit(_hamming_ball_sizes(open_bits, radius))[flips_left])
        is_oversized = col("load") > MAX_BUCKET_VARIANTS
        if (
            open_bits == 0
            or rows.groupBy("bucket")
            .agg(bucket_size.alias("load"))
            .filter(is_oversized)
            .count()
            == 0
        ):
            yield rows.select("fingerprint", "bucket", "open_bits")
            return
        rows = store(
            with_group_total(
                rows.drop("mask"),
                "bucket",
                compute_salt("fingerprint"),
                "load",
                bucket_size,
            )
        )
        yield rows.filter(~is_oversized).select("fingerprint", "bucket", "open_bits")
        rows = rows.filter(is_oversized)


def _generate_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link fingerprints that share a variant to the one nearest that variant, avoiding an all-pairs comparison.

    Any pair within ``max_distance`` shares a variant whose nearest fingerprint is within that distance of both.
    """
    radius = math.ceil(max_distance / 2)
    ball_sizes = np.array(
        [_hamming_ball_sizes(open_bits, radius) for open_bits in range(64)]
    )
    for batch in rebatch_by_key(
        batches,
        "bucket",
        lambda rows: ball_sizes[_base_variants(rows, radius)[2:]],
        _VARIANTS_AT_ONCE,
    ):
        variants, fingerprints = _find_collisions(*_base_variants(batch, radius))
        order = np.lexsort(
            (fingerprints, np.bitwise_count(variants ^ fingerprints), variants)
        )
        variants = variants[order]
        fingerprints = fingerprints[order]
        group_starts = run_starts(variants)
        nearest = np.repeat(
            fingerprints[group_starts], np.diff(group_starts, append=len(fingerprints))
        )
        is_match = np.bitwise_count(nearest ^ fingerprints) <= max_distance
        if is_match.any():
            edges = components.spanning_edges(
                fingerprints[is_match].view(np.int64), nearest[is_match].view(np.int64)
            )
            yield pa.record_batch(list(edges), ["node", "root"])


def _base_variants(
    rows: pa.Table, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's fingerprint, nearest variant in the bucket, suffix length in bits and remaining bit flips."""
    fingerprints, buckets, open_bits = (
        column.to_numpy().astype(np.uint64) for column in rows.columns
    )
    prefix_diff = (fingerprints >> open_bits ^ buckets) << open_bits
    return (
        fingerprints,
        fingerprints ^ prefix_diff,
        open_bits,
        radius - np.bitwise_count(prefix_diff),
    )


def _find_collisions(
    fingerprints: np.ndarray,
    base_variants: np.ndarray,
    open_bits: np.ndarray,
    flips_left: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return every occurrence of a variant emitted more than once, along with its source fingerprint."""
    variants, sources = [], []
    for n_bits in np.unique(open_bits).tolist():
        for n_flips in np.unique(flips_left).tolist():
            selected = (open_bits == n_bits) & (flips_left == n_flips)
            masks = _flip_masks(n_bits, n_flips)
            variants.append((base_variants[selected, None] ^ masks).ravel())
            sources.append(np.repeat(fingerprints[selected], len(masks)))
    variants = np.concatenate(variants)
    sources = np.concatenate(sources)
    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    colliding = order[np.r_[equals_next, False] | np.r_[False, equals_next]]
    return variants[colliding], sources[colliding]


@cache
def _flip_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return all masks with up to ``radius`` of the lowest ``n_bits`` set, in ascending popcount order."""
    bit_positions = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(n_bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )


def _hamming_ball_sizes(n_bits: int, radius: int) -> np.ndarray:
    """Return the number of masks ``_flip_masks`` produces for each radius from 0 to ``radius``."""
    return np.cumsum([math.comb(n_bits, count) for count in range(radius + 1)])
