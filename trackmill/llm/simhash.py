"""Near-duplicate detection with SimHash, using Golay-code blocking keys for exact Hamming distance search.

Each fingerprint is split into three segments. If two fingerprints differ in at most 3 bits, then
either one segment matches and another differs in at most one bit, or each differs in exactly one
bit and therefore has a matching half. The blocking key for each case combines the matching bits
with a fuzzy Golay key of the segment that may differ. Fingerprints within that distance are thus
guaranteed to share a key of about 33 bits.
"""

import re
from collections.abc import Iterable
from functools import partial, reduce
from itertools import permutations, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trackmill.functions.sql import quoted
from trackmill.llm.components import (
    LINK_DDL,
    connected_components,
    local_connected_components,
)
from trackmill.llm.kernels.golay import fuzzy_keys
from trackmill.llm.tasks import (
    add_computed_columns,
    document_key,
    map_blocks,
    map_groups,
    spread,
    materialize_compressed,
    temp_column_name,
)
from trackmill.operators.skew import filter_by_keys, salted_join
from trackmill.workspace import releasing_tables

MAX_DISTANCE = 3
HASH_SEED = 42

# Buckets with more fingerprints than this are split further before pairwise comparison.
BUCKET_FINGERPRINTS = 2000

# Fingerprint segments, as (bit offset, width).
_SEGMENTS = ((0, 20), (20, 22), (42, 22))
# `free` is a mask of the bits that can still differ between fingerprints sharing a key.
_KEY_DDL = "key long, free long, fingerprint long"
_BLOCK_ROWS = 20_000
# Text is hashed in chunks that end on word boundaries, small enough for the counts to fit in 16 bits.
_STRETCH = re.compile(rb"(?s).{1,60000}\S*")


def add_simhash(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts with no words get fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> Iterable:
        contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return [
            np.frombuffer(
                b"".join(_simhash(content, shingle_words) for content in contents),
                "<i8",
            )
        ]

    return add_computed_columns(docs, fingerprint_batch, [text], "fingerprint long")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Cluster distinct `fingerprint` values, returning (node, root) for all but the smallest in each component."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}.")
    verify = partial(_verify_candidates, max_distance=max_distance)
    keyed = map_blocks(
        fingerprints.select("fingerprint"), _golay_keys, _KEY_DDL, _BLOCK_ROWS
    )
    edges = []
    while True:
        bucket_sizes = keyed.groupBy("key").count()
        hot_keys = materialize_compressed(
            bucket_sizes.filter(F.col("count") > BUCKET_FINGERPRINTS).select("key"),
            "crowded-keys",
        )
        small_buckets = filter_by_keys(keyed, hot_keys, "left_anti").drop("free")
        edges.append(map_groups(small_buckets, "key", verify, LINK_DDL, _BLOCK_ROWS))
        if hot_keys.isEmpty():
            return connected_components(reduce(DataFrame.union, edges))
        keyed = materialize_compressed(
            map_blocks(
                filter_by_keys(keyed, hot_keys),
                _refine_blocking_keys,
                _KEY_DDL,
                _BLOCK_ROWS,
            ),
            "finer-keys",
        )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are grouped transitively. Texts with no words
    form one group. Grouping depends only on the text, so a duplicate id can appear in several groups.
    `component_id` is null only if every id in the group is null. Long texts are hashed in full, other
    columns are ignored regardless of name, and empty input gives empty output.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text
    )
    return grouped.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `near_duplicate_groups`.

    Ties on id are broken deterministically by content, and exact duplicates are reduced to one
    row. All columns are preserved unchanged.
    """
    key_column = temp_column_name()
    rank_column = temp_column_name()
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text
    )
    canonical_keys = (
        grouped.filter("document = first.document")
        .select(F.col("document").alias(key_column))
        .distinct()
    )
    tiebreaker = F.to_json(
        F.struct(*(quoted(column) for column in docs.columns if column != text))
    )
    # Spark reduces duplicate rows to one per task before the shuffle for this window.
    ranked = docs.withColumn(key_column, document_key(id_column, text))
    ranked = ranked.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(key_column).orderBy(tiebreaker)),
    )
    return (
        ranked.filter(F.col(rank_column) == 1)
        .join(canonical_keys, key_column, "left_semi")
        .drop(key_column, rank_column)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_column: str, text: str
) -> DataFrame:
    """Return each row's id, document key and fingerprint, with its group's canonical document as `first`."""
    keyed = docs.select(
        F.col(text).alias("text"),
        F.col(id_column).alias("id"),
        document_key(id_column, text).alias("document"),
    )
    fingerprints = materialize_compressed(
        add_simhash(keyed, shingle_words).drop("text"), "fingerprints"
    )
    with releasing_tables():
        canonical_doc = F.min(
            F.struct(F.col("id").isNull().alias("unnamed"), "id", "document")
        ).alias("first")
        deduplicated = materialize_compressed(
            fingerprints.groupBy("fingerprint").agg(canonical_doc),
            "distinct-fingerprints",
        )
        roots = cluster_fingerprints(
            spread(deduplicated), max_distance
        ).withColumnRenamed("node", "fingerprint")
        with_roots = deduplicated.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        with_roots = materialize_compressed(with_roots, "rooted-fingerprints")
        canonical_by_root = with_roots.groupBy("root").agg(
            F.min("first").alias("first")
        )
        groups = materialize_compressed(
            salted_join(with_roots.drop("first"), canonical_by_root, ["root"]).drop(
                "root"
            ),
            "groups",
            keep=True,
        )
    return salted_join(fingerprints, groups, ["fingerprint"])


def _simhash(content: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _STRETCH.finditer(content):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(shingle_words)), strict=False),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED).to_bytes(8, "little")
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _bit_mask(offset: int, width: int) -> int:
    return (2**width - 1) << offset


def _blocking_schemes() -> list[tuple[tuple[int, int], int]]:
    """Return each blocking scheme as (segment that may differ by one bit, mask of bits that must match)."""
    half_masks = [
        [_bit_mask(offset + shift, width // 2) for shift in (0, width // 2)]
        for offset, width in _SEGMENTS[1:]
    ]
    half_match_schemes = [(_SEGMENTS[0], sum(masks)) for masks in product(*half_masks)]
    return [
        (fuzzy_segment, _bit_mask(*exact_segment))
        for fuzzy_segment, exact_segment in permutations(_SEGMENTS, 2)
    ] + half_match_schemes


def _golay_keys(block: pa.Table) -> Iterable:
    fingerprints = block["fingerprint"].to_numpy()
    results = []
    for scheme_id, ((offset, width), exact_mask) in enumerate(_blocking_schemes()):
        exact_mask = np.uint64(exact_mask).view(np.int64)
        segment_keys = fuzzy_keys(fingerprints >> offset & _bit_mask(0, width))
        rows, columns = np.nonzero(np.diff(segment_keys, axis=1, prepend=-1))
        keys = _hash_combine(
            segment_keys[rows, columns] << 8 | scheme_id,
            fingerprints[rows] & exact_mask,
        )
        results.append((keys, np.full(len(rows), ~exact_mask), fingerprints[rows]))
    return map(np.concatenate, zip(*results, strict=True))


def _refine_blocking_keys(block: pa.Table) -> Iterable:
    """Split the free bits round-robin into `MAX_DISTANCE + 1` bands, so near duplicates match on at least one.

    Each pass fixes a quarter of the free bits, which eventually bounds the distinct fingerprints per key.
    """
    keys, free_bits, fingerprints = (
        block[name].to_numpy() for name in ("key", "free", "fingerprint")
    )
    band_masks = np.zeros((MAX_DISTANCE + 1, len(free_bits)), np.int64)
    remaining_bits = free_bits
    for i in range(64):
        band_masks[i % len(band_masks)] |= remaining_bits & -remaining_bits
        remaining_bits = remaining_bits & remaining_bits - 1
    return (
        _hash_combine(
            _hash_combine(keys, band_masks), fingerprints & band_masks
        ).ravel(),
        (free_bits & ~band_masks).ravel(),
        np.tile(fingerprints, len(band_masks)),
    )


def _hash_combine(key: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Combine `key` and `bits` into one 64-bit hash. A collision only costs an extra comparison."""
    mixed = key * 0x2545F4914F6CDD1D
    return (mixed ^ mixed >> 29) * 0x2545F4914F6CDD1D + bits


def _verify_candidates(buckets: pa.Table, max_distance: int) -> Iterable:
    """Compare fingerprints pairwise within each bucket, returning only the edges needed to preserve connectivity."""
    keys = buckets["key"].to_numpy()
    fingerprints = buckets["fingerprint"].to_numpy()
    remaining_in_bucket = (
        np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
    )
    edges = np.empty((2, 0), np.int64)
    rows = np.arange(len(keys))
    for offset in range(1, remaining_in_bucket.max() + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        matched_rows = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        edges = np.hstack(
            [edges, [fingerprints[matched_rows], fingerprints[matched_rows + offset]]]
        )
        if edges.shape[1] > 4 * len(keys):
            edges = np.array(local_connected_components(*edges))
    return local_connected_components(*edges)
