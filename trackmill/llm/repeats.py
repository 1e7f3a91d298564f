"""Exact substring deduplication: use suffix arrays to remove every passage repeated in a corpus.

A corpus-wide suffix array would not fit on one machine, so the suffixes are partitioned first. Texts
are split into fragments such that identical windows share an anchor. Counting by anchor identifies
fragments that cannot contain a repeat and fragments that are exact duplicates. The rest are grouped
by anchor into collections. Each collection's Burrows-Wheeler transform (BWT) and longest common
prefixes are built column by column to determine exactly which windows are repeated.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trackmill.llm.kernels.anchors import compress_anchors, extract_fragments
from trackmill.llm.kernels.collection_bwt import build_bwt, longest_repeats
from trackmill.llm.kernels.ragged import flatten_bytes
from trackmill.llm.tasks import (
    add_computed_columns,
    document_key,
    map_groups,
    map_slices,
    materialize_compressed,
    temp_column_name,
)
from trackmill.operators.skew import salted_join
from trackmill.workspace import releasing_tables, create_scratch_folder

# Fragments indexed per collection. An anchor with more distinct fragments is split using longer anchors.
COLLECTION_FRAGMENTS = 16_000
# Windows split into fragments at a time. In periodic text, every window can produce its own fragment.
STRETCH_WINDOWS = 2**18

_PLACE = ("document", "start", "stop")
_PLACE_DDL = "document binary, start int, stop int"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once in the corpus.

    Adds `removed`, the merged spans as (start, stop) byte offsets into the UTF-8 text, and `kept`,
    the remaining bytes. All occurrences are removed, including the first. Matches may overlap or
    occur within one document, but never cross document boundaries. With `whole_characters`, spans
    are extended to character boundaries so that `kept` is valid UTF-8.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Every row is a
    separate document, even with a null or duplicate id, so duplicate rows count as repeats too.
    Long texts are searched in full. Other columns are preserved unless they share a name with an
    output column. Empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    key_column = temp_column_name()
    spans_column = temp_column_name()
    keyed = docs.withColumn(key_column, document_key(id_column, text))
    texts = keyed.select(
        F.col(text).alias("content"),
        F.col(key_column).alias("document"),
        F.lit(0).alias("start"),
    )
    folder = create_scratch_folder(docs.sparkSession, "transforms")
    with releasing_tables():
        repeated_spans = _find_repeated_spans(
            texts, min_bytes, (min_bytes + 1) // 2, folder
        )
        packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")
        spans_by_doc = repeated_spans.groupBy(F.col("document").alias(key_column)).agg(
            F.collect_set(packed_span).alias(spans_column)
        )
        spans_by_doc = materialize_compressed(spans_by_doc, "repeated-spans", keep=True)
    with_spans = salted_join(keyed, spans_by_doc, [key_column], "left")
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    ddl = "removed array<struct<start: int, stop: int>>, kept binary"
    return add_computed_columns(
        with_spans, remove_spans, [text, spans_column], ddl
    ).drop(key_column, spans_column)


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_length: int, folder: str
) -> DataFrame:
    """Return (document, start, stop) spans covering all repeated windows in the (content, document, start) rows."""
    fragment_batch = partial(
        _fragment_batch, window=window, anchor_length=anchor_length
    )
    fragments = materialize_compressed(
        map_slices(
            texts, fragment_batch, f"anchor long, digest long, {_PLACE_DDL}, origin int"
        ),
        "fragments",
    )
    repeated_anchors = materialize_compressed(
        fragments.groupBy("anchor").count().filter("count > 1").select("anchor"),
        "recurring-anchors",
    )
    candidates = materialize_compressed(
        salted_join(fragments, repeated_anchors, ["anchor"], "left_semi"),
        "candidate-fragments",
    )

    # Count and deduplicate fragments before shuffling any text, keeping one representative of each.
    first_occurrence = F.min(F.struct(*_PLACE, "origin")).alias("place")
    deduplicated = candidates.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), first_occurrence
    )
    deduplicated = materialize_compressed(
        deduplicated.select("anchor", "digest", "copies", "place.*"),
        "distinct-fragments",
    )
    duplicate_keys = deduplicated.filter("copies > 1").select("anchor", "digest")
    spans = salted_join(
        candidates, duplicate_keys, ["anchor", "digest"], "left_semi"
    ).select(*_PLACE)

    anchor_stats = deduplicated.groupBy("anchor").agg(
        F.count("*").alias("size"), F.min("copies").alias("fewest")
    )
    is_skewed = (F.col("size") > COLLECTION_FRAGMENTS) & F.lit(anchor_length < window)
    unresolved = anchor_stats.filter("size > 1 AND fewest = 1").select(
        "anchor", is_skewed.alias("crowded")
    )
    fragment_texts = materialize_compressed(
        _join_fragment_content(
            salted_join(deduplicated, unresolved, ["anchor"]), texts
        ),
        "fragment-texts",
    )

    find_repeats = partial(
        _find_repeats_in_collection,
        window=window,
        anchor_length=anchor_length,
        folder=folder,
    )
    spans = spans.union(
        map_groups(
            fragment_texts.filter("NOT crowded"),
            "anchor",
            find_repeats,
            _PLACE_DDL,
            COLLECTION_FRAGMENTS,
        )
    )
    skewed_fragments = fragment_texts.filter("crowded").select(
        "content", "document", "start"
    )
    if skewed_fragments.isEmpty():
        return spans
    # The recursion terminates: once the anchor is as long as the window, all of its fragments are identical.
    return spans.union(
        _find_repeated_spans(
            skewed_fragments, window, window - (window - anchor_length) // 4, folder
        )
    )


def _join_fragment_content(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the bytes of the given fragments. Each text is shuffled once, regardless of its fragment count."""
    fragment_list = F.collect_list(
        F.struct("anchor", "crowded", "start", "stop")
    ).alias("wanted")
    fragments_by_text = fragments.groupBy("document", "origin").agg(fragment_list)
    joined = salted_join(
        texts.withColumnRenamed("start", "origin"),
        fragments_by_text,
        ["document", "origin"],
    )
    return map_slices(
        joined,
        _copy_fragments,
        f"anchor long, crowded boolean, {_PLACE_DDL}, content binary",
    ).distinct()


def _fragment_batch(
    texts: pa.Array,
    documents: pa.Array,
    origins: pa.Array,
    window: int,
    anchor_length: int,
) -> Iterable:
    content, offsets = flatten_bytes(texts)
    results = []
    for chunk_start in range(0, max(len(content), 1), STRETCH_WINDOWS):
        chunk = content[chunk_start : chunk_start + STRETCH_WINDOWS + window - 1]
        chunk_offsets = np.clip(offsets - chunk_start, 0, len(chunk))
        *key_arrays, starts, stops = _hash_fragments(
            chunk, chunk_offsets, window, anchor_length
        )
        results.append((*key_arrays, starts + chunk_start, stops + chunk_start))
    anchors, digests, rows, starts, stops = map(
        np.concatenate, zip(*results, strict=True)
    )
    origins = origins.to_numpy()[rows]
    shift = origins - offsets[rows]
    return (
        anchors,
        digests,
        documents.take(rows),
        starts + shift,
        stops + shift,
        origins,
    )


def _hash_fragments(
    content: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Iterable:
    anchors, rows, starts, stops = extract_fragments(
        content, offsets, window, anchor_length
    )
    fragment_bytes = map(
        content.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    digests = np.fromiter(
        map(xxh3_64_intdigest, fragment_bytes), np.uint64, len(starts)
    ).view(np.int64)
    # Periodic text yields runs of identical fragments. Keep two to flag the repeat; extend the second over the rest.
    same_as_previous = np.r_[
        False, (digests[1:] == digests[:-1]) & (rows[1:] == rows[:-1])
    ][: len(rows)]
    keep_indices = np.flatnonzero(~(same_as_previous & np.roll(same_as_previous, 1)))
    return (
        anchors[keep_indices],
        digests[keep_indices],
        rows[keep_indices],
        starts[keep_indices],
        stops[np.append(keep_indices, len(stops))[1:] - 1],
    )


def _copy_fragments(
    texts: pa.Array, documents: pa.Array, origins: pa.Array, wanted: pa.Array
) -> Iterable:
    content, offsets = flatten_bytes(texts)
    rows = np.repeat(np.arange(len(wanted)), wanted.value_lengths())
    anchors, is_skewed, starts, stops = wanted.flatten().flatten()
    shift = (offsets[:-1] - origins.to_numpy())[rows]
    slices = map(
        slice, (starts.to_numpy() + shift).tolist(), (stops.to_numpy() + shift).tolist()
    )
    return (
        anchors,
        is_skewed,
        documents.take(rows),
        starts,
        stops,
        list(map(content.tobytes().__getitem__, slices)),
    )


def _find_repeats_in_collection(
    fragments: pa.Table, window: int, anchor_length: int, folder: str
) -> Iterable:
    fragments = fragments.take(
        np.argsort(fragments["start"].to_numpy() - fragments["stop"].to_numpy())
    )
    # Compress the anchors because BWT construction is quadratic in string length.
    compressed, bytes_saved = compress_anchors(
        *flatten_bytes(fragments["content"].combine_chunks()), anchor_length
    )
    is_repeated = (
        longest_repeats(build_bwt(compressed, window - bytes_saved, folder))
        >= window - bytes_saved
    )
    rows, boundaries = np.nonzero(
        np.diff(is_repeated, axis=1, prepend=False, append=False)
    )
    boundaries = boundaries + fragments["start"].to_numpy()[rows]
    return (
        fragments["document"].combine_chunks().take(rows[::2]),
        boundaries[::2],
        boundaries[1::2] + window - 1,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> Iterable:
    removed_spans, remaining_texts = [], []
    for content, packed_spans in zip(
        texts.cast(pa.binary()).fill_null(b"").to_pylist(),
        spans.to_pylist(),
        strict=True,
    ):
        boundaries = []
        for start, stop in (divmod(span, 2**32) for span in sorted(packed_spans or ())):
            while whole_characters and start > 0 and content[start] >> 6 == 2:
                start -= 1
            while whole_characters and stop < len(content) and content[stop] >> 6 == 2:
                stop += 1
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], stop)
            else:
                boundaries += start, stop
        removed_spans.append(list(zip(boundaries[::2], boundaries[1::2], strict=True)))
        remaining_texts.append(
            b"".join(
                map(
                    content.__getitem__,
                    map(slice, [0, *boundaries[1::2]], [*boundaries[::2], None]),
                )
            )
        )
    return removed_spans, remaining_texts
