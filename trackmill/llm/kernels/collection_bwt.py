"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Treating the strings as matrix rows, each round inserts the suffixes that start one column further
left. A round reads the previous round's file sequentially and writes a new one with one record per
sorted suffix. Each record stores the preceding byte and the LCP length with the previous suffix
in sort order. See Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for
very large collections of strings", 2016.
"""

import io
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import urlsplit

import numpy as np
from pyarrow import fs

BLOCK_RECORDS = 2**16

_BYTES = np.arange(256, dtype=np.uint8)


class CollectionBwt(NamedTuple):
    """BWT and LCP arrays in suffix order. Empty suffixes sort first, and ties are broken by string index."""

    preceding: (
        np.ndarray
    )  # byte before each suffix, or -1 if the suffix is the whole string
    shared: np.ndarray  # LCP length with the previous suffix
    lengths: np.ndarray  # length of each input string


class _Changes(NamedTuple):
    """The inserts and LCP updates for one round, sorted by row."""

    rows: np.ndarray
    shared: np.ndarray
    strings: (
        np.ndarray
    )  # string index of the inserted suffix, or -1 for an update to an existing record


def build_bwt(strings: Sequence[bytes], max_lcp: int, folder: str) -> CollectionBwt:
    """Build the BWT and LCP arrays for `strings`, which must be sorted by descending length.

    LCP values are capped at `max_lcp`. Intermediate files go in a temporary subdirectory of `folder`.
    """
    lengths = np.array([len(string) for string in strings])
    matrix = np.array(strings).view(np.uint8).reshape(len(strings), -1)
    record_dtype = np.min_scalar_type(max_lcp << 8 | 255)
    changes = _Changes(*np.empty((3, 0), np.int64))
    size = num_active = 0
    with _task_attempt_folder(folder) as (filesystem, path):
        for column in range(lengths[0], -1, -1):
            new_strings = np.arange(num_active, np.count_nonzero(lengths >= column))
            num_active += len(new_strings)
            changes = _Changes(
                np.concatenate([new_strings, changes.rows + num_active]),
                np.concatenate([np.zeros_like(new_strings), changes.shared]),
                np.concatenate([new_strings, changes.strings]),
            )
            scanner = _RoundScanner(max_lcp)
            source = (
                filesystem.open_input_stream(f"{path}/{column + 1}")
                if size
                else io.BytesIO()
            )
            with source, filesystem.open_output_stream(f"{path}/{column}") as sink:
                symbols = np.ascontiguousarray(matrix[:num_active, max(column - 1, 0)])
                for block, inserted, strings in _merge(
                    source, size + num_active, changes, symbols, record_dtype
                ):
                    sink.write(block)
                    scanner.add(block, inserted, strings)
            if size:
                filesystem.delete_file(f"{path}/{column + 1}")
            size += num_active
            inserted_rows, changes = (
                changes.rows[changes.strings >= 0],
                scanner.next_changes(),
            )
        with filesystem.open_input_stream(f"{path}/0") as source:
            records = np.frombuffer(source.read(), record_dtype)
    preceding = (records & 255).astype(np.int16)
    preceding[inserted_rows] = -1
    return CollectionBwt(preceding, records >> 8, lengths)


def longest_repeats(bwt: CollectionBwt) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position of each string.

    Traverses each string backwards with the LF mapping to visit its suffix array entries.
    """
    preceding, lcp, lengths = bwt
    lf_mapping = np.empty(len(preceding), np.int32)
    lf_mapping[np.argsort(preceding, kind="stable")] = np.arange(
        len(preceding), dtype=np.int32
    )
    neighbour_lcp = np.maximum(lcp, np.roll(lcp, -1))
    repeat_lengths = np.zeros((len(lengths), lengths[0]), neighbour_lcp.dtype)
    rows = string_ids = np.arange(len(lengths))
    for suffix_length in range(1, lengths[0] + 1):
        count = np.count_nonzero(lengths >= suffix_length)
        rows = lf_mapping[rows[:count]]
        repeat_lengths[string_ids[:count], lengths[:count] - suffix_length] = (
            neighbour_lcp[rows]
        )
    return repeat_lengths


def _merge(
    source: BinaryIO, size: int, changes: _Changes, symbols: np.ndarray, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge `changes` into `source`, yielding each block with a mask of inserted records and their string indices."""
    for start in range(0, size, BLOCK_RECORDS):
        block = np.empty(min(BLOCK_RECORDS, size - start), dtype)
        in_block = slice(*np.searchsorted(changes.rows, [start, start + len(block)]))
        rows = changes.rows[in_block] - start
        is_new = changes.strings[in_block] >= 0
        new_rows = rows[is_new]
        new_strings = changes.strings[in_block][is_new]
        inserted = np.zeros(len(block), bool)
        string_ids = np.empty(len(block), np.int32)
        inserted[new_rows], string_ids[new_rows], block[new_rows] = (
            True,
            new_strings,
            symbols[new_strings],
        )
        block[~inserted] = np.frombuffer(
            source.read((len(block) - len(new_rows)) * dtype.itemsize), dtype
        )
        block[rows] = block[rows] & 255 | changes.shared[in_block] << 8
        yield block, inserted, string_ids


class _RoundScanner:
    """Scans one round's records to compute the changes for the next round.

    After prepending byte c, a suffix's rank among those starting with c equals its record's rank among
    those containing c. Its LCP is one plus the minimum LCP since the previous occurrence of c. This is
    computed for each inserted record and for the next record with the same byte. Since that record
    may be in a later block, the first occurrence of every byte in each block is also recomputed.
    """

    def __init__(self, max_lcp: int) -> None:
        self._longest = max_lcp
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1)
        self._found: list[tuple[np.ndarray, ...]] = []

    def add(
        self, block: np.ndarray, inserted: np.ndarray, string_ids: np.ndarray
    ) -> None:
        symbols = block.astype(np.uint8)
        order = symbols.argsort(kind="stable")
        bucket_starts = symbols.searchsorted(_BYTES, sorter=order)
        bucket_ends = np.append(bucket_starts[1:], len(block))
        present = bucket_ends > bucket_starts

        needs_update = inserted.take(order)
        needs_update[1:] |= needs_update[:-1].copy()
        needs_update[bucket_starts[present]] = True
        positions = np.flatnonzero(needs_update)
        rows = order[positions]
        symbol = symbols[rows]
        rank = positions - bucket_starts[symbol]

        padded = np.append(block, block.dtype.type(self._longest << 8))
        min_lcp = _range_min_lcp(
            padded, np.where(rank, order[positions - 1] + 1, 0), rows + 1
        )
        min_lcp = np.where(
            rank, min_lcp, np.minimum(min_lcp, self._least_since[symbol])
        )
        self._found.append(
            (
                symbol,
                self._seen[symbol] + rank,
                min_lcp + 1,
                np.where(inserted[rows], string_ids[rows], -1),
            )
        )

        tail_starts = order[bucket_ends[present] - 1] + 1
        np.minimum(self._least_since, block.min() >> 8, out=self._least_since)
        self._least_since[present] = _range_min_lcp(
            padded, tail_starts, np.full(len(tail_starts), len(block))
        )
        self._seen += bucket_ends - bucket_starts

    def next_changes(self) -> _Changes:
        """Return the next round's changes, with rows relative to the first non-empty suffix."""
        symbol, rank, lcp, string_ids = map(
            np.concatenate, zip(*self._found, strict=True)
        )
        order = symbol.argsort(kind="stable")
        rows = (np.cumsum(self._seen) - self._seen)[symbol] + rank
        return _Changes(
            rows[order], np.minimum(lcp, self._longest)[order], string_ids[order]
        )


def _range_min_lcp(
    records: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP per range. Ranges are sorted because `reduceat` also scans the gaps between them."""
    order = starts.astype(np.int32).argsort()
    bounds = np.stack([starts[order], stops[order]], axis=1).ravel()
    min_lcp = np.empty(len(starts), np.int64)
    min_lcp[order] = np.minimum.reduceat(records, bounds)[::2] >> 8
    return min_lcp


@contextmanager
def _task_attempt_folder(parent: str) -> Iterator[tuple[fs.FileSystem, str]]:
    """Create a temporary directory per task attempt, so retries never see another attempt's files."""
    uri = urlsplit(parent)
    if uri.scheme in ("", "file"):
        filesystem, path = fs.LocalFileSystem(), uri.path
    else:
        filesystem, path = fs.FileSystem.from_uri(parent.replace("s3a://", "s3://", 1))
    path = f"{path}/{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    try:
        yield filesystem, path
    finally:
        filesystem.delete_dir(path)
