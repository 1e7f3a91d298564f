"""Minimizer-based text fragmentation: identical windows always land in fragments with the same anchor.

A window's anchor (minimizer) is the minimum hash over its fixed-length substrings, so it depends only
on the window's content. A fragment is a run of consecutive windows whose anchor is at the same
position. Every window belongs to exactly one fragment, and a fragment never has duplicate windows.
"""

import itertools

import numpy as np

# Batch size, small enough for the working arrays to fit in the CPU cache.
_WINDOWS_AT_ONCE = 2**15

_BYTE_CODES, _MULTIPLIERS = np.split(
    np.random.PCG64(1).random_raw(256 + 32) | np.uint64(1), [256]
)


def extract_fragments(
    content: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Fragment the texts delimited by `offsets`. Return anchors, text indices, and starts and stops in `content`."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(content) - window + 1, _WINDOWS_AT_ONCE):
        scan_start = max(batch_start - 1, 0)
        hashes = _substring_hashes(
            content[scan_start : batch_start + _WINDOWS_AT_ONCE + window - 1],
            anchor_length,
        )
        minima = _sliding_minima(hashes, window - anchor_length + 1)
        is_boundary = np.r_[
            False,
            (minima[1:] != minima[:-1]) | (hashes[: len(minima) - 1] == minima[:-1]),
        ]
        is_boundary[
            offsets[
                slice(
                    *np.searchsorted(offsets, [batch_start, scan_start + len(minima)])
                )
            ]
            - scan_start
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        starts.append(boundaries + scan_start)
        anchors.append(minima[boundaries])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(content))[1:] + window - 1, offsets[text_indices + 1]
    )
    is_valid = stops - starts >= window
    return (
        anchors[is_valid].view(np.int64),
        text_indices[is_valid],
        starts[is_valid],
        stops[is_valid],
    )


def compress_anchors(
    content: np.ndarray, offsets: np.ndarray, anchor_length: int
) -> tuple[list[bytes], int]:
    """Dictionary-encode each fragment's anchor. Return the fragments and the bytes saved per fragment.

    Every window contains its fragment's entire anchor, and each code starts with a byte that is invalid
    in UTF-8, so compressed windows are equal if and only if the original windows are.
    """
    hashes = _substring_hashes(content, anchor_length)
    data = content.tobytes()
    anchor_codes: dict[bytes, bytes] = {}
    fragments = []
    for start, stop in itertools.pairwise(offsets.tolist()):
        pos = start + int(hashes[start : stop - anchor_length + 1].argmin())
        code = anchor_codes.setdefault(
            data[pos : pos + anchor_length],
            bytes([255, *divmod(len(anchor_codes), 255)]),
        )
        fragments.append(data[start:pos] + code + data[pos + anchor_length : stop])
    return fragments, anchor_length - 3


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a span from 1 to `width`, at most doubling it per step."""
    return [
        min(2**level, width - 2**level) for level in range((width - 1).bit_length())
    ]


def _substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    hashes = _BYTE_CODES.take(content)
    for step, multiplier in zip(_doubling_steps(length), _MULTIPLIERS, strict=False):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
