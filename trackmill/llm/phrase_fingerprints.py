"""Text fingerprints whose similarity estimates how well one text would compress another.

Texts are parsed as in LZ78 compression: each phrase is the shortest one not seen before. A text's
fingerprint is a bottom-k MinHash signature of its phrase set, used to estimate the Jaccard similarity
of two sets. See Raff and Nicholas, "An alternative to NCD for large sequences", 2017.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from trackmill.functions.sql import quoted
from trackmill.llm.tasks import add_computed_columns

SIGNATURE_HASHES = 128

# As in a compressor, the dictionary is reset after this many characters to bound memory use.
DICTIONARY_CHARS = 4 * 2**20

_HASH = np.dtype(">u4")


class LagColumn(str):
    """The name of a fingerprint column that `add_similarity` should read from the previous row."""


def add_fingerprints(
    docs_df: DataFrame, hashes: int = SIGNATURE_HASHES, **text_columns: str
) -> DataFrame:
    """Add a fingerprint column for each `output_name="text_column"` keyword; defaults to `fingerprint="text"`.

    A fingerprint is binary: the `hashes` smallest distinct 32-bit phrase hashes of the whole text,
    ascending and big-endian. It is shorter if the text has fewer phrases, and empty for an empty or
    null text. It depends only on the text, so identical texts and duplicate rows get the same fingerprint.
    Texts are never truncated. Other columns are preserved unless they share an output column's name,
    and empty input gives empty output.

    Prefer passing multiple versions of a text in one call, so each row's common prefix is parsed only once.
    """
    text_columns = text_columns or {"fingerprint": "text"}

    def fingerprint_batch(*columns: pa.Array) -> Iterable:
        rows = zip(
            *(column.fill_null("").to_pylist() for column in columns), strict=True
        )
        return zip(*(_compute_signatures(row, hashes) for row in rows), strict=True)

    return add_computed_columns(
        docs_df,
        fingerprint_batch,
        list(text_columns.values()),
        _ddl(text_columns, "binary"),
    )


def add_similarity(
    pairs_df: DataFrame, hashes: int = SIGNATURE_HASHES, **column_pairs: tuple[str, str]
) -> DataFrame:
    """Add a column per keyword with the estimated Jaccard similarity (0 to 1) of two fingerprint columns.

    The estimate is the fraction of the union's `hashes` smallest values present in both. Null is treated
    as the empty text's fingerprint, which has similarity 1 to itself and 0 to any other.

    Use a `LagColumn` to compare adjacent rows without a shuffle or window. The caller must sort within
    partitions and materialize the result before filtering it. The lag is null for a partition's first row.
    """
    input_columns = [column for pair in column_pairs.values() for column in pair]
    # Each task gets its own copy, which carries the last fingerprint of one batch over to the next.
    lag_state = {
        position: b""
        for position, column in enumerate(input_columns)
        if isinstance(column, LagColumn)
    }

    def compare_batch(*columns: pa.Array) -> Iterable:
        values = [column.fill_null(b"").to_pylist() for column in columns]
        for position, previous in lag_state.items():
            *values[position], lag_state[position] = previous, *values[position]
        jaccard = partial(_estimate_jaccard, hashes=hashes)
        return (
            list(map(jaccard, left, right))
            for left, right in zip(values[::2], values[1::2], strict=True)
        )

    return add_computed_columns(
        pairs_df, compare_batch, input_columns, _ddl(column_pairs, "double")
    )


def parse_phrases(text: str) -> set[str]:
    phrases: set[str] = set()
    _add_phrases(phrases, text)
    return phrases


def _add_phrases(phrases: set[str], text: str) -> str:
    """Parse `text`, adding new phrases to `phrases`. Return the suffix that does not yet form a new phrase."""
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrase


def _compute_signatures(texts: Sequence[str], hashes: int) -> list[bytes]:
    signatures = [np.empty(0, np.uint32)] * len(texts)
    for start in range(0, max(map(len, texts)), DICTIONARY_CHARS):
        chunks = [text[start : start + DICTIONARY_CHARS] for text in texts]
        prefix_length = _common_prefix_length(chunks)
        prefix_phrases = set()
        partial_phrase = _add_phrases(prefix_phrases, chunks[0][:prefix_length])
        prefix_hashes = _hash_phrases(prefix_phrases)
        for i, chunk in enumerate(chunks):
            hash_arrays = [signatures[i], prefix_hashes]
            if len(chunk) > prefix_length:
                phrases = prefix_phrases.copy()
                _add_phrases(phrases, partial_phrase + chunk[prefix_length:])
                hash_arrays.append(_hash_phrases(phrases - prefix_phrases))
            merged = np.sort(np.concatenate(hash_arrays))
            signatures[i] = np.concatenate(
                [merged[:1], merged[1:][merged[1:] != merged[:-1]]]
            )[:hashes]
    return [signature.astype(_HASH).tobytes() for signature in signatures]


def _common_prefix_length(texts: Sequence[str]) -> int:
    """Return the longest common prefix length. The first and last texts in sorted order diverge earliest."""
    first, last = min(texts), max(texts)
    return bisect_left(
        range(len(first)), True, key=lambda i: not last.startswith(first[: i + 1])
    )


def _hash_phrases(phrases: set[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh32_intdigest, map(str.encode, phrases)), np.uint32, len(phrases)
    )


def _estimate_jaccard(left: bytes, right: bytes, hashes: int) -> float:
    if left == right:
        return 1.0
    merged = np.sort(np.frombuffer(left + right, _HASH).astype(np.uint32))
    (match_indices,) = (merged[1:] == merged[:-1]).nonzero()
    ranks_in_union = match_indices - np.arange(len(match_indices))
    return np.count_nonzero(ranks_in_union < hashes) / min(
        hashes, len(merged) - len(match_indices)
    )


def _ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{quoted(name)} {data_type}" for name in names)
