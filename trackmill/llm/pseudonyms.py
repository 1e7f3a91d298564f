"""Format-preserving pseudonymization of PII.

Each pseudonym is a keyed permutation of the original value. Equal values map to the same pseudonym
across documents, distinct values never collide, and no lookup table is collected or shuffled.
"""

import re
from collections.abc import Collection, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trackmill.functions.sql import quoted
from trackmill.llm.kernels.feistel import Feistel
from trackmill.llm.kernels.personal_formats import PII_TYPES
from trackmill.llm.tasks import add_computed_columns

MIN_KEY_BYTES = 16

# Every supported PII value contains one of these patterns, and none spans multiple lines.
_PII_PREFILTER = re.compile("[0-9@]|A[KS]IA|gh._|:[:A-Fa-f]|-[A-Fa-f]{2}-")


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = tuple(PII_TYPES),
    text: str = "text",
) -> DataFrame:
    """Pseudonymize valid PII of the given `kinds` in `text`, and add a `pseudonyms` column of spans.

    `pseudonyms` lists (kind, start, stop) as code point offsets into the rewritten text. Both the
    original values and their pseudonyms must pass validation: Luhn for card numbers, mod 97 for
    account numbers, range checks for addresses and social security numbers, and a calendar check
    (1900 to 2099) for dates. Invalid matches and all other text are unchanged. Only dates can change
    length; their months may be numeric or in English, German, French or Spanish. In email addresses,
    digits and Latin-1, Greek and Cyrillic letters are permuted.

    Null and empty texts are unchanged and get no spans. Long texts are never truncated. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. Other
    columns are preserved, except that an existing `pseudonyms` column is overwritten.
    """
    return _rewrite_documents(docs, Feistel(key), kinds, text)


def depseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = tuple(PII_TYPES),
    text: str = "text",
) -> DataFrame:
    """Reverse `pseudonymize` with the same key. Dates may differ in zero padding or have month names expanded."""
    return _rewrite_documents(docs, Feistel(key, inverse=True), kinds, text).drop(
        "pseudonyms"
    )


def _rewrite_documents(
    docs: DataFrame, cipher: Feistel, kinds: Collection[str], text: str
) -> DataFrame:
    if len(cipher.key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes.")
    if unknown_kinds := set(kinds) - set(PII_TYPES):
        raise ValueError(f"Unknown kinds of personal data: {sorted(unknown_kinds)}")
    selected_kinds = [kind for kind in PII_TYPES if kind in kinds]

    def rewrite_batch(texts: pa.Array) -> Iterable:
        candidate_mask = pc.match_substring_regex(
            texts, _PII_PREFILTER.pattern
        ).fill_null(False)
        rewritten, spans = [], [[]] * len(texts)
        for row, content in zip(
            np.flatnonzero(candidate_mask),
            texts.filter(candidate_mask).to_pylist(),
            strict=True,
        ):
            content, spans[row] = _rewrite_text(content, cipher, selected_kinds)
            rewritten.append(content)
        return (
            pc.replace_with_mask(
                texts, candidate_mask, pa.array(rewritten, texts.type)
            ),
            spans,
        )

    ddl = f"{quoted(text)} string, pseudonyms array<struct<kind: string, start: int, stop: int>>"
    return add_computed_columns(docs, rewrite_batch, [text], ddl)


def _rewrite_text(
    content: str, cipher: Feistel, kinds: list[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, output_length = [], [], 0
    for line in content.splitlines(keepends=True):
        cursor = 0
        for start, stop, kind, pseudonym in (
            _find_pii_matches(line, cipher, kinds)
            if _PII_PREFILTER.search(line)
            else ()
        ):
            parts += line[cursor:start], pseudonym
            output_length += start - cursor + len(pseudonym)
            spans.append((kind, output_length - len(pseudonym), output_length))
            cursor = stop
        parts.append(line[cursor:])
        output_length += len(line) - cursor
    return "".join(parts), spans


def _find_pii_matches(
    line: str, cipher: Feistel, kinds: list[str]
) -> list[tuple[int, int, str, str]]:
    """Return a line's valid PII matches from left to right. On overlap, the kind listed first takes precedence."""
    matches, matched_mask = [], bytearray(len(line))
    for kind in kinds:
        replace, pattern = PII_TYPES[kind]
        position = 0
        while match := pattern.search(line, position):
            start, stop = match.span(1)
            position = match.start() + 1
            if not any(matched_mask[start:stop]) and (
                pseudonym := replace(match[1], cipher)
            ):
                matches.append((start, stop, kind, pseudonym))
                matched_mask[start:stop], position = b"\1" * (stop - start), stop
    return sorted(matches)
