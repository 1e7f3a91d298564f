import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text
from trackmill.llm import queries, repeats
from trackmill.llm.kernels import anchors, collection_bwt
from trackmill.llm.kernels.ragged import flatten_bytes


def brute_force_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[int, bytes]]:
    """Return the number of removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [content[pos : pos + window] for pos in range(len(content) - window + 1)]
        for content in contents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for content, ngrams in zip(contents, ngrams_by_doc, strict=True):
        removed = np.zeros(len(content), bool)
        for pos in (pos for pos, ngram in enumerate(ngrams) if counts[ngram] > 1):
            removed[pos : pos + window] = True
        span_count = np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1)
        results.append(
            (int(span_count), np.frombuffer(content, np.uint8)[~removed].tobytes())
        )
    return results


def assert_matches_brute_force(spark, rows, window):
    actual_df = repeats.remove_repeats(documents(spark, rows), window).selectExpr(
        "doc_id", "size(removed)", "kept"
    )
    expected = brute_force_remove_repeats([text for _, text in rows], window)
    assert_same_rows(
        actual_df,
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected, strict=True)],
    )


@pytest.mark.parametrize("block", [3, 64])
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path, monkeypatch, block):
    monkeypatch.setattr(collection_bwt, "BLOCK_RECORDS", block)
    rng = random.Random(block)
    for max_lcp in [4, 300] * 10:
        strings = [
            bytes(rng.choices([0, 1, 255], k=rng.randint(1, 9)))
            for _ in range(rng.randint(1, 7))
        ]
        strings.sort(key=len, reverse=True)
        bwt = collection_bwt.build_bwt(strings, max_lcp, str(tmp_path))
        suffixes = sorted(
            (string[pos:], i, pos)
            for i, string in enumerate(strings)
            for pos in range(len(string) + 1)
        )
        assert bwt.preceding.tolist() == [
            strings[i][pos - 1] if pos else -1 for _, i, pos in suffixes
        ]
        lcp = [
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:], strict=False)
        ]
        assert bwt.shared.tolist() == [0, *(min(length, max_lcp) for length in lcp)]
    assert not list(tmp_path.iterdir())


def test_equal_windows_share_anchor_and_each_window_is_in_one_fragment(monkeypatch):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 50)
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(80)]
    content, offsets = flatten_bytes(pa.array(texts))
    anchor_by_window, starts = {}, []
    for anchor, _, start, stop in zip(
        *anchors.extract_fragments(content, offsets, 9, 4), strict=True
    ):
        starts += range(start, stop - 8)
        assert all(
            anchor_by_window.setdefault(bytes(content[pos : pos + 9]), anchor) == anchor
            for pos in range(start, stop - 8)
        )
    assert starts == [
        pos
        for start, stop in zip(offsets, offsets[1:], strict=False)
        for pos in range(start, stop - 8)
    ]


def test_edge_case_documents_match_brute_force(spark):
    passage = generate_text(1, 200)
    repeated_text = generate_text(2, 80, "bb")
    rows = [
        (1, f"[{passage[:199]}]"),
        (2, f"<{passage[:199]}>"),
        (3, f"({passage[300:500]})"),
        (4, f"{generate_text(3, 40_000)}|{passage[300:500]}|{generate_text(4, 30)}"),
        (5, passage[600:750]),
        (6, passage[750:900]),
        (7, passage[600:900]),
        (8, f"{repeated_text} ä {repeated_text}ü"),
        (9, "x" * 200),
        (10, "y" * 201),
        (11, "start " + "la " * 300 + "end"),
        (12, None),
        (13, ""),
        *[(14, generate_text(5, 60))] * 2,
        (15, generate_text(6, 60)),
        (15, generate_text(7, 60)),
        (None, generate_text(8, 90)),
        (None, generate_text(8, 50) + "\0"),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("window", [1, 13])
def test_binary_alphabet_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 70)))) for i in range(50)]
    assert_matches_brute_force(spark, [*rows, (50, "xyz")], window)


def test_splitting_skewed_collections_preserves_exact_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COLLECTION_FRAGMENTS", 30)
    line = generate_text(0, 30)[:34]
    assert_matches_brute_force(
        spark,
        [
            (i, generate_text(i, 6) + line + generate_text(-i - 500, 6))
            for i in range(1, 120)
        ],
        40,
    )


def test_whole_characters_option_respects_utf8_boundaries(spark):
    shared = generate_text(1, 60)
    deduped_df = repeats.remove_repeats(
        documents(spark, [(1, f"aé{shared}äb"), (2, f"cũ{shared}öd")]),
        whole_characters=True,
    )
    assert_same_rows(deduped_df.select("doc_id", "kept"), [(1, b"ab"), (2, b"cd")])


def test_query_matches_brute_force(spark, small_data):
    table = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    results = brute_force_remove_repeats(table["text"], 200)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            span_count,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (span_count, remaining) in zip(
            table["doc_id"], table["text"], results, strict=True
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_data), expected)


def test_long_periodic_text_is_fragmented_in_bounded_memory():
    size = 5 * repeats.STRETCH_WINDOWS
    tracemalloc.start()
    *_, starts, stops, _ = repeats._fragment_batch(
        pa.array(["a" * size]), pa.array([b"key"]), pa.array([0]), 200, 100
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (len(starts), starts[0], stops[-1]) == (10, 0, size)
    assert peak < 200 * repeats.STRETCH_WINDOWS


def test_detects_repeats_across_chunk_boundaries(spark):
    text = random.Random(0).randbytes(2 * repeats.STRETCH_WINDOWS).hex()
    starts = [
        boundary * repeats.STRETCH_WINDOWS - offset
        for boundary, offset in ((1, 100), (2, 1), (3, 0))
    ]
    rows = [(0, text), *((start, text[start : start + 200]) for start in starts)]
    deduped_df = repeats.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    )
    expected = {0: [(start, start + 200) for start in starts]} | {
        start: [(0, 200)] for start in starts
    }
    assert dict(deduped_df.select("doc_id", "removed").collect()) == expected
