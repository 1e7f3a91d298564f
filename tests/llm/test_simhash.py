import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text
from trackmill.llm import components, queries, simhash
from trackmill.llm.kernels import golay
from trackmill.workspace import create_constant_table


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, 1 if words else 0))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(
    fingerprints: list[int], max_distance: int = 3
) -> list[set[int]]:
    """Return each fingerprint's connected component as a set of indices."""
    groups = [{i} for i in range(len(fingerprints))]
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            groups[a] is not groups[b]
            and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
            <= max_distance
        ):
            groups[a] |= groups[b]
            for i in groups[b]:
                groups[i] = groups[a]
    return groups


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min((rows[i][0] for i in group if rows[i][0] is not None), default=None),
        )
        for (doc_id, _), fingerprint, group in zip(
            rows, fingerprints, brute_force_groups(fingerprints), strict=True
        )
    ]


def test_nearby_codewords_match_decoded_word_and_neighbours():
    words = np.random.default_rng(0).integers(0, 2**23, 2000)
    neighbours = words[:, None] ^ np.array([0, *(1 << bit for bit in range(23))])
    decoded = golay.nearby_codewords(neighbours.ravel())[:, 0].reshape(neighbours.shape)
    assert list(map(set, golay.nearby_codewords(words))) == list(map(set, decoded))
    assert {len(set(row)) for row in decoded} == {1, 6}


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    fingerprints = (
        np.array(masks, np.uint64) ^ np.uint64(random.Random(seed).getrandbits(64))
    ).view(np.int64)
    keys, _, key_fingerprints = simhash._golay_keys(
        pa.table({"fingerprint": fingerprints})
    )
    assert set(
        key_fingerprints[
            np.isin(keys, keys[key_fingerprints == fingerprints[0]])
        ].tolist()
    ) == set(fingerprints.tolist())


def test_random_fingerprints_have_few_key_collisions():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    keys, _, _ = simhash._golay_keys(pa.table({"fingerprint": fingerprints}))
    assert len(keys) - len(np.unique(keys)) < 10


def test_splitting_oversized_buckets_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", 40)
    rng = random.Random(0)
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for _ in range(300)
    )
    fingerprints = sorted({(0x9E3779B97F4A7C15 ^ mask) - 2**63 for mask in masks})
    roots = [fingerprints[min(group)] for group in brute_force_groups(fingerprints)]
    actual_df = simhash.cluster_fingerprints(
        create_constant_table(spark, zip(fingerprints), "fingerprint long")
    )
    assert_same_rows(
        actual_df,
        [
            (node, root)
            for node, root in zip(fingerprints, roots, strict=True)
            if node != root
        ],
    )


def test_components_are_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 460)),
        (7, 7),
        (900, 900),
    ]
    actual_df = components.connected_components(
        create_constant_table(spark, edges, "a long, b long").repartition(6)
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(401, 460), 500], 400
    )
    assert_same_rows(actual_df, expected.items())


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "one\n"),
    (6, "É a\u00a0b\x1cc"),
    (7, "é a\u00a0b\x1cc"),
    (9, generate_text(1, 40_000)),
    (8, generate_text(1, 40_000) + " more"),
    *[(10, generate_text(2, 50))] * 3,
    (10, generate_text(3, 50)),
    (None, generate_text(3, 50)),
    (None, generate_text(4, 4)),
    (None, generate_text(4, 4).upper()),
]


def test_edge_case_documents_match_brute_force(spark):
    actual_df = simhash.near_duplicate_groups(documents(spark, EDGE_CASE_ROWS))
    hex_df = actual_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert_same_rows(hex_df, expected_groups(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id"), zip([1, 4, 6, 7, 8, 10, 10, None]))


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.cluster_fingerprints(
            create_constant_table(spark, [], "fingerprint long"), 4
        )


def test_query_matches_brute_force(spark, small_data):
    table = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    expected = expected_groups(list(zip(table["doc_id"], table["text"], strict=True)))
    assert_same_rows(queries.near_duplicates(spark, small_data), expected)
