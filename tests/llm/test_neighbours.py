import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df_with_conflicting_columns
from trackmill.llm import neighbours, queries
from trackmill.llm.kernels import hnsw

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_neighbours(vectors: np.ndarray, query_ids: range) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (l2_normalize(vectors) * l2_normalize(vectors)[query_id]).sum(axis=1)
        nearest_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        results += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return results


@pytest.mark.parametrize("spread", [10, 0.02])
def test_hnsw_has_high_recall_on_uniform_and_clustered_data(spread):
    rng = np.random.default_rng(0)
    points = l2_normalize(
        rng.normal(size=(30, 32))[rng.integers(0, 30, 3100)]
        + spread * rng.normal(size=(3100, 32))
    )
    vectors = points[100:].astype(np.float32)
    query_vectors = points[:100].astype(np.float32)
    layers = hnsw.build_graph(vectors, links=16, beam_width=64)
    assert [layer.shape for layer in layers] == [(3000, 32), (187, 16), (11, 16)]
    exact_ids = np.argsort(-points[:100] @ points[100:].T, axis=1)[:, :5]
    approx_ids = hnsw.search_graph(vectors, layers, query_vectors, 64)[:, :5]
    assert (
        np.mean(
            [len(set(a) & set(b)) for a, b in zip(approx_ids, exact_ids, strict=True)]
        )
        / 5
        > 0.97
    )


def test_merges_nearest_neighbours_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 40)
    vectors = np.random.default_rng(1).normal(size=(1500, 24))
    vectors[::3] = vectors[0]
    vectors_df = make_df_with_conflicting_columns(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    )
    index_df = neighbours.build_index(vectors_df, shard_rows=500)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert index_df.selectExpr("count(*)", "sum(length(ids)) div 8").first() == (
        3,
        1500,
    )
    exact_df = neighbours.nearest_neighbours(index_df, query_df, beam_width=None)
    assert_same_rows(exact_df, brute_force_neighbours(vectors, range(0, 1500, 20)))
    assert (
        neighbours.recall(neighbours.nearest_neighbours(index_df, query_df), exact_df)
        > 0.97
    )
    assert neighbours.recall(exact_df.filter("rank < 3"), exact_df) == pytest.approx(
        0.4
    )


def test_results_are_independent_of_visit_bytes(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(1200, 8))
    vectors[::3] = vectors[0]
    vectors_df = make_df_with_conflicting_columns(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    )
    index_df = neighbours.build_index(vectors_df, shard_rows=60)
    query_df = vectors_df.filter("vec_id % 4 = 0")
    for visit_bytes in (neighbours.VISIT_BYTES, 12_000):
        monkeypatch.setattr(neighbours, "VISIT_BYTES", visit_bytes)
        assert_same_rows(
            neighbours.nearest_neighbours(index_df, query_df),
            brute_force_neighbours(vectors, range(0, 1200, 4)),
        )


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [0.0, 1e-300]),
        (2, [0.0, -1e300]),
        (4, [3.0, 4.0]),
        (5, [1.0] * 3),
    ]
    vectors_df = make_df_with_conflicting_columns(
        spark,
        [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows],
        VECTORS_SCHEMA,
    )
    result_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert_same_rows(result_df, [(1, 1, 4, 0.6), (1, 2, 2, 0.0), (1, 3, 3, 0.0)])


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = make_df_with_conflicting_columns(spark, [], VECTORS_SCHEMA)
    assert (
        neighbours.nearest_neighbours(
            neighbours.build_index(vectors_df), vectors_df
        ).collect()
        == []
    )


def test_similar_vectors_matches_brute_force(spark, small_data):
    table = pq.read_table(f"{small_data}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_neighbours(
        np.array(table["embedding"].to_pylist()), range(0, len(table), 50)
    )
    assert_same_rows(queries.similar_vectors(spark, small_data), expected)
