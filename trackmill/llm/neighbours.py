"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard.

Rows are hash-partitioned into shards to avoid skew. Every query block is searched against every
shard, one bundle of shards at a time. The top-k results are merged within each bundle and then
across bundles, so queries and results are shuffled once per bundle rather than once per shard.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.llm.kernels.hnsw import build_graph, search_graph
from trackmill.llm.tasks import map_groups, prepare_workers, materialize_compressed
from trackmill.operators.skew import join_lookup
from trackmill.workspace import settle

QUERY_BLOCK_ROWS = 200_000
# Approximate size limit for each query block and each shard bundle. A single large shard may exceed it.
VISIT_BYTES = 64 * 2**20

_QUERIES_IN_STEP = 256
# Identical vectors share a node. Each node's ids are sorted ascending and delimited by `id_offsets`.
_SHARD_DDL = "shard long, dimension int, vectors binary, ids binary, id_offsets binary, links int, layers array<binary>"
_HITS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


def build_index(
    rows: DataFrame,
    shard_rows: int = 10_000,
    links: int = 16,
    beam_width: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build an index with one row per shard of about `shard_rows` vectors. The result can be saved as is.

    Rows are skipped if the id is null, or the vector is null, all zeros or contains a null or non-finite
    value. Rows are deduplicated. Vectors of different dimensions go to different shards. Other
    columns are ignored regardless of name, and empty input gives an index that returns no matches.
    """
    if links < 2:
        raise ValueError("links must be at least 2.")
    sharded_df = _assign_partitions(
        _prepare_vectors(rows, id_column, vector_column), shard_rows
    )
    sharded_df = sharded_df.withColumn(
        "shard", F.shiftleft(F.col("dimension").cast("long"), 32) + F.col("part")
    )
    build_shard = partial(_build_shard, links=links, beam_width=beam_width)
    num_partitions = _choose_num_partitions(
        sharded_df.select("shard").distinct().count()
    )
    return materialize_compressed(
        map_groups(sharded_df, "shard", build_shard, _SHARD_DDL, 1, num_partitions),
        "neighbour-index",
    )


def nearest_neighbours(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    beam_width: int | None = 128,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's `k` nearest neighbours, excluding its own id. Returns query_id, rank, vec_id, score.

    `score` is the double-precision cosine similarity of the original vectors, and ties go to the smaller id.
    A larger `beam_width` improves recall; None bypasses the graphs and runs an exact brute-force search.
    Queries are filtered as in `build_index` and only compared with vectors of the same dimension.
    Different queries that share an id are ranked together.
    """
    prepare_workers(index_df.sparkSession)
    block_rows = F.least(
        F.lit(QUERY_BLOCK_ROWS), VISIT_BYTES / (8 * F.col("dimension"))
    )
    query_vectors_df = _assign_partitions(
        _prepare_vectors(queries_df, id_column, vector_column), block_rows
    )
    block_ids_df = query_vectors_df.groupBy("dimension").agg(
        F.collect_set("part").alias("part")
    )
    search_plan_df = settle(
        block_ids_df.join(_plan_shard_bundles(index_df), "dimension"), "tours"
    )
    shards_df = join_lookup(index_df, search_plan_df, ["dimension"]).withColumn(
        "part", F.explode("part")
    )
    shards_df = shards_df.withColumn("bundle", F.col("shard") % F.col("bundles"))
    blocks_df = join_lookup(
        query_vectors_df, search_plan_df.drop("part"), ["dimension"]
    )
    blocks_df = blocks_df.withColumn(
        "bundle", F.expr("explode(sequence(0L, bundles - 1))")
    )
    (num_groups,) = search_plan_df.selectExpr(
        "zeroifnull(sum(size(part) * bundles))"
    ).first()
    group_keys = ("dimension", "bundle", "part")
    num_partitions = _choose_num_partitions(num_groups)
    shards_df, blocks_df = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (shards_df, blocks_df)
    )
    hits_df = shards_df.cogroup(blocks_df).applyInArrow(
        lambda shards, block: _search_bundle(shards, block, k, beam_width),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        retrieved_df.select(*join_keys).distinct().withColumn("hit", F.lit(1)),
        join_keys,
        "left",
    )
    (hit_rate,) = joined_df.agg(
        F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))
    ).first()
    return hit_rate


def _prepare_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors_df = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return materialize_compressed(
        valid_df.distinct().withColumn("dimension", F.size("vector")), "vectors"
    )


def _assign_partitions(vectors_df: DataFrame, rows: int | Column) -> DataFrame:
    """Add a `part` column that hash-partitions the vectors of each dimension into groups of about `rows`."""
    partition_counts_df = vectors_df.groupBy("dimension").agg(
        F.ceil(F.count("*") / rows).alias("part")
    )
    return join_lookup(vectors_df, partition_counts_df, ["dimension"]).withColumn(
        "part", F.pmod(F.xxhash64("id", "vector"), "part")
    )


def _plan_shard_bundles(index_df: DataFrame) -> DataFrame:
    """Compute `bundles` per dimension: the fewest shard bundles that fit `VISIT_BYTES` and keep all cores busy."""
    estimated_bytes = F.expr(
        "sum(bigint(length(id_offsets)) * (dimension + links + 1) + length(ids))"
    )
    target_bundles = F.greatest(
        F.ceil(estimated_bytes / VISIT_BYTES),
        F.lit(index_df.sparkSession.sparkContext.defaultParallelism),
    )
    return index_df.groupBy("dimension").agg(
        F.least(target_bundles, F.count("*")).alias("bundles")
    )


def _choose_num_partitions(num_groups: int) -> int:
    """Overpartition so groups rarely share a task. They are small but slow, so Spark must not coalesce by size."""
    return min(4 * num_groups + 1, 200_000)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return scaled vectors, norms and unit vectors. Power-of-two scaling avoids overflow and preserves cosines."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return vectors, norms, (vectors / norms[:, None]).astype(np.float32)


def _build_shard(rows: pa.Table, links: int, beam_width: int) -> Iterable:
    ids = rows["id"].to_numpy()
    unique_vectors, nodes = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    permutation = np.random.PCG64(0).random_raw(len(unique_vectors)).argsort()
    vectors = unique_vectors[permutation]
    nodes = permutation.argsort()[nodes]
    layers = [
        layer.tobytes()
        for layer in build_graph(_scale_vectors(vectors)[2], links, beam_width)
    ]
    arrays = (
        vectors,
        ids[np.lexsort([ids, nodes])],
        np.r_[0, np.bincount(nodes).cumsum()],
    )
    shard = (
        rows["shard"][0].as_py(),
        vectors.shape[1],
        *(array.tobytes() for array in arrays),
        links,
        layers,
    )
    return ([value] for value in shard)


def _search_bundle(
    shards: pa.Table, query_block: pa.Table, k: int, beam_width: int | None
) -> pa.Table:
    top_hits = _HITS.empty_table()
    for shard_index in range(len(shards) if len(query_block) else 0):
        (shard,) = shards.slice(shard_index, 1).to_pylist()
        hits = pa.concat_tables(
            [top_hits, _search_shard(shard, query_block, k, beam_width)]
        )
        hits = hits.sort_by(
            [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("vec_id", "ascending"),
            ]
        )
        query_ids = hits["query_id"].to_numpy()
        top_hits = hits.filter(
            np.arange(len(hits)) - query_ids.searchsorted(query_ids) < k
        )
    return top_hits


def _search_shard(
    shard: dict, query_block: pa.Table, k: int, beam_width: int | None
) -> pa.Table:
    vectors, norms, unit_vectors = _scale_vectors(
        np.frombuffer(shard["vectors"]).reshape(-1, shard["dimension"])
    )
    ids = np.frombuffer(shard["ids"], np.int64)
    id_offsets = np.frombuffer(shard["id_offsets"], np.int64)
    layers = [
        np.frombuffer(layer, np.int32).reshape(-1, shard["links"] * (1 if level else 2))
        for level, layer in enumerate(shard["layers"])
    ]
    hits = []
    for start in range(0, len(query_block), _QUERIES_IN_STEP):
        batch = query_block[start : start + _QUERIES_IN_STEP]
        queries, query_norms, unit_queries = _scale_vectors(_to_matrix(batch))
        if beam_width is None:
            beams = [np.arange(len(vectors))] * len(batch)
        else:
            beams = search_graph(
                unit_vectors, layers, unit_queries, max(beam_width, k + 1)
            )
        for query_id, query, norm, beam in zip(
            batch["id"].to_pylist(), queries, query_norms, beams, strict=True
        ):
            nodes = beam[beam >= 0]
            scores = (vectors[nodes] * query).sum(axis=1) / (norms[nodes] * norm)
            id_positions = id_offsets[nodes, None] + np.arange(k + 1)
            in_bounds = id_positions < id_offsets[nodes + 1, None]
            candidate_ids = ids[id_positions[in_bounds]]
            scores = np.repeat(scores, in_bounds.sum(axis=1))
            order = np.lexsort([candidate_ids, -scores])
            top_k = order[candidate_ids[order] != query_id][:k]
            hits.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
            )
    return pa.table(list(map(np.concatenate, zip(*hits, strict=True))), schema=_HITS)
