import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df_with_conflicting_columns, documents, generate_text
from trackmill.llm import packing, queries, stages
from trackmill.llm.kernels.cutting_stock import solve_cutting_stock, assign_size_classes


def sequence_lengths(chunks: list) -> list[int]:
    """Return each sequence's length, asserting that sequence IDs and chunk offsets are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def expected_pieces(rows, library_tokenizer) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    return expected


def test_plan_is_optimal_where_first_fit_decreasing_is_not():
    # First-fit decreasing uses 11 bins for every 9 in the optimal plan on this input.
    plan = solve_cutting_stock({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
    assert sum(pattern.repeats for pattern in plan) == 900


@pytest.mark.parametrize("most", [1, 5, 10**11])
def test_plan_meets_demand_exactly(most):
    rng = random.Random(most)
    for capacity in (1, 7, 64, 200):
        demand = {
            rng.randint(1, capacity): rng.randint(1, most) for _ in range(capacity)
        }
        supplied = Counter()
        for sizes, repeats in solve_cutting_stock(demand, capacity):
            assert sum(sizes) <= capacity
            supplied.update(
                {size: count * repeats for size, count in Counter(sizes).items()}
            )
        assert supplied == demand


def test_plan_has_negligible_waste_on_large_corpus():
    demand = {size: int(1e9 * size * np.exp(-size / 40)) + 1 for size in range(1, 513)}
    num_bins = sum(pattern.repeats for pattern in solve_cutting_stock(demand, 512))
    assert num_bins * 512 < 1.001 * sum(size * count for size, count in demand.items())


def test_size_classes_round_up_rare_lengths_and_preserve_frequent_ones():
    demand = {1: 10**12, 5: 1, 6: 1, 7: 500, 8: 1, 20: 3}
    assert assign_size_classes(demand, 3) == {1: 1, 5: 7, 6: 7, 7: 7, 8: 20, 20: 20}
    assert assign_size_classes(demand, 6) == {size: size for size in demand}
    assert assign_size_classes({}, 3) == {}


def test_very_short_chunks_pack_without_padding(spark):
    chunks_df = spark.range(6144).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 3 AS length"
    )
    assert sequence_lengths(packing.pack_pieces(chunks_df).collect()) == [4096] * 3


def test_edge_case_documents_round_trip_through_packing(spark, library_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 4095),
        (4, "a " * 4096),
        (5, generate_text(1, 20_000)),
    ]
    rows += [(None, "x"), *[(6, "b c")] * 3]
    packed_df = stages.pack_documents(spark, documents(spark, rows), "")
    chunks = packed_df.collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], expected_pieces(rows, library_tokenizer)
    )
    assert max(sequence_lengths(chunks)) == 4096
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, pad_id=7).collect()
    }
    assert all(
        sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    assert all(
        row.ids[4 * row.n_tokens :] == b"\7\0\0\0" * (4096 - row.n_tokens)
        for row in sequences.values()
    )


@pytest.mark.usefixtures("as_if_large")
def test_packing_skewed_lengths_is_independent_of_input_order(spark):
    rng = random.Random(0)
    rows = [
        (i, bytes(4 * (29 if i % 3 else rng.randint(0, 250)))) for i in range(1500)
    ] + [(-1, None)]
    forward_df, reversed_df = (
        packing.pack_pieces(
            packing.chunk_documents(
                make_df_with_conflicting_columns(
                    spark, input_rows, "doc_id long, ids binary"
                ),
                2,
                100,
            ),
            100,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)
    lengths = sequence_lengths(forward_df.collect())
    assert max(lengths) <= 100
    assert len(lengths) <= 1.04 * sum(lengths) / 100


def test_rejects_oversized_chunk(spark):
    with pytest.raises(Exception, match="length must be from 0 to 10"):
        packing.pack_pieces(
            make_df_with_conflicting_columns(
                spark, [(1, 0, 11)], "doc_id long, start long, length long"
            ),
            10,
        )


def test_query_packs_all_tokens_with_low_padding(spark, medium_data, library_tokenizer):
    table = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    chunks = queries.packed_pieces(spark, medium_data).collect()
    rows = zip(table["doc_id"], table["text"], strict=True)
    assert_same_rows(
        [chunk[:5] for chunk in chunks], expected_pieces(rows, library_tokenizer)
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 4096
    assert sum(lengths) > 0.98 * 4096 * len(lengths)
