import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df_with_conflicting_columns, documents, generate_text
from trackmill.llm.phrase_fingerprints import (
    DICTIONARY_CHARS,
    LagColumn,
    add_fingerprints,
    add_similarity,
    parse_phrases,
)
from trackmill.workspace import session_settings


def compute_similarities(
    spark, pairs: list[tuple[str | None, str | None]], hashes: int = 128
) -> list[float]:
    pairs_df = make_df_with_conflicting_columns(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "no int, one string, other string",
    )
    fingerprints_df = add_fingerprints(
        pairs_df, hashes, fingerprint="one", other_fingerprint="other"
    )
    scored_df = add_similarity(
        fingerprints_df, hashes, score=("fingerprint", "other_fingerprint")
    )
    return [score for _, score in sorted(scored_df.select("no", "score").collect())]


def jaccard(left: str, right: str) -> float:
    return len(parse_phrases(left) & parse_phrases(right)) / len(
        parse_phrases(left) | parse_phrases(right)
    )


def test_parse_phrases_splits_into_shortest_unseen_phrases():
    assert parse_phrases("aababcabé👩ab") == {"a", "ab", "abc", "abé", "👩"}


@pytest.mark.parametrize(("hashes", "error"), [(10_000, 1e-12), (128, 0.15)])
def test_score_approximates_phrase_jaccard_similarity(spark, hashes, error):
    text = generate_text(0, 500)
    pairs = [
        (text, text[:prefix_len] + generate_text(prefix_len, 200, "bb"))
        for prefix_len in range(0, len(text), 300)
    ]
    assert compute_similarities(spark, pairs, hashes) == pytest.approx(
        [jaccard(*pair) for pair in pairs], abs=error
    )


def test_null_and_empty_texts_match_only_each_other(spark):
    pairs = [(None, None), (None, ""), ("", "a"), ("a", None), ("a", "a"), ("a", "b")]
    assert compute_similarities(spark, pairs) == [1, 1, 0, 0, 1, 0]


def test_text_beyond_dictionary_limit_affects_similarity(spark):
    prefix = "a" * DICTIONARY_CHARS
    assert (
        0
        < compute_similarities(
            spark,
            [(prefix + generate_text(1, 2000), prefix + generate_text(2, 2000, "bb"))],
        )[0]
        < 0.6
    )


def test_duplicate_rows_are_preserved_with_identical_fingerprints(spark):
    fingerprints_df = add_fingerprints(
        documents(
            spark, [(1, generate_text(1, 900))] * 2 + [(None, generate_text(1, 900))]
        )
    )
    assert_same_rows(
        fingerprints_df.groupBy("fingerprint")
        .count()
        .selectExpr("length(fingerprint)", "count"),
        [(512, 3)],
    )


def test_multi_column_fingerprints_match_single_column_for_shared_prefixes(spark):
    text = generate_text(3, 30, "cc")
    versions = [
        (
            text,
            text[:prefix_len] + "👩" * (prefix_len % 3),
            text[: prefix_len + 2] or None,
        )
        for prefix_len in range(len(text) + 1)
    ]
    fingerprints_df = add_fingerprints(
        make_df_with_conflicting_columns(
            spark, versions, "a string, b string, c string"
        ),
        of_a="a",
        of_b="b",
        of_c="c",
    )
    for column in "abc":
        assert add_fingerprints(fingerprints_df, alone=column).filter(
            f"alone <=> of_{column}"
        ).count() == len(versions)


def test_lag_similarity_spans_batches_but_not_partitions(spark):
    texts = [generate_text(i, 20 + i) if i % 7 else None for i in range(40)]
    docs_df = documents(spark, list(enumerate(texts))).selectExpr(
        "*", "int(doc_id % 2) AS parity"
    )
    fingerprints_df = add_fingerprints(
        docs_df.repartitionById(2, "parity").sortWithinPartitions("doc_id")
    )
    scored_df = add_similarity(
        fingerprints_df, score=("fingerprint", LagColumn("fingerprint"))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = scored_df.select("doc_id", "score").collect()
    expected = compute_similarities(
        spark, list(zip(texts, [None, None, *texts[:-2]], strict=True))
    )
    assert sorted(actual) == list(enumerate(expected))


def test_empty_input_returns_no_scores(spark):
    assert compute_similarities(spark, []) == []
