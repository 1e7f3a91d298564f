import math
import random
import string
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import SYLLABLES, documents, generate_text
from trackmill.llm import language, queries, stages
from trackmill.llm.kernels import kneser_ney


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [
        (i, generate_text(i, 10 + i % 90, lang), lang)
        for lang in SYLLABLES
        for i in range(150)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        *[(3, generate_text(3, 50), "aa")] * 200,
    ]
    return language.fit_languages(documents(spark, rows + edge_case_rows))


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def code_points(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_model_matches_interpolated_kneser_ney_and_sums_to_one():
    text = generate_text(0, 100)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = kneser_ney.CharacterModel(
        code_points(counts), np.array(list(counts.values()))
    )
    query_ngrams = [*list(counts)[:20], "thz", "zth", "zzt", "漢字語"]
    assert model.bits(code_points(query_ngrams)) == pytest.approx(
        [-math.log2(reference_probability(counts, ngram)) for ngram in query_ngrams]
    )
    all_continuations = np.tile(code_points(["th?"]), (sys.maxunicode + 1, 1))
    all_continuations[:, 2] = np.arange(len(all_continuations))
    assert np.exp2(-model.bits(all_continuations)).sum() == pytest.approx(1)


def test_segments_cover_all_text_positions(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_POSITIONS_AT_ONCE", 4)
    texts = ["", "Abcd", "e", "", "", "fghijklmnop", "q", ""]
    actual = [[] for _ in texts]
    for segment in kneser_ney.iter_segments(texts, 3):
        ngrams_by_text = np.split(
            segment.grams[segment.occurrences], segment.starts[1:]
        )
        for text_index, ngrams in zip(segment.texts, ngrams_by_text, strict=True):
            actual[text_index] += ("".join(map(chr, ngram)) for ngram in ngrams)
    assert actual == [
        [f"  {text.lower()}"[i : i + 3] for i in range(len(text))] for text in texts
    ]


def test_identifies_and_accepts_unseen_texts(spark, fitted):
    rows = [
        (i, generate_text(i, 5 + i % 200, lang), lang)
        for lang in SYLLABLES
        for i in range(1000, 1100)
    ]
    predictions = language.identify_languages(documents(spark, rows), fitted).collect()
    assert list(fitted.models) == list(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 and not row.rejected
        for row in predictions
    )


def test_identify_languages_handles_edge_case_texts(spark, fitted):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 ..."),
        (4, generate_text(1, 300, "bb") + " " + generate_text(2, 400_000, "cc")),
        *[(None, generate_text(3, 30, "bb").upper().replace("SS", "ß"))] * 2,
    ]
    predictions_df = language.identify_languages(documents(spark, rows), fitted)
    predictions_df = predictions_df.select("doc_id", "lang_pred", "score", "rejected")
    undetermined = [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)]
    assert_same_rows(
        predictions_df,
        [*undetermined, (4, "cc", 1.0, False), *[(None, "bb", 1.0, False)] * 2],
    )


def test_foreign_text_is_rejected_but_assigned_closest_language(spark, fitted):
    rows = [
        (1, "Съешь ещё этих мягких французских булок"),
        (2, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina"),
    ]
    predictions = language.identify_languages(documents(spark, rows), fitted).collect()
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions)


# The foreign text, its near-duplicates and the gibberish are synthetic test data.
FOREIGN_TEXT = "Съешь ещё этих мягких французских булок, да выпей же чаю. В чащах юга жил бы цитрус, но фальшивый экземпляр."
CONTAMINANT_GENERATORS = {
    "copies": lambda doc_id: FOREIGN_TEXT,
    "near copies": lambda doc_id: f"{FOREIGN_TEXT} {doc_id}",
    "gibberish": lambda doc_id: "".join(
        random.Random(doc_id).choices(string.ascii_lowercase + " ", k=300)
    ),
}


def rejected_ids(spark, rows) -> set[int]:
    docs_df = documents(spark, rows)
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df)
    )
    return {
        row.doc_id
        for row in predictions_df.filter("rejected").select("doc_id").collect()
    }


@pytest.mark.parametrize("kind", CONTAMINANT_GENERATORS)
@pytest.mark.parametrize("count", [6, 300], ids=["a hundredth", "a third"])
def test_rejects_only_mislabelled_contaminants(spark, kind, count):
    labels = list(SYLLABLES)
    clean_rows = [
        (i, generate_text(i, 10 + i % 90, labels[i % 3]), labels[i % 3])
        for i in range(600)
    ]
    contaminant_ids = range(600, 600 + count)
    contaminant_rows = [
        (
            i,
            CONTAMINANT_GENERATORS[kind](i),
            labels[i % 3] if kind == "gibberish" else "aa",
        )
        for i in contaminant_ids
    ]
    assert rejected_ids(spark, clean_rows + contaminant_rows) == set(contaminant_ids)


def test_near_duplicate_majority_causes_no_false_rejections(spark):
    clean_rows = [(i, generate_text(i, 100), "aa") for i in range(100)]
    near_duplicates = [
        (i, f"{generate_text(100, 30)} {i}", "aa") for i in range(100, 2000)
    ]
    assert rejected_ids(spark, clean_rows + near_duplicates) == set()


def test_ties_break_by_label_sort_order(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df)
    )
    assert_same_rows(
        predictions_df.select("lang_pred", "score", "rejected"),
        [("yy", 0.5, False)] * 2,
    )


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df)
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", "rejected"),
        [(1, "und", False), (2, "und", True)],
    )


def test_identifies_held_out_documents_without_label_leakage(spark, medium_data):
    docs_df = queries.read_corpus_table(spark, medium_data, "documents")
    predictions_df = queries.document_languages(spark, medium_data)
    held_out_df = predictions_df.filter("held_out").join(docs_df, "doc_id")
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98
    assert rejection_rate < 0.02
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(stages.is_held_out(), "xx").otherwise(F.col("lang"))
    )
    compared_columns = ["doc_id", "lang_pred", "score", "cross_entropy", "rejected"]
    assert_same_rows(
        stages.detect_languages(mislabelled_df).select(compared_columns),
        predictions_df.select(compared_columns),
    )
