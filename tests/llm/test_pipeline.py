import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, generate_text
from trackmill.llm import stages
from trackmill.workspace import create_constant_table, materialize, session_settings

# Dummy card number for testing.
CARD_NUMBER = "4111111111111111"


@pytest.fixture(autouse=True)
def pseudonym_key(spark):
    with session_settings(
        spark, {stages.PSEUDONYM_KEY_CONF: "a key made up for the tests"}
    ):
        yield


def test_each_stage_transforms_previous_stage_output(spark, library_tokenizer):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
    passage = generate_text(100, 70)
    edge_case_rows = [
        (60, "Съешь ещё этих мягких французских булок", None),
        (61, None, "aa"),
        (62, clean_texts[0].upper(), "aa"),
        (63, f"{generate_text(63, 90)},{passage},{generate_text(163, 90)}", "aa"),
        (64, f"{generate_text(64, 90)} {passage}", "aa"),
        (65, f"{generate_text(65, 200)} {CARD_NUMBER}", "aa"),
        (None, generate_text(66, 100), None),
        (1, clean_texts[1], "aa"),
    ]
    docs_df = documents(
        spark,
        [
            *((doc_id, text, "aa") for doc_id, text in clean_texts.items()),
            *edge_case_rows,
        ],
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_outputs.append(docs_df.collect())
        assert (
            name == "packing"
            or docs_df.schema
            == create_constant_table(spark, [], DOCUMENTS_SCHEMA).schema
        )
    lang_filtered, doc_deduped, passage_deduped, pseudonymized = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:-1]
    )

    assert set(lang_filtered) == {*clean_texts, 62, 63, 64, 65, None}
    assert {row.lang for row in stage_outputs[0]} == {"aa"}
    assert set(doc_deduped) == set(lang_filtered) - {62}
    assert len(stage_outputs[1]) == len(doc_deduped)
    assert passage_deduped == doc_deduped | {
        63: doc_deduped[63].replace(passage, ""),
        64: doc_deduped[64].replace(passage, ""),
    }
    assert CARD_NUMBER not in pseudonymized[65]
    assert pseudonymized | {65: passage_deduped[65]} == passage_deduped
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    token_counts = {
        doc_id: len(library_tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in pseudonymized.items()
    }
    assert {row.doc_id: row.length for row in stage_outputs[-1]} == token_counts


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == []
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)


@pytest.mark.parametrize(
    "stage", [stages.remove_repeated_passages, stages.replace_personal_data]
)
def test_text_rewriting_stages_preserve_null_empty_and_duplicate_rows(spark, stage):
    rows = [(None, None), (1, ""), (2, "short"), (2, "short")]
    output_rows = stage(spark, documents(spark, rows), "").collect()
    assert sorted(((row.doc_id, row.text) for row in output_rows), key=str) == sorted(
        rows, key=str
    )


def test_warns_when_pseudonym_key_is_missing(spark):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        stages.get_pseudonym_key(spark.newSession())
