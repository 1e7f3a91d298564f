import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text
from trackmill.llm import bpe, queries
from trackmill.llm.kernels.ragged import flatten_bytes
from trackmill.llm.kernels.transducer import Transducer, compile_transducer
from trackmill.llm.kernels.word_bpe import WordBpe
from trackmill.workspace import create_constant_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's they're I'LL 'tis ''s 12,345.6 ½ ²",
    "e\u0301 \u0301x ΟΔΟΣ İstanbul ẞ Ǆ Å ﬁ 한글 \u1112\u1161\u11ab 漢字。Привет 👩‍👩‍👧",
    "a\u00a0b\u2003c\x1cd\x85e\u200bf\u180eg\0h",
    "x<|endoftext|>y <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> a</w>",
    "a" * 1001 + " " + "!?" * 500 + " " + generate_text(1, 400).replace(" ", ""),
    "".join(map(chr, [*range(0x21, 0x500), *range(0x2000, 0x2070)])),
    " ".join(
        f"a{chr(code)}{chr(code)}B"
        for code in [*range(0x21, 0x500), *range(0x2000, 0x2070), 0x4E00, 0x9FA5]
    ),
]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def make_transducer(lexicon: dict[bytes, tuple[int, ...]], folder: Path) -> Transducer:
    (folder / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(str(folder / "lexicon"))


def test_transducer_returns_ids_only_for_lexicon_words(tmp_path):
    rng = random.Random(0)
    words = sorted(
        {
            "".join(rng.choices("abé\0", k=rng.randint(1, 5))).encode()
            for _ in range(600)
        }
    )
    lexicon = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 4))) for word in words[::2]
    }
    ids, offsets = make_transducer(lexicon, tmp_path).look_up(
        *flatten_bytes(pa.array(words))
    )
    assert [tuple(word_ids) for word_ids in np.split(ids, offsets[1:-1])] == [
        lexicon.get(word, ()) for word in words
    ]


def test_transducer_shares_suffix_states(tmp_path):
    stems = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alked": 10, b"alking": 11}
    lexicon = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    # The initial state, plus one state after each of: a stem, a, l, k, e, i, n, a full word, and its end marker.
    assert make_transducer(lexicon, tmp_path).state_count == 10


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(
    spark, library_tokenizer, lexicon_words
):
    rng = random.Random(1)
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *[32] * 9000]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 50_000, "cc"),
        "".join(map(chr, rng.choices(code_points, k=20_000))),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs_df = documents(spark, rows)
    tokenizer = bpe.with_frequent_words(
        bpe.load_tokenizer(spark), docs_df, lexicon_words
    )
    encoded = [
        (doc_id, library_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            ids_to_bytes(ids),
            library_tokenizer.decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in encoded
    ]
    for decoded_df in (
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer),
        bpe.round_trip(docs_df, tokenizer),
    ):
        assert_same_rows(decoded_df.select("doc_id", "ids", "decoded"), expected)


def test_short_words_match_reference_tokenizer_across_lengths_and_alphabets(
    tmp_path, library_tokenizer
):
    rng = random.Random(2)
    alphabets = ["a", "ab", "etaoinsh", "aéÿŸя漢", "a1.-É×…", "!?"]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets * 5
        for length in range(70)
    ]
    tokenizer = WordBpe(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    )
    actual = tokenizer.encode(
        pa.array(texts), make_transducer({b"unused": (0,)}, tmp_path)
    ).to_pylist()
    assert actual == [
        ids_to_bytes(library_tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]


def test_count_words_aggregates_across_rows(spark):
    docs_df = documents(spark, [(1, "It's IT, it"), (1, "it"), (2, None)])
    assert_same_rows(
        bpe.count_words(docs_df, bpe.load_tokenizer(spark)),
        [("it", 4), ("'s", 1), (",", 1)],
    )


def test_decode_ignores_null_and_unknown_ids(spark):
    encoded_df = create_constant_table(
        spark,
        [(None,), (ids_to_bytes([0, 2**31, 1]),), (ids_to_bytes([60_000]),)],
        "ids binary",
    ).coalesce(1)
    assert_same_rows(
        bpe.decode(encoded_df, bpe.load_tokenizer(spark)).select("decoded"),
        [("",), ('! "',), ("",)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_handles_empty_table_and_null_text(spark, rows):
    docs_df = documents(spark, rows)
    tokenizer = bpe.with_frequent_words(bpe.load_tokenizer(spark), docs_df)
    for decoded_df in (
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer),
        bpe.round_trip(docs_df, tokenizer),
    ):
        assert_same_rows(decoded_df.select("ids", "decoded"), [(b"", "")] * len(rows))


def test_load_tokenizer_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="word ends"):
        bpe.load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_token_digests_match_reference_tokenizer(spark, small_data, library_tokenizer):
    expected = []
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        ids = library_tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            ids_to_bytes(ids),
            library_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_digests(spark, small_data), expected)
