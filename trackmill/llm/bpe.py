"""Encode text to token IDs and decode it with byte-pair encoding (BPE).

BPE merges for frequent words are precomputed and compiled into a transducer that executors
memory-map. Other words are merged on the fly, so the lexicon never affects the output.

Token IDs are packed into one binary value per row as little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm.kernels.transducer import Transducer, compile_transducer
from trackmill.llm.kernels.word_bpe import WordBpe
from trackmill.llm.tasks import add_computed_columns, map_slices, distribute_file

ID_BYTES = 4
MAX_LEXICON_WORD_LENGTH = 64


@dataclass(frozen=True)
class Tokenizer:
    """Names of the vocabulary and lexicon files distributed to every executor."""

    vocabulary_file: str
    lexicon_file: str


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """Send a file of the `tokenizers` library to the executors; by default `$TOKENIZER_DIR/word_bpe_49k.json`.

    Its lexicon holds only the special tokens. Raises ValueError for another kind of tokenizer.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return _build_tokenizer(
        spark, distribute_file(spark, Path(path).read_bytes(), ".json"), []
    )


def count_words(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Count occurrences of each `word` after normalization and pre-tokenization."""

    def count_slice(texts: pa.Array) -> Iterable:
        return _load_vocabulary(tokenizer.vocabulary_file).count_words(texts)

    counts = map_slices(docs.select(text_col), count_slice, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("occurrences"))


def with_frequent_words(
    tokenizer: Tokenizer, docs: DataFrame, top_n: int = 100_000, text_col: str = "text"
) -> Tokenizer:
    """Return a tokenizer with a lexicon of the `top_n` most frequent words in `docs`, breaking ties by word."""
    counts = count_words(docs, tokenizer, text_col)
    candidates = counts.filter(
        (F.col("occurrences") > 1) & (F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH)
    )
    top_words = (
        candidates.orderBy(F.desc("occurrences"), "word")
        .limit(top_n)
        .toArrow()["word"]
        .to_pylist()
    )
    return _build_tokenizer(docs.sparkSession, tokenizer.vocabulary_file, top_words)


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add an `ids` column of token IDs, matching the `tokenizers` library without added special tokens.

    Null, empty or blank text produces no IDs. Special tokens that appear in the text map to their own IDs.
    Texts and words are never truncated. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. Other columns are retained; an existing `ids` column is overwritten.
    """

    def encode_slice(texts: pa.Array) -> Iterable:
        return [
            _load_vocabulary(tokenizer.vocabulary_file).encode(
                texts, _load_lexicon(tokenizer.lexicon_file)
            )
        ]

    return add_computed_columns(docs, encode_slice, [text_col], "ids binary")


def decode(encoded: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids") -> DataFrame:
    """Add a `decoded` column of space-joined tokens, including special tokens, matching the `tokenizers` library.

    Null input decodes to an empty string, and out-of-vocabulary IDs are skipped.
    """
    return add_computed_columns(
        encoded,
        lambda packed: [_load_vocabulary(tokenizer.vocabulary_file).decode(packed)],
        [ids_col],
        "decoded string",
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add `ids` and `decoded` like `encode` followed by `decode`, using one Python worker per task instead of two."""

    def round_trip_slice(texts: pa.Array) -> Iterable:
        vocabulary = _load_vocabulary(tokenizer.vocabulary_file)
        ids = vocabulary.encode(texts, _load_lexicon(tokenizer.lexicon_file))
        return ids, vocabulary.decode(ids)

    return add_computed_columns(
        docs, round_trip_slice, [text_col], "ids binary, decoded string"
    )


def token_count(ids: Column | str) -> Column:
    return (F.length(ids) / ID_BYTES).cast("long")


def _build_tokenizer(
    spark: SparkSession, vocabulary_file: str, words: list[str]
) -> Tokenizer:
    vocabulary = _load_vocabulary(vocabulary_file)
    ids, offsets = (
        array.tolist() for array in vocabulary.merge(pa.array(words, pa.string()))
    )
    lexicon = {
        word.encode(): tuple(ids[start:end])
        for word, (start, end) in zip(words, pairwise(offsets), strict=True)
    }
    lexicon |= {
        token.encode(): (token_id,)
        for token, token_id in vocabulary.special_ids.items()
    }
    return Tokenizer(
        vocabulary_file, distribute_file(spark, compile_transducer(lexicon), ".arrow")
    )


@lru_cache(maxsize=1)
def _load_vocabulary(name: str) -> WordBpe:
    return WordBpe(Path(SparkFiles.get(name)).read_bytes())


@lru_cache(maxsize=1)
def _load_lexicon(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))
