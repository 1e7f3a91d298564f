"""Pipeline stages from raw documents to packed sequences, using production settings.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
processes texts of any length in full, drops columns outside `DOCUMENT_COLUMNS` regardless of name,
accepts nulls in all document columns, and returns empty output for empty input.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm import bpe, language, packing, pseudonyms, repeats, simhash
from trackmill.llm.tasks import spread

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_REPEAT_BYTES = 200
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.trackmill.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "a public key, for trial runs only"


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language detection training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def detect_languages(docs: DataFrame) -> DataFrame:
    """Fit the language detector on the training split, then predict the language of every document."""
    return language.identify_languages(
        docs, language.fit_languages(docs.filter(~is_held_out()))
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Read the pseudonymization key from the session config. If unset, warn and use an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if key is None:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can reverse these pseudonyms.",
            stacklevel=2,
        )
    return (_INSECURE_DEFAULT_KEY if key is None else key).encode()


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by language detection, and fill null `lang` values with the prediction.

    Texts with no letters, including null and empty ones, are rejected. Duplicate rows get the same result.
    """
    accepted = detect_languages(_select_documents(docs)).filter("NOT rejected")
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, reducing duplicate rows to one.

    Null ids sort last. Null and empty texts form one group.
    """
    return simhash.drop_near_duplicates(
        _select_documents(docs), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages on character boundaries, and recompute `n_chars`.

    No rows are dropped, even if their text becomes empty, as with long duplicate rows. Null text stays null.
    """
    deduplicated = repeats.remove_repeats(
        _select_documents(docs), MIN_REPEAT_BYTES, whole_characters=True
    )
    return _replace_text(
        deduplicated, F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pseudonymize PII and credentials. No rows are dropped, and null text stays null."""
    return _replace_text(
        pseudonyms.pseudonymize(_select_documents(docs), get_pseudonym_key(spark)),
        F.col("text"),
    )


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per chunk with its `ids`. Null or empty text yields one token."""
    packed = packing.pack_pieces(
        tokenize_and_chunk(spark, _select_documents(docs)), SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


def tokenize_and_chunk(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks that fit in a sequence, with a checksum per chunk."""
    encoded = bpe.encode(docs, bpe.load_tokenizer(spark)).select("doc_id", "ids")
    chunks = packing.chunk_documents(encoded, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _select_documents(docs: DataFrame) -> DataFrame:
    return spread(docs.select(*DOCUMENT_COLUMNS))


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumns(
        {"text": text, "n_chars": F.length(text).cast("long")}
    ).select(*DOCUMENT_COLUMNS)
