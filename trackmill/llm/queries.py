"""Queries that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm import bpe, neighbours, packing, pseudonyms, repeats, simhash, stages
from trackmill.llm.tasks import spread
from trackmill.llm.url_filter import UrlRule, filter_urls

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's link graph scores."""
    classified = filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = stages.tokenize_and_chunk(spark, _read_documents(spark, data_dir))
    return packing.pack_pieces(chunks.drop("ids"), stages.SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on passages repeated in the corpus, and a digest of the remaining bytes."""
    deduplicated = repeats.remove_repeats(
        _read_documents(spark, data_dir), stages.MIN_REPEAT_BYTES
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Rows marked `held_out` are excluded from training."""
    predictions = stages.detect_languages(_read_documents(spark, data_dir)).withColumn(
        "held_out", stages.is_held_out()
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), stages.SHINGLE_WORDS, stages.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the spans of the pseudonyms."""
    pseudonymized = pseudonyms.pseudonymize(
        _read_documents(spark, data_dir), stages.get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_replaced"), "pseudonyms"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    tokenizer = bpe.with_frequent_words(bpe.load_tokenizer(spark), docs)
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))
