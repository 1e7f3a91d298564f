"""Language identification: predict the language whose character n-gram model has the lowest cross-entropy.

A text is rejected if that cross-entropy is far above what is typical for the language's labelled texts.
"""

import dataclasses
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.llm.kernels.kneser_ney import CharacterModel, iter_segments
from trackmill.llm.tasks import add_computed_columns, map_slices, materialize_compressed
from trackmill.workspace import create_constant_table, releasing_tables

UNDETERMINED = "und"

# At this length, sampling noise affects a text's cross-entropy about as much as its topic does.
_SHORT_TEXT_CHARS = 256
# Texts within this many bits of the median are never rejected, however little the labelled texts vary.
_MIN_REJECTION_THRESHOLD = 0.5
# Unrelated texts rarely share a shingle of this size, while near-duplicates share most of theirs.
_SHINGLE_BYTES = 32
_SHINGLE_BATCH_SIZE = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EntropyThreshold(NamedTuple):
    """A language's median cross-entropy and the maximum excess allowed above it."""

    typical_bits: float
    excess_limit: float


@dataclasses.dataclass(frozen=True)
class LanguageModels:
    order: int
    models: Mapping[str, CharacterModel]
    bulks: Mapping[str, EntropyThreshold] = dataclasses.field(default_factory=dict)


def fit_languages(
    labelled_df: DataFrame,
    order: int = 4,
    sample_documents: int = 4000,
    passage_chars: int = 1000,
    max_deviations: float = 8,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModels:
    """Fit a character n-gram model of the given `order` and a rejection threshold for each label.

    Models are trained on a bounded sample: `sample_documents` distinct texts, split evenly across
    languages, with one passage of `passage_chars` per text. Texts and passages are selected by hashing
    the text. About 80% of a language's texts are sampled at most, and outlier passages are excluded.

    The held-out texts are scored in full. A language's threshold is `max_deviations` median absolute
    deviations above their median, which makes it robust to outliers. Exact duplicates and most
    near-duplicates count as one text throughout. Whatever is common to a label's distinct texts is
    assumed to be its language, and labels with fewer than five distinct texts get no threshold.

    Rows that have no label, contain no letters or are labelled `und` are ignored.
    """
    valid_df = labelled_df.filter(
        F.col(text).rlike(r"\p{L}") & (F.col(lang) != UNDETERMINED)
    )
    hashed_df = add_computed_columns(
        valid_df.select(text, lang).toDF("text", "lang"),
        _min_hashes,
        ["text"],
        "min_hash long",
    )
    sample_key = (F.shiftrightunsigned(F.xxhash64("min_hash"), 11) / 2.0**53).alias(
        "draw"
    )
    examples_df = hashed_df.select("text", "lang", sample_key)
    with releasing_tables():
        sample_df = materialize_compressed(
            _sample_per_language(examples_df, sample_documents, passage_chars),
            "language-sample",
        )
        fitted = _fit_models(
            _filter_foreign_passages(sample_df, order, max_deviations), order
        )
        sample_cutoffs = sample_df.groupBy("lang").max("draw").collect()
    holdout_df = _join_language_constant(
        examples_df, sample_cutoffs, "last_draw double"
    ).filter("draw > last_draw")
    return _calibrate_thresholds(fitted, holdout_df, max_deviations)


def identify_languages(
    docs: DataFrame, fitted: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `cross_entropy` in bits per character over the whole text, `score` and `rejected`.

    `score` is the predicted language's probability among the fitted languages. Ties go to the first label
    in sorted order. Rejected texts keep their closest language. Null texts and texts without letters get
    `und` with score 0 and are rejected. If no models were fitted, other texts also get `und` but are not rejected.

    Texts are never truncated. Rows are scored independently, so duplicate rows give duplicate results and
    empty input gives empty output. Other columns are preserved unless they share an output column's name.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(fitted)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return add_computed_columns(
        docs,
        lambda texts: _identify_batch(texts, broadcast_models.value),
        [text],
        schema,
    )


def _min_hashes(texts: pa.Array) -> Iterable:
    return [
        np.array(
            [
                _min_hash(text.encode().ljust(_SHINGLE_BYTES))
                for text in texts.to_pylist()
            ],
            np.int64,
        )
    ]


def _min_hash(data: bytes) -> int:
    """Return the minimum hash over all shingles of `_SHINGLE_BYTES` bytes."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    batch_minima = []
    num_shingles = len(data) - _SHINGLE_BYTES + 1
    for batch_start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hashes = np.zeros(
            min(_SHINGLE_BATCH_SIZE, num_shingles - batch_start), np.uint64
        )
        for start in range(batch_start, batch_start + _SHINGLE_BYTES, 8):
            hashes ^= words[start : start + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        batch_minima.append(hashes.view(np.int64).min())
    return min(batch_minima)


def _sample_per_language(
    examples_df: DataFrame, sample_size: int, passage_chars: int
) -> DataFrame:
    """Sample the texts with the lowest `draw` per language. Counting first lets us prefilter before the sort."""
    counts = (
        examples_df.groupBy("lang")
        .agg(F.count_distinct("draw"))
        .limit(sample_size + 1)
        .collect()
    )
    if len(counts) > sample_size:
        raise ValueError("There are more languages than sample_documents.")
    quotas = [
        (language, count, min(sample_size // len(counts), count - count // 5))
        for language, count in counts
    ]
    candidates_df = _join_language_constant(
        examples_df, quotas, "size long, quota int"
    ).filter("draw * size < 2 * quota + 20")
    deduped_df = candidates_df.groupBy("lang", "draw", "quota").agg(
        F.min(_extract_passage(F.col("text"), passage_chars)).alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return deduped_df.withColumn("place", rank).filter("place <= quota")


def _extract_passage(text: Column, passage_chars: int) -> Column:
    start = F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - passage_chars + 1, F.lit(1))
    )
    return F.substring(text, start.cast("int") + 1, passage_chars)


def _join_language_constant(
    examples_df: DataFrame, lookup_rows: list, value_schema: str
) -> DataFrame:
    lookup_df = create_constant_table(
        examples_df.sparkSession, lookup_rows, f"lang string, {value_schema}"
    )
    return examples_df.join(F.broadcast(lookup_df), "lang")


def _fit_models(sample_df: DataFrame, order: int) -> LanguageModels:
    count_ngrams = partial(_count, order=order)
    counts = map_slices(
        sample_df.select("text", "lang"),
        count_ngrams,
        "lang string, gram array<int>, n long",
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = (
            pc.list_flatten(language_counts["gram"])
            .to_numpy()
            .astype(np.uint32)
            .reshape(-1, order)
        )
        models[language] = CharacterModel(ngrams, language_counts["n"].to_numpy())
    return LanguageModels(order, models)


def _filter_foreign_passages(
    sample_df: DataFrame, order: int, max_deviations: float
) -> DataFrame:
    """Drop foreign-language passages, because a model accepts any text it was trained on.

    The sample is split into two folds, each scored by a single model trained on the other fold's words,
    so that neither unusual formatting nor a mix of the labelled languages makes a passage an outlier.
    """
    words_df = sample_df.withColumn(
        "text", F.regexp_replace("text", r"[^\p{L}\p{M}]+", " ")
    )
    folds = [words_df.filter(F.col("place") % 2 == fold_index) for fold_index in (0, 1)]
    fold_models = [
        _fit_models(fold_df.withColumn("lang", F.lit("any")), order)
        for fold_df in reversed(folds)
    ]
    even_df, odd_df = map(identify_languages, folds, fold_models)
    scored_rows = (
        even_df.union(odd_df)
        .select("lang", "place", _length_bucket("text"), "cross_entropy")
        .dropna()
        .collect()
    )
    if not scored_rows:
        return sample_df
    languages, _, length_buckets, entropy = map(
        np.array, zip(*scored_rows, strict=True)
    )
    thresholds = _compute_thresholds(
        entropy, length_buckets, languages, np.ones(len(entropy)), max_deviations
    )
    outlier_keys = [
        row[:2]
        for row in compress(
            scored_rows, _is_outlier(entropy, length_buckets, languages, thresholds)
        )
    ]
    outliers_df = create_constant_table(
        sample_df.sparkSession, outlier_keys, "lang string, place int"
    )
    return sample_df.join(F.broadcast(outliers_df), ["lang", "place"], "left_anti")


def _calibrate_thresholds(
    fitted: LanguageModels, examples_df: DataFrame, max_deviations: float
) -> LanguageModels:
    """Set thresholds from a histogram by label, length bucket and 0.02-bit bin, deduplicated on `draw`."""
    bin_key = F.struct(
        _length_bucket("text"), (F.ceil(F.col("cross_entropy") * 50) / 50).alias("bits")
    )
    deduped_df = (
        identify_languages(examples_df, fitted)
        .groupBy("lang", "draw")
        .agg(F.min(bin_key).alias("cell"))
    )
    histogram = (
        deduped_df.groupBy("lang", "cell.octave", "cell.bits")
        .count()
        .dropna()
        .collect()
    )
    if not histogram:
        return fitted
    languages, length_buckets, entropy, counts = map(
        np.array, zip(*histogram, strict=True)
    )
    return dataclasses.replace(
        fitted,
        bulks=_compute_thresholds(
            entropy, length_buckets, languages, counts, max_deviations
        ),
    )


def _length_bucket(text: str) -> Column:
    return F.floor(F.log2(F.length(text) + 0.5)).alias("octave")


def _compute_thresholds(
    entropy: np.ndarray,
    length_buckets: np.ndarray,
    languages: np.ndarray,
    counts: np.ndarray,
    max_deviations: float,
) -> dict[str, EntropyThreshold]:
    thresholds = {}
    for language in set(languages.tolist()):
        mask = languages == language
        weighted_median = partial(
            np.quantile, q=0.5, weights=counts[mask], method="inverted_cdf"
        )
        median_entropy = float(weighted_median(entropy[mask]))
        mad = weighted_median(
            np.abs(_excess_entropy(entropy[mask], length_buckets[mask], median_entropy))
        )
        thresholds[language] = EntropyThreshold(
            median_entropy, max(max_deviations * mad, _MIN_REJECTION_THRESHOLD)
        )
    return thresholds


def _is_outlier(
    entropy: np.ndarray,
    length_buckets: np.ndarray,
    languages: np.ndarray,
    thresholds: Mapping[str, EntropyThreshold],
) -> np.ndarray:
    """Flag texts that exceed their language's threshold. Languages without a threshold have no outliers."""
    median_entropy, limits = (
        np.array(
            [
                thresholds.get(language, EntropyThreshold(0, np.inf))
                for language in languages
            ]
        )
        .reshape(-1, 2)
        .T
    )
    return _excess_entropy(entropy, length_buckets, median_entropy) > limits


def _excess_entropy(
    entropy: np.ndarray, length_buckets: np.ndarray, median_entropy: np.ndarray | float
) -> np.ndarray:
    """Return the cross-entropy in excess of the median, scaled down for short texts."""
    return (entropy - median_entropy) / np.sqrt(
        1 + _SHORT_TEXT_CHARS / 2.0**length_buckets
    )


def _count(texts: pa.Array, languages: pa.Array, order: int) -> Iterable:
    labels, ngrams, counts = [], [], []
    for language in languages.unique():
        for segment in iter_segments(
            texts.filter(pc.equal(languages, language)).to_pylist(), order
        ):
            segment_counts = np.bincount(
                segment.occurrences, minlength=len(segment.grams)
            )
            labels.append(pa.repeat(language, np.count_nonzero(segment_counts)))
            ngrams.append(segment.grams[segment_counts > 0])
            counts.append(segment_counts[segment_counts > 0])
    ngrams = pa.FixedSizeListArray.from_arrays(
        np.concatenate(ngrams).ravel().astype(np.int32), order
    )
    return pa.concat_arrays(labels), ngrams, np.concatenate(counts)


def _identify_batch(batch: pa.Array, fitted: LanguageModels) -> Iterable:
    texts = batch.fill_null("").to_pylist()
    has_no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
    if not fitted.models:
        return (
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            [None] * len(texts),
            has_no_letters,
        )
    total_bits = np.zeros((len(fitted.models), len(texts)))
    ngram_counts = np.zeros(len(texts))
    for segment in iter_segments(texts, fitted.order):
        occurrences = segment.occurrences.astype(np.intp)
        ngram_counts[segment.texts] += np.diff(segment.starts, append=len(occurrences))
        for model_bits, model in zip(total_bits, fitted.models.values(), strict=True):
            # Round to multiples of 2**-20 so the sums are exact and independent of segment boundaries.
            surprisal = np.rint(model.bits(segment.grams) * 2**20) / 2**20
            model_bits[segment.texts] += np.add.reduceat(
                surprisal.take(occurrences), segment.starts
            )
    languages = np.array(list(fitted.models), object)[total_bits.argmin(axis=0)]
    entropy = total_bits.min(axis=0) / np.maximum(ngram_counts, 1)
    score = 1 / np.exp2(total_bits.min(axis=0) - total_bits).sum(axis=0)
    length_buckets = np.array([len(text).bit_length() - 1 for text in texts])
    rejected = has_no_letters | _is_outlier(
        entropy, length_buckets, languages, fitted.bulks
    )
    languages[has_no_letters], score[has_no_letters] = UNDETERMINED, 0
    return languages, score, pa.array(entropy, mask=has_no_letters), rejected
