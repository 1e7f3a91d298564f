"""Builders for small test corpora. All text is synthetic, generated from syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.workspace import create_constant_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "th er in an he ing tion ly wh st ed ou".split(),
    "bb": "sch ein ung keit ver ge en ach ö ß lich er".split(),
    "cc": "eau oi que ment é è aux ier en le ç tre".split(),
}

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key id document content start stop anchor size count place draw first root node origin length offset ids slot "
    "fingerprint kept removed score rejected lang_pred pseudonyms decoded sequence_id host path rule verdict trust "
    "weight target scope order sent level depth message_id vector part shard dimension rank"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a multi-partition DataFrame, adding any `CONFLICTING_COLUMNS` not already in the schema."""
    df = create_constant_table(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with conflicting columns from (doc_id, text) or (doc_id, text, lang) rows."""
    padded_rows = (
        (doc_id, text, *(lang or [None]), None, len(text) if text else None)
        for doc_id, text, *lang in rows
    )
    return make_df_with_conflicting_columns(spark, padded_rows, DOCUMENTS_SCHEMA)
