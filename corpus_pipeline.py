"""Pipeline that converts raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.llm import stages
from trackmill.llm.queries import read_corpus_table
from trackmill.llm.tasks import materialize_compressed
from trackmill.workspace import releasing_tables

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.remove_repeated_passages),
    ("pii", stages.replace_personal_data),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and read by the next stage.
    Once that stage has written its own output, its input and intermediate tables are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        with releasing_tables():
            return materialize_compressed(
                stage(spark, run_stages(num_stages - 1), sf_dir), name, keep=True
            )

    return run_stages(len(STAGES))
