import pyarrow.compute as pc
from pyspark.sql import functions as F

from trackmill.llm import tasks
from trackmill.workspace import session_settings


def test_texts_are_processed_once_in_bounded_slices(spark):
    texts_df = spark.range(40, numPartitions=1).select(
        "id", F.repeat(F.lit("x"), tasks.SLICE_BYTES // 4).alias("text")
    )
    counts_df = tasks.add_computed_columns(
        texts_df, lambda batch: [[len(batch)] * len(batch)], ["text"], "rows int"
    )
    counts_df = counts_df.filter("rows > 0")
    assert (
        counts_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert counts_df.select("id", "rows").collect() == [(i, 4) for i in range(40)]


def test_groups_spanning_arrow_batches_are_not_split(spark):
    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    sizes_df = tasks.map_groups(
        df,
        "key",
        lambda table: pc.value_counts(table["key"]).flatten(),
        "key long, n long",
        10,
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert sorted(sizes_df.collect()) == [(key, 2 * key + 1) for key in range(20)]


def test_checkpoint_for_joins_avoids_extra_shuffle_and_sort(spark):
    checkpointed_df = tasks.checkpoint_for_joins(
        spark.range(1000).selectExpr("id % 100 AS key", "id"), ["key"]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = checkpointed_df.join(
            spark.range(50).selectExpr("id * 3 AS key"), "key"
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
        assert joined_df.count() == 340
