"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def get_session(
    name: str = "trackmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shared directory are set via spark-submit or `settings`."""
    options = {"spark.ui.enabled": "false", **(settings or {})}
    spark = SparkSession.builder.appName(name).config(map=options).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set("spark.sql.shuffle.partitions", str(sc.defaultParallelism))
    return spark
