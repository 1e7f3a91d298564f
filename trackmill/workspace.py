"""Materialization of intermediate results, so they remain reusable after an executor is lost.

Large results are written to the shared folder set by ``spark.checkpoint.dir``. Small results
are inlined in the query plan as local relations instead.
"""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from trackmill.functions.sql import quoted
from trackmill.sources.filesystem import TemporaryFolder

SMALL_TABLE_ROWS = 50_000
SMALL_TABLE_BYTES = 32 * 2**20

# Below this input size, recomputing a result is faster than materializing it.
CHEAP_INPUT_BYTES = 64 * 2**20

_Result = TypeVar("_Result")
_folder_lock = threading.Lock()
_active_scopes: ContextVar[tuple[list[TemporaryFolder], ...]] = ContextVar(
    "open_blocks", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder:
            return folder
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackmill-"))
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared folder. It is retained until the application ends."""
    return TemporaryFolder(spark, get_shared_folder(spark), purpose).path


@contextmanager
def releasing_tables() -> Iterator[None]:
    """Delete the tables materialized in this scope on exit. Also works as a decorator."""
    folders: list[TemporaryFolder] = []
    token = _active_scopes.set((*_active_scopes.get(), folders))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    df: DataFrame,
    purpose: str,
    keep: bool = False,
    partition_by: Sequence[str] = (),
    **parquet_options: str,
) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back, so later scans benefit from column pruning.

    The table is deleted when the innermost `releasing_tables` scope exits, or its parent scope if
    `keep` is set. Without such a scope, it is retained until the application ends.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark), purpose)
    scopes = _active_scopes.get()[: -1 if keep else None]
    if scopes:
        scopes[-1].append(folder)
    df.write.options(**parquet_options).parquet(
        f"{folder.path}/rows", partitionBy=list(partition_by) or None
    )
    return spark.read.schema(df.schema).parquet(f"{folder.path}/rows")


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and local relations that `df` reads, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def has_large_input(df: DataFrame) -> bool:
    return get_input_bytes(df) > CHEAP_INPUT_BYTES


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    prev_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in prev_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def compact_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing one small file per input task."""
    return df.hint("rebalance")


def materialize_if_small(
    df: DataFrame, max_rows: int | None = None
) -> DataFrame | None:
    """Return `df` as a local relation that is safe to broadcast, or None if it exceeds the row or byte limit.

    The byte size is checked on an executor, so a few huge rows are never collected to the driver.
    """
    if max_rows is None:
        if df.isLocal():
            return df
        max_rows = SMALL_TABLE_ROWS
    limited = df.limit(max_rows + 1)
    unbounded_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    if unbounded_cols:
        size = " + ".join(
            f"zeroifnull(sum(octet_length(string({quoted(name)}))))"
            for name in unbounded_cols
        )
        rows = limited.agg(
            F.expr(f"IF({size} <= {SMALL_TABLE_BYTES}, collect_list(struct(*)), NULL)")
        ).toArrow()[0]
        if rows.null_count:
            return None
        arrow_table = pa.Table.from_struct_array(rows[0].values)
    else:
        arrow_table = limited.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, df.schema)
        if len(arrow_table) <= max_rows
        else None
    )


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a typically small result as a local relation (`isLocal`) if it fits, otherwise as files.

    Either way, Spark has accurate size statistics and broadcasts it in a join only if it is small enough.
    If the input is large, the result is written before its size is checked, to avoid computing it twice.
    """
    if df.isLocal():
        return df
    is_materialized = _is_scan_only(df)
    if not is_materialized and has_large_input(df):
        df = materialize(df, purpose)
        is_materialized = True
    local_df = materialize_if_small(df)
    if local_df is not None:
        return local_df
    return df if is_materialized else materialize(df, purpose)


def _is_scan_only(df: DataFrame) -> bool:
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() == "Project":
        node = node.child()
    return node.nodeName() == "LogicalRelation"


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation from a few rows. It is inlined in the plan, so reading it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` and unpersist it on exit. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], _Result]
) -> list[_Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
