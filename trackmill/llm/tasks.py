"""Utilities for running Python over a corpus in bounded-size chunks and materializing the results."""

import io
import itertools
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackmill.sources.filesystem import SharedPath
from trackmill.workspace import (
    get_input_bytes,
    materialize,
    create_scratch_folder,
    session_settings,
    get_shared_folder,
)

# Target bytes of text per Python call. A document larger than this is never split across slices.
SLICE_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_app_ids: set[str] = set()


def materialize_compressed(
    df: DataFrame, purpose: str, keep: bool = False
) -> DataFrame:
    """Materialize `df` with zstd compression and clean up the shuffle files used to compute it."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose, keep, compression="zstd")


def checkpoint_for_joins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint `df` partitioned and sorted by `keys`, so joins on those keys do not shuffle or sort it again."""
    spark = df.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    # Disable AQE because an adaptive plan does not expose its output partitioning to the checkpoint.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        return df.repartition(*keys).sortWithinPartitions(*keys).checkpoint()


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if its input is too small to use them all; otherwise return it as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if get_input_bytes(df) < cores * SLICE_BYTES else df


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def document_key(id_column: str, text_column: str) -> Column:
    """Return a 16-byte hash of the id and text that distinguishes documents with null or duplicate ids."""
    return F.unhex(F.md5(F.concat_ws(":", F.to_json(F.array(id_column)), text_column)))


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all current and future executors and return its name for `SparkFiles.get`."""
    path = _add_spark_file(spark, content, suffix)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, so it need not be installed, and limit the Arrow batch size.

    Spark defaults to 64 MB batches, and each task holds several copies. An explicit session setting is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _prepared_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(_add_spark_file(spark, archive.getvalue(), ".zip"))
    _prepared_app_ids.add(sc.applicationId)


def add_computed_columns(
    df: DataFrame, func: Callable[..., Iterable], input_cols: list[str], ddl: str
) -> DataFrame:
    """Add the columns declared in `ddl` by calling `func` with one Arrow array per input column.

    The first input column must be string or binary. Each call receives about `SLICE_BYTES` of it.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in _slices(batch.field(0)):
                yield _to_record_batch(
                    func(*batch[start:stop].flatten()), arrow_schema
                ).to_struct_array()

    # Wrap the UDF in explode() so it is evaluated once, however many filters and columns reference its result.
    result_col = temp_column_name()
    input_struct = F.struct(
        *(
            F.col(column).alias(f"input_{position}")
            for position, column in enumerate(input_cols)
        )
    )
    computed_df = df.withColumn(
        result_col, F.explode(F.array(compute_udf(input_struct)))
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_slices(df: DataFrame, func: Callable[..., Iterable], ddl: str) -> DataFrame:
    """Map each slice to any number of rows. `func` is called as in `add_computed_columns`, with all columns."""

    def iter_slices(batches: Batches) -> Batches:
        return (
            batch[start:stop]
            for batch in batches
            for start, stop in _slices(batch.column(0))
        )

    return _map_arrow_chunks(df, iter_slices, lambda chunk: func(*chunk.columns), ddl)


def map_blocks(
    df: DataFrame, func: Callable[[pa.Table], Iterable], ddl: str, rows: int
) -> DataFrame:
    """Apply `func` to each partition in Arrow tables of about `rows` rows."""

    def iter_blocks(batches: Batches) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    return _map_arrow_chunks(df, iter_blocks, func, ddl)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable],
    ddl: str,
    rows: int,
    num_tasks: int | None = None,
) -> DataFrame:
    """Apply `func` to Arrow tables of about `rows` rows, each holding complete groups sorted by the integer `key`.

    Use this when groups are too small and numerous for one call per group. The caller must bound the group size.
    """
    partitioned_df = (
        df.repartition(num_tasks, key) if num_tasks else df.repartition(key)
    )
    return _map_arrow_chunks(
        partitioned_df.sortWithinPartitions(key),
        partial(_batch_complete_groups, key=key, rows=rows),
        func,
        ddl,
    )


def _map_arrow_chunks(
    df: DataFrame, chunker: Callable[[Batches], Iterator], func: Callable, ddl: str
) -> DataFrame:
    prepare_workers(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(func(chunk), schema) for chunk in chunker(batches)
        ),
        ddl,
    )


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
    return itertools.pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )


def _batch_complete_groups(batches: Batches, key: str, rows: int) -> Iterator[pa.Table]:
    buffer, buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = np.flatnonzero(np.r_[keys[0] != last_key, keys[1:] != keys[:-1]])
        offset = 0
        while (
            split_index := np.searchsorted(group_starts, offset + rows - buffered_rows)
        ) < len(group_starts):
            yield pa.Table.from_batches(
                [*buffer, batch[offset : group_starts[split_index]]]
            )
            buffer = []
            buffered_rows = 0
            offset = group_starts[split_index]
        buffer.append(batch[offset:])
        buffered_rows = buffered_rows + len(batch) - offset
        last_key = keys[-1]
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)


def _add_spark_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    path = f"{create_scratch_folder(spark, 'shipped')}/{uuid.uuid4().hex}{suffix}"
    SharedPath(spark, path).create_bytes(content)
    return path
