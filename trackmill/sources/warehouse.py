"""Atomic publishing of Parquet tables: readers see either the complete new release or the previous one.

A job stages each table in a folder that no published table uses, then commits them all by
creating one small release manifest that lists those folders::

    location/_releases/1.json
    location/tracks/slot-0/...
    location/tracks/slot-1/...

A job that fails partway publishes nothing. Folders are reused rather than deleted, so a running
query can survive one new release, but not two. Before writing to a folder, a job claims it by
exclusively creating a marker file. If two jobs run concurrently, the second to commit therefore
fails without having modified the other's tables. Folders claimed by a job that never published are
not reused.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import suppress
from functools import partial
from itertools import count
from typing import NotRequired, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackmill.functions.sql import quoted
from trackmill.sources.filesystem import SharedPath
from trackmill.workspace import run_concurrently

logger = logging.getLogger(__name__)


class _TableMetadata(TypedDict):
    schema: dict
    slots: list[int]
    freed_by: NotRequired[
        dict[str, int]
    ]  # maps each previously used slot to the release that freed it


class Snapshot:
    """A view of the tables published at a location, as of the time this object was created."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.number = self._latest_number()
        self._tables: dict[str, _TableMetadata] = {}
        if self.number:
            self._tables = json.loads(self._release_file(self.number).read_text())

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders, for use by external tools."""
        return [self._folder(name, slot) for slot in self._slots(name)]

    def part_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each of a table's folders, oldest first."""
        return [SharedPath(self.spark, folder).size() for folder in self.folders(name)]

    def schema(self, name: str) -> StructType:
        if name not in self:
            raise LookupError(f"No table {name!r} is published at {self.location}.")
        return StructType.fromJson(self._tables[name]["schema"])

    def read(self, name: str, first_part: int = 0) -> DataFrame:
        """Read a table from `first_part` onward, preserving the column order it was written with."""
        return self._scan(self.schema(name), *self.folders(name)[first_part:])

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, for use with `spark.sql`."""
        for name in self.names:
            self.read(name).createOrReplaceTempView(name)

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .selectExpr(*map(quoted, schema.names))
        )

    def _slots(self, name: str) -> list[int]:
        return self._tables[name]["slots"] if name in self else []

    def _folder(self, name: str, slot: int) -> str:
        return f"{self.location}/{name}/slot-{slot}"

    def _release_file(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/_releases/{number}.json")

    def _latest_number(self) -> int:
        """Find the latest release by exponential search. Numbers are consecutive from 1, so no listing is needed."""
        upper_bound = 1
        while self._release_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._release_file(n).exists(),
        )


class Draft(Snapshot):
    """The uncommitted next release of a location. As a context manager, it publishes unless the block raises."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._published = {name: self._slots(name) for name in self.names}

    @property
    def written(self) -> list[str]:
        """The names of the tables written by this draft, excluding those carried over unchanged."""
        return [
            name
            for name in self.names
            if self._slots(name) != self._published.get(name)
        ]

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.publish()

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the written rows. `rows` may read from the table being replaced."""
        return self._write(name, rows, partition_by, keep=[])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append to an unpartitioned table without rewriting it, and return the written rows."""
        return self._write(name, rows, (), keep=self._slots(name))

    def replace_parts(self, name: str, first_part: int, rows: DataFrame) -> DataFrame:
        """Replace an unpartitioned table's parts from `first_part` onward, and return the written rows."""
        return self._write(name, rows, (), keep=self._slots(name)[:first_part])

    def check_current(self) -> None:
        """Fail fast if `publish` would conflict with a release published since this draft was created."""
        if self._release_file(self.number + 1).exists():
            raise FileExistsError(
                f"Another job has published release {self.number + 1} of {self.location}."
            )

    def publish(self) -> None:
        """Atomically commit all written tables. Fails if another job has published in the meantime."""
        self._release_file(self.number + 1).create_text(json.dumps(self._tables))
        logger.info(
            "Published %s as release %d of %s",
            self.written,
            self.number + 1,
            self.location,
        )

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str], keep: list[int]
    ) -> DataFrame:
        used_slots = {*self._published.get(name, ()), *self._slots(name)}
        freed_by = self._tables.get(name, {}).get("freed_by", {})
        slot = next(
            slot
            for slot in count()
            if slot not in used_slots and self._claim(name, slot, freed_by)
        )
        if partition_by:
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            rows = rows.hint("rebalance", *partition_by)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self._folder(name, slot))
        freed_by = freed_by | {
            str(old_slot): self.number + 1
            for old_slot in self._slots(name)
            if old_slot not in keep
        }
        self._tables[name] = _TableMetadata(
            schema=rows.schema.jsonValue(), slots=[*keep, slot], freed_by=freed_by
        )
        return self._scan(rows.schema, self._folder(name, slot))

    def _claim(self, name: str, slot: int, freed_by: dict[str, int]) -> bool:
        """Try to claim a slot. Return True if this is the first claim since the slot was last freed."""
        claim_path = f"{self.location}/_claims/{name}/slot-{slot}-after-{freed_by.get(str(slot), 0)}"
        with suppress(FileExistsError):
            SharedPath(self.spark, claim_path).create_text("")
            return True
        return False


def publish(location: str, /, **tables: DataFrame) -> Snapshot:
    """Write tables concurrently and publish them atomically, replacing any with the same names."""
    spark = next(iter(tables.values())).sparkSession
    with Draft(spark, location) as draft:
        run_concurrently(
            spark, *(partial(draft.replace, name, df) for name, df in tables.items())
        )
    return Snapshot(spark, location)
