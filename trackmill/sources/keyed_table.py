"""A published merge-on-read table with one row per key, supporting upserts without full rewrites."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackmill.operators.skew import filter_by_keys
from trackmill.operators.versions import get_latest_versions
from trackmill.sources.warehouse import Draft, Snapshot

MAX_PARTS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table that appends changes and resolves the latest row per key on read, using the `order` columns.

    An upsert writes only its own rows, and duplicate or late upserts are safe.
    At `MAX_PARTS`, the newest parts are compacted, along with any older part no larger than the parts
    after it combined. A large table is therefore rewritten only once the changes add up to its own size.
    """

    name: str
    key: str
    order: Sequence[str]

    def read(self, snapshot: Snapshot) -> DataFrame:
        df = snapshot.read(self.name)
        return (
            df
            if len(snapshot.folders(self.name)) == 1
            else get_latest_versions(df, self.key, self.order)
        )

    def look_up(self, snapshot: Snapshot, rows: DataFrame) -> DataFrame:
        """Return the latest row for each key in `rows`, filtering by key before deduplicating."""
        versions = filter_by_keys(
            snapshot.read(self.name), rows.select(self.key).distinct()
        )
        return get_latest_versions(versions, self.key, self.order)

    def upsert(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Upsert `rows`, which must have at most one row per key, and return the written rows."""
        if len(draft.folders(self.name)) >= MAX_PARTS:
            self._compact(draft)
        return draft.append(self.name, rows)

    def _compact(self, draft: Draft) -> None:
        sizes = draft.part_sizes(self.name)
        start = next(
            (part for part, size in enumerate(sizes) if size <= sum(sizes[part + 1 :])),
            len(sizes) - 2,
        )
        draft.replace_parts(
            self.name,
            start,
            get_latest_versions(draft.read(self.name, start), self.key, self.order),
        )
