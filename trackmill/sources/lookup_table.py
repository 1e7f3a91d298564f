"""A published write-once table optimized for looking up a few keys at a time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.operators.skew import filter_by_keys
from trackmill.sources.warehouse import Draft, Snapshot
from trackmill.workspace import get_input_bytes

SOURCE_BYTES_PER_BUCKET = 512 * 2**20
MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class LookupTable:
    """A table partitioned by the hash bucket of its key, so a lookup scans at most one bucket per key."""

    name: str
    key: str

    def write(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Write the table and return the written rows. The bucket count is stored in the schema metadata."""
        buckets = min(get_input_bytes(rows) // SOURCE_BYTES_PER_BUCKET + 1, MAX_BUCKETS)
        bucketed = rows.select(
            "*", self._bucket(buckets).alias("bucket", metadata={"buckets": buckets})
        )
        return draft.replace(self.name, bucketed, partition_by=["bucket"]).drop(
            "bucket"
        )

    def look_up(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return all rows whose key is in the single-column DataFrame `keys`."""
        buckets = snapshot.schema(self.name)["bucket"].metadata["buckets"]
        df = snapshot.read(self.name)
        if buckets > 1:
            bucket_ids = [
                bucket
                for (bucket,) in keys.select(self._bucket(buckets)).distinct().collect()
            ]
            df = df.filter(F.col("bucket").isin(bucket_ids))
        return filter_by_keys(df.drop("bucket"), keys)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets))
