"""Parquet streaming sinks with exactly-once semantics across restarts.

Each micro-batch is written to its own directory and committed by an empty marker file, `_commits/<batch>/<folder>`.
Commits need no renames, so they are also safe on object stores. After a restart, Spark replays the last batch with
the same ID; the write is skipped if that batch already has a commit marker.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from prepmill.functions.buckets import hash_bucket
from prepmill.operators.sizing import shuffle_partition_count
from prepmill.sources import files
from prepmill.workspace import materialize, scratch_scope


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        return self._read_folders(self._committed("*"))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._committed(batch_id):
            # A stateful stream commits its state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_dir = files.OwnedFolder(self.spark, self.path, f"batch-{batch_id}")
        self._store(batch_df, batch_dir, batch_id)
        files.write_bytes(
            self.spark, f"{self.path}/_commits/{batch_id}/{batch_dir.name}", b""
        )

    def _store(
        self, batch_df: DataFrame, batch_dir: files.OwnedFolder, batch_id: int
    ) -> None:
        batch_df.write.parquet(batch_dir.path, mode="append")

    def _committed(self, batch_pattern: int | str) -> list[str]:
        return [
            marker.name
            for marker in files.list_matching(
                self.spark, f"{self.path}/_commits/{batch_pattern}/*"
            )
        ]

    def _read_folders(self, names: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )


class UpsertTable(AppendTable):
    """A table with one current row per `key`. `merge` combines the existing and incoming rows for each key into one.

    Rows are hash-partitioned into `buckets` buckets, defaulting to the shuffle partition count at table creation. Each
    batch rewrites only the affected buckets and saves a manifest of current bucket paths, so stale rows are never read.
    Directories written by this instance are deleted once they have been unreferenced for `keep_batches` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        buckets: int | None = None,
        keep_batches: int = 10,
    ):
        super().__init__(spark, path, schema)
        self._key = list(key)
        self._merge = merge
        self._keep_batches = keep_batches
        self._initial_buckets = buckets or shuffle_partition_count(spark)
        self._last_needed: dict[files.OwnedFolder, int] = {}

    def read(self) -> DataFrame:
        return self._read_folders(filter(None, self._buckets()))

    def _buckets(self, batch_id: int | None = None) -> list[str | None]:
        """Return each bucket's relative path as of `batch_id`, falling back to the latest committed batch."""
        committed_dirs = [] if batch_id is None else self._committed(batch_id)
        if not committed_dirs:
            batch_ids = sorted(
                int(entry.name)
                for entry in files.list_matching(self.spark, f"{self.path}/_commits/*")
            )
            committed_dirs = next(
                filter(None, map(self._committed, reversed(batch_ids))), []
            )
        if not committed_dirs:
            return [None] * self._initial_buckets
        return files.read_json(
            self.spark, f"{self.path}/{committed_dirs[0]}/buckets.json"
        )

    def _store(
        self, batch_df: DataFrame, batch_dir: files.OwnedFolder, batch_id: int
    ) -> None:
        bucket_paths, batch_df = self._buckets(batch_id - 1), materialize(batch_df)
        self._remove_outdated(bucket_paths, batch_id)
        bucket_col = hash_bucket(len(bucket_paths), *self._key)
        affected_buckets = [
            bucket_id
            for (bucket_id,) in batch_df.select(bucket_col).distinct().collect()
        ]
        existing_df = self._read_folders(
            filter(None, (bucket_paths[bucket_id] for bucket_id in affected_buckets))
        )
        merged_df = self._merge(batch_df.unionByName(existing_df)).withColumn(
            "bucket", bucket_col
        )
        merged_df.hint("rebalance", "bucket").write.parquet(
            batch_dir.path, mode="append", partitionBy="bucket"
        )
        for bucket_id in affected_buckets:
            bucket_paths[bucket_id] = f"{batch_dir.name}/bucket={bucket_id}"
        files.write_json(self.spark, f"{batch_dir.path}/buckets.json", bucket_paths)
        self._last_needed[batch_dir] = batch_id

    def _remove_outdated(self, buckets: Sequence[str | None], batch_id: int) -> None:
        referenced_dirs = {
            bucket_path.split("/")[0] for bucket_path in buckets if bucket_path
        }
        for batch_dir, last_referenced_batch in list(self._last_needed.items()):
            if batch_dir.name in referenced_dirs:
                self._last_needed[batch_dir] = batch_id
            elif batch_id - last_referenced_batch > self._keep_batches:
                batch_dir.remove()
                del self._last_needed[batch_dir]


def start_table_stream(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: AppendTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each transformed micro-batch to `table`, resuming from any existing checkpoint.

    With a trigger `interval` such as "10 seconds", the query runs indefinitely; otherwise it stops after processing
    all available data. Scratch tables are deleted after each batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            table.write(transform(batch_df), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
