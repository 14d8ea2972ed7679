"""Exactly-once streaming sinks for Parquet tables, with write cost proportional to batch size.

Parquet cannot be updated in place, and rewriting a large table for every micro-batch would not
scale. Each batch therefore publishes only a delta, and the deltas are merged on read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from exolake.operators.keys import keep_last
from exolake.schemas import LONG
from exolake.session import run_concurrently
from exolake.storage.versions import VersionedFolder, read_parquet_folders

type Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table built from the deltas of all published batches.

    `combine` reduces the deltas of several batches, identified by `batch_id`, to one row per key.
    It must give the same result when some of them have already been combined. Every `fold_every`
    batches the table is compacted into a full snapshot, which limits how many parts readers merge.
    """

    folder: str
    schema: StructType
    combine: Transform
    fold_every: int = 32
    # Cached part paths for the next batch, so a running stream lists the directory only once.
    _parts_before: dict[int, list[str]] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._parts(spark)
        df = self._read_parts(spark, parts)
        return (self.combine(df) if len(parts) > 1 else df).select(*self.schema.names)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Publish a batch's changes, one row per key. A retry replaces the earlier attempt."""
        spark = changes.sparkSession
        batch_id_col = F.lit(batch_id).cast(LONG).alias("batch_id")
        df = changes.select(*self.schema.names, batch_id_col)
        previous_parts = self._parts_before.pop(batch_id, None) or self._parts(
            spark, before=batch_id
        )
        should_compact = len(previous_parts) >= self.fold_every
        if should_compact:
            union_df = self._read_parts(spark, previous_parts).unionByName(df)
            df = self.combine(union_df).select(*self.schema.names, batch_id_col)
        version = VersionedFolder(spark, self.folder).draft(batch_id)
        table, retained_parts = (
            ("whole", []) if should_compact else ("changes", previous_parts)
        )
        version.write({table: df})
        version.publish()
        self._parts_before.clear()
        self._parts_before[batch_id + 1] = [*retained_parts, version.path(table)]

    def _parts(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """Return one path per batch, newest first, back to and including the last full snapshot."""
        versions = VersionedFolder(spark, self.folder).versions()
        versions_by_batch = {
            v.number: v for v in versions if before is None or v.number < before
        }
        parts = []
        for version in reversed(versions_by_batch.values()):
            if version.has("whole"):
                return [*parts, version.path("whole")]
            parts.append(version.path("changes"))
        return parts

    def _read_parts(self, spark: SparkSession, parts: Sequence[str]) -> DataFrame:
        return read_parquet_folders(
            spark, parts, StructType([*self.schema, StructField("batch_id", LONG)])
        )


def upsert_by_key(*keys: str) -> Transform:
    """Return a `combine` function that keeps the row from the latest batch for each key."""
    return partial(keep_last, keys=keys, order_by=["batch_id"])


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that resumes from `checkpoint_dir`.

    If `every` is a trigger interval such as '1 minute', the query keeps running. Otherwise it
    processes all available files and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_upserts(
    aggregates: DataFrame, table: StreamTable, every: str | None
) -> StreamingQuery:
    """Start a query that upserts the updated groups of a streaming aggregation into `table`."""
    writer = aggregates.writeStream.outputMode("update").foreachBatch(table.merge)
    return start(writer, f"{table.folder}/_checkpoint", every)


def start_merges(
    stream_df: DataFrame, *targets: tuple[StreamTable, Transform], every: str | None
) -> StreamingQuery:
    """Start a query that merges a stateless stream into one or more tables.

    Each target pairs a table with the transform that derives its changes from a micro-batch.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_tasks = [
            partial(table.merge, transform(batch_df), batch_id)
            for table, transform in targets
        ]
        run_concurrently(batch_df.sparkSession, *merge_tasks)

    main_table, _ = targets[0]
    writer = stream_df.writeStream.foreachBatch(merge_batch)
    return start(writer, f"{main_table.folder}/_checkpoint", every)
