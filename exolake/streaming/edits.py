"""Apply a stream of curator updates and deletes to a snapshot of the planets table.

The output directory holds the snapshot and the latest edit for each edited cell. A batch writes
only the cells it changes, and `read_edited_planets` merges them into the snapshot on read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exolake.curation.edits import filter_edits
from exolake.curation.updates import (
    EDITABLE_COLUMNS,
    apply_updates,
    refused_updates,
    get_valid_updates,
)
from exolake.operators.columns import union_all
from exolake.operators.keys import keep_last
from exolake.schemas import LONG, PLANETS, TEXT, build_schema
from exolake.sources.tables import stream_table
from exolake.storage.scratch import resolve_output_path
from exolake.storage.versions import VersionedFolder
from exolake.streaming.sinks import StreamTable, upsert_by_key, start_merges
from exolake.warehouse.catalog import conform_table, read_stored_table

_EDIT_COLUMNS = {
    "edit_id": LONG,
    "pl_name": TEXT,
    "target_column": TEXT,
    "new_value": TEXT,
}

_latest_per_cell = partial(
    keep_last, keys=["pl_name", "target_column"], order_by=["edit_id"]
)


def rejected_updates_table(output_dir: str) -> StreamTable:
    """Return the table of rejected updates, with the reason for each."""
    schema = build_schema(**_EDIT_COLUMNS, reason=TEXT)
    return StreamTable(
        f"{output_dir}/refused_updates", schema, upsert_by_key("edit_id")
    )


def start_planet_edits(
    edits: DataFrame, planets: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start applying a stream of edits. `planets` is snapshotted on the first run only."""
    spark = planets.sparkSession
    if not (snapshot := _snapshot_folder(spark, output_dir)).versions():
        snapshot.publish(planets=conform_table("planets", planets))
    get_rejected_updates = partial(
        refused_updates, planets=snapshot.read(planets=PLANETS)["planets"]
    )
    return start_merges(
        edits,
        (_latest_edits_table(output_dir), _get_latest_edits),
        (rejected_updates_table(output_dir), get_rejected_updates),
        every=every,
    )


def read_edited_planets(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the planets with all committed edits applied. Deletes override later updates."""
    planets = _snapshot_folder(spark, output_dir).read(planets=PLANETS)["planets"]
    edits = _latest_edits_table(output_dir).read(spark)
    is_delete = F.isnull("target_column")
    remaining_planets = planets.join(edits.where(is_delete), "pl_name", "left_anti")
    return apply_updates(remaining_planets, edits.where(~is_delete))


def stream_planet_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available edits and return the editable columns of the remaining planets."""
    output_path = resolve_output_path(spark, output_dir)
    edits = stream_table(spark, data_dir, "catalog_edits")
    start_planet_edits(
        edits, read_stored_table(spark, data_dir, "planets"), output_path
    ).awaitTermination()
    return read_edited_planets(spark, output_path).select("pl_name", *EDITABLE_COLUMNS)


def _snapshot_folder(spark: SparkSession, output_dir: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{output_dir}/unedited_planets")


def _latest_edits_table(output_dir: str) -> StreamTable:
    return StreamTable(
        f"{output_dir}/planet_edits", build_schema(**_EDIT_COLUMNS), _latest_per_cell
    )


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid update per cell, plus delete tombstones (null `target_column`)."""
    deletes = filter_edits(edits, "delete").selectExpr(
        "edit_id", "target_key AS pl_name"
    )
    return _latest_per_cell(union_all([get_valid_updates(edits), deletes]))
