"""Publish multiple tables atomically by writing them to a new directory, then a commit marker.

    <root>/0000000007-3f9c1a2b/<table>/part-...    written first, not yet visible to readers
    <root>/_published/0000000007-3f9c1a2b          empty marker, created after all writes finish

Nothing is overwritten or deleted, so a job can safely fail at any point and can read the version
it is replacing. Each root directory supports only one writer at a time.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from exolake.operators.columns import empty_dataframe
from exolake.session import run_concurrently
from exolake.storage import files

_MARKER_FOLDER = "_published"


@dataclass(frozen=True)
class Version:
    """A directory of tables that becomes visible to readers once published."""

    spark: SparkSession
    root: str
    name: str

    @property
    def number(self) -> int:
        """The version's sequence number."""
        return int(self.name.partition("-")[0])

    def path(self, table: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.root}/{self.name}/{table}"

    def has(self, table: str) -> bool:
        """Return whether this version contains the table."""
        return files.exists(self.spark, self.path(table))

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables concurrently as Parquet and read them back."""
        write_tasks = [
            partial(self._write_table, name, df) for name, df in tables.items()
        ]
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def publish(self) -> None:
        """Create the commit marker that makes this version visible to readers."""
        files.create_marker(self.spark, f"{self.root}/{_MARKER_FOLDER}/{self.name}")

    def _write_table(self, table: str, df: DataFrame) -> DataFrame:
        df.write.parquet(self.path(table))
        return read_parquet_folders(self.spark, [self.path(table)], df.schema)


@dataclass(frozen=True)
class VersionedFolder:
    """A directory whose tables are updated only by publishing a new version."""

    spark: SparkSession
    root: str

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        names = files.list_names(self.spark, f"{self.root}/{_MARKER_FOLDER}")
        return [Version(self.spark, self.root, name) for name in names]

    def draft(self, number: int | None = None) -> Version:
        """Return a new unpublished version. `number` defaults to the latest published plus one."""
        if number is None:
            number = max((version.number for version in self.versions()), default=0) + 1
        return Version(self.spark, self.root, f"{number:010d}-{uuid4().hex[:8]}")

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write and publish the tables as a single version, and return the written tables."""
        version = self.draft()
        written_tables = version.write(tables)
        version.publish()
        return written_tables

    def locate(self, tables: Iterable[str]) -> dict[str, str]:
        """Return each table's path in the latest version that has it. Omit unpublished tables."""
        newest_first = self.versions()[::-1]
        latest_versions = {
            table: next((v for v in newest_first if v.has(table)), None)
            for table in tables
        }
        return {
            table: version.path(table)
            for table, version in latest_versions.items()
            if version
        }

    def read(self, **schemas: StructType) -> dict[str, DataFrame]:
        """Read the latest published version of each table. Unpublished tables are empty."""
        paths = self.locate(schemas)
        return {
            table: read_parquet_folders(
                self.spark, [paths[table]] if table in paths else [], schema
            )
            for table, schema in schemas.items()
        }


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet directories with an explicit schema."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )
