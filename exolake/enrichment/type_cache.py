"""Cache planet types so that later runs do not refetch the same pages."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.functions.cells import is_present, text_value
from exolake.functions.labels import UNKNOWN
from exolake.operators.columns import empty_dataframe
from exolake.operators.keys import keep_last
from exolake.schemas import TEXT, TYPE_CACHE, build_schema
from exolake.sources.csv_files import read_optional, write_csv
from exolake.sources.tables import table_path
from exolake.storage.scratch import resolve_output_path
from exolake.storage.versions import VersionedFolder

CACHE_SCHEMA = build_schema(pl_name=TEXT, planet_type=TEXT)
_TABLE_NAME = "planet_types"


@dataclass(frozen=True)
class TypeCache:
    """Planet types keyed by exact planet name, stored as versioned UTF-8 CSV with a header row.

    Until the first version is saved to `output_dir`, entries are read from `seed_path`, an external
    cache file that may contain duplicate names and is never modified.
    """

    spark: SparkSession
    output_dir: str
    seed_path: str | None = None

    @classmethod
    def seeded_from(cls, spark: SparkSession, data_dir: str, output_dir: str) -> Self:
        """Create a cache for `output_dir`, seeded from the cache file in `data_dir`."""
        return cls(spark, output_dir, table_path(data_dir, "type_cache"))

    @property
    def folder(self) -> VersionedFolder:
        """The directory that holds the saved cache versions."""
        return VersionedFolder(self.spark, f"{self.output_dir}/type_cache")

    def read(self) -> DataFrame:
        """Return one entry per name. A missing or malformed cache is treated as empty."""
        if versions := self.folder.versions():
            latest_path = versions[-1].path(_TABLE_NAME)
            return read_optional(self.spark, "type cache", latest_path, CACHE_SCHEMA)
        if self.seed_path is None:
            return empty_dataframe(self.spark, CACHE_SCHEMA)
        return deduplicate_cache_entries(
            read_optional(self.spark, "type cache", self.seed_path, TYPE_CACHE)
        )

    def save(self, entries: DataFrame) -> None:
        """Overwrite all entries. The previous version stays readable until the write completes."""
        version = self.folder.draft()
        write_csv(entries.select(*CACHE_SCHEMA.names), version.path(_TABLE_NAME))
        version.publish()


def deduplicate_cache_entries(entries: DataFrame) -> DataFrame:
    """Keep the last entry per name by `line_no`, filling missing types with 'Unknown'."""
    latest = keep_last(
        entries.where(is_present(F.col("pl_name"))), ["pl_name"], ["line_no"]
    )
    planet_type = F.coalesce(text_value(F.col("planet_type")), F.lit(UNKNOWN))
    return latest.select("pl_name", planet_type.alias("planet_type"))


def type_cache_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the cache to one entry per name, then read back and return the saved version."""
    cache = TypeCache.seeded_from(
        spark, data_dir, resolve_output_path(spark, output_dir)
    )
    cache.save(cache.read())
    return cache.read()
