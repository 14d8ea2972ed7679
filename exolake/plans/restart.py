"""Recovery drill: fail a refresh partway through its table writes, then rerun it."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from exolake.enrichment.fetching import PageFetcher
from exolake.plans.refresh import RefreshSources, refresh_catalog
from exolake.storage.scratch import resolve_output_path
from exolake.storage.versions import Version
from exolake.warehouse.publishing import ReportHandler, Warehouse, log_report


class SimulatedFailure(Exception):
    """Raised deliberately to abort the drill's first run."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse whose loads fail after the lookup tables and systems are written."""

    def write_tables(
        self, version: Version, tables: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write three of the five tables, then raise `SimulatedFailure`."""
        version.write(
            {name: tables[name] for name in ("methods", "facilities", "systems")}
        )
        raise SimulatedFailure


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_report: ReportHandler = log_report,
) -> DataFrame:
    """Run the drill and return each published planet with the run that last requested its page."""
    sources = RefreshSources.from_folder(spark, data_dir)
    output_path = resolve_output_path(spark, output_dir)

    failing_warehouse = FaultInjectingWarehouse(spark, output_path)
    versions_before = failing_warehouse.folder.versions()
    with suppress(SimulatedFailure):
        refresh_catalog(sources, output_path, warehouse=failing_warehouse)
    if failing_warehouse.folder.versions() != versions_before:
        raise RuntimeError("The stopped run changed what readers see")

    planets = refresh_catalog(sources, output_path).published(on_report).planets
    latest_responses = PageFetcher(sources.site, output_path).last_answers(spark)
    return planets.select(
        "pl_name", "star_name", "method_id", "facility_id", "planet_type"
    ).join(
        latest_responses.selectExpr("pl_name", "run AS fetched_in_run"),
        "pl_name",
        "left",
    )
