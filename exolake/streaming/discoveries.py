"""Streaming jobs that ingest new planets, update the summary, and alert on habitable planets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from exolake.analytics.views import (
    SUMMARY_AVERAGES,
    SUMMARY_KEYS,
    discovery_totals,
    summary_from_totals,
)
from exolake.extract.replies import parse_replies, unusable_replies
from exolake.functions.zones import calculated_zone_status, is_habitable
from exolake.operators.keys import drop_null_keys, keep_first
from exolake.schemas import (
    AXIS,
    DOUBLE,
    INT,
    LONG,
    PLANET_MEASURES,
    PLANETS,
    TEXT,
    build_schema,
)
from exolake.sources.tables import stream_parquet, stream_table, table_path
from exolake.storage.scratch import resolve_output_path
from exolake.storage.versions import VersionedFolder
from exolake.streaming.sinks import StreamTable, upsert_by_key, start, start_merges
from exolake.warehouse.catalog import (
    TABLES,
    Catalog,
    read_stored_table,
    read_stored_tables,
    read_tables_as_of,
)

ALERTS_SCHEMA = build_schema(
    row_no=LONG, pl_name=TEXT, hostname=TEXT, hz_status=TEXT, is_new=BooleanType()
)

_NEW_PLANETS_SCHEMA = build_schema(
    pl_name=TEXT,
    reply_id=LONG,
    line_no=INT,
    star_name_api=TEXT,
    discovery_year=INT,
    **dict.fromkeys(PLANET_MEASURES, DOUBLE),
)
_INVALID_RESPONSES_SCHEMA = build_schema(reply_id=LONG, reason=TEXT)
_TOTALS_COLUMNS = {
    "number_of_planets": LONG,
    **{f"{column}_sum": DOUBLE for column in SUMMARY_AVERAGES.values()},
    **{f"{column}_count": LONG for column in SUMMARY_AVERAGES.values()},
}

_first_per_planet = partial(
    keep_first, keys=["pl_name"], order_by=["reply_id", "line_no"]
)


def new_planets_table(output_dir: str) -> StreamTable:
    """Return the table with the first record, in request order, of each planet not yet stored."""
    return StreamTable(
        f"{output_dir}/new_planets", _NEW_PLANETS_SCHEMA, _first_per_planet
    )


def invalid_responses_table(output_dir: str) -> StreamTable:
    """Return the table of archive responses that produced no rows, with the reason for each."""
    return StreamTable(
        f"{output_dir}/unusable_replies",
        _INVALID_RESPONSES_SCHEMA,
        upsert_by_key("reply_id"),
    )


def discovery_totals_table(output_dir: str) -> StreamTable:
    """Return the table of sums and counts from which `summary_from_totals` builds the summary."""
    schema = build_schema(**dict.fromkeys(SUMMARY_KEYS, TEXT), **_TOTALS_COLUMNS)
    return StreamTable(
        f"{output_dir}/discovery_totals", schema, _sum_totals, fold_every=1
    )


def start_response_ingest(
    responses: DataFrame,
    stored_planets: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `new_planets_table` and `invalid_responses_table`."""

    def get_new_planets(batch_df: DataFrame) -> DataFrame:
        parsed_planets = _first_per_planet(
            drop_null_keys(parse_replies(batch_df), "pl_name")
        )
        return parsed_planets.join(stored_planets, "pl_name", "left_anti")

    return start_merges(
        responses,
        (new_planets_table(output_dir), get_new_planets),
        (invalid_responses_table(output_dir), unusable_replies),
        every=every,
    )


def start_discovery_summary(
    planets: DataFrame, catalog: Catalog, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start aggregating planets into `discovery_totals_table`, using parent tables from `catalog`.

    The joins run as a batch job per micro-batch because stateful queries do not use adaptive query
    execution, and so could not split the skewed partition of a star with many planets.
    """

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        return discovery_totals(catalog._replace(planets=batch_df))

    # foreachBatch receives every column of the stream, so prune the columns first.
    pruned_planets = planets.select(
        "star_name", "method_id", "facility_id", "esi", AXIS
    )
    return start_merges(
        pruned_planets,
        (discovery_totals_table(output_dir), compute_totals),
        every=every,
    )


def build_habitable_alerts(
    archive_planets: DataFrame, stars: DataFrame, planets: DataFrame
) -> DataFrame:
    """Return alerts for named archive planets in the calculated habitable zone of a stored star."""
    zone_status = calculated_zone_status(
        F.col("pl_orbsmax").cast("float"), F.col("st_lum")
    )
    return (
        drop_null_keys(archive_planets, "pl_name")
        .join(stars.selectExpr("star_name AS hostname", "st_lum"), "hostname")
        .withColumn("hz_status", zone_status)
        .where(is_habitable(F.col("hz_status")))
        .join(planets.selectExpr("pl_name", "true AS is_stored"), "pl_name", "left")
        .withColumn("is_new", F.isnull("is_stored"))
        .select(*ALERTS_SCHEMA.names)
    )


def start_habitable_alerts(
    archive_planets: DataFrame,
    stars: DataFrame,
    planets: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start appending `build_habitable_alerts` rows to `output_dir`, for `read_alerts` to read."""
    alerts = build_habitable_alerts(archive_planets, stars, planets)
    writer = alerts.writeStream.format("parquet").option(
        "path", f"{output_dir}/alerts/rows"
    )
    return start(writer, f"{output_dir}/alerts/_checkpoint", every)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts from all committed batches."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(f"{output_dir}/alerts/rows")


def stream_reply_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available archive responses and return the new planets."""
    output_path = resolve_output_path(spark, output_dir)
    responses = stream_table(spark, data_dir, "archive_replies")
    start_response_ingest(
        responses, read_stored_table(spark, data_dir, "planets"), output_path
    ).awaitTermination()
    return new_planets_table(output_path).read(spark)


def stream_discovery_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available files of the planets table and return the discovery summary.

    All five tables are read from the same snapshot. Publishing a new version replaces tables, so
    the totals are then recomputed from scratch.
    """
    output_path = resolve_output_path(spark, output_dir)
    published_paths = VersionedFolder(spark, data_dir).locate(TABLES)
    if published_paths:
        output_path = f"{output_path}/as-of-{max(path.split('/')[-2] for path in published_paths.values())}"
    planets_path = published_paths.get(
        "planets", table_path(data_dir, "stored_planets")
    )
    catalog = Catalog(*read_tables_as_of(spark, data_dir, published_paths, TABLES))
    start_discovery_summary(
        stream_parquet(spark, planets_path, PLANETS), catalog, output_path
    ).awaitTermination()
    return summary_from_totals(discovery_totals_table(output_path).read(spark))


def stream_habitable_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available files of the planet extract and return all alerts."""
    output_path = resolve_output_path(spark, output_dir)
    archive_planets = stream_table(spark, data_dir, "archive_planets")
    stars, planets = read_stored_tables(spark, data_dir, "stars", "planets")
    start_habitable_alerts(
        archive_planets, stars, planets, output_path
    ).awaitTermination()
    return read_alerts(spark, output_path)


def _sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*SUMMARY_KEYS).agg(
        *(F.sum(name).alias(name) for name in _TOTALS_COLUMNS)
    )
