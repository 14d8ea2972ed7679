"""Read the habitability supplement, a CSV file that adds attributes to the archive's planets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.functions.cells import number_value, text_value
from exolake.operators.columns import require_columns
from exolake.schemas import SUPPLEMENT_RENAMES, SUPPLEMENT_ROWS, ZONE_BOUNDS
from exolake.sources.csv_files import read_optional
from exolake.sources.tables import table_path

NUMERIC_COLUMNS = ("esi", "distance_pc", *ZONE_BOUNDS)


def read_supplement_cells(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the ten required columns as strings.

    Warns and returns an empty DataFrame if the file is missing, malformed or incomplete.
    """
    return read_optional(spark, "supplement", path, SUPPLEMENT_ROWS)


def stage_supplement(raw_supplement: DataFrame) -> DataFrame:
    """Rename and cast the columns. Missing-value markers and unparseable numbers become null."""
    require_columns(raw_supplement, SUPPLEMENT_ROWS.names, "The supplement")
    typed_columns = [
        (number_value if target_name in NUMERIC_COLUMNS else text_value)(
            F.col(source_name)
        ).alias(target_name)
        for source_name, target_name in SUPPLEMENT_RENAMES.items()
    ]
    return raw_supplement.select("line_no", *typed_columns)


def supplement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the saved supplement and convert them to the staging schema."""
    return stage_supplement(
        read_supplement_cells(spark, table_path(data_dir, "supplement_rows"))
    )
