"""Parse blocks of CSV lines, each with its own header, into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exolake.functions.cells import cast_cell


def parse_blocks(blocks_df: DataFrame, schema: StructType) -> DataFrame:
    """Explode CSV blocks into one typed row per line.

    `blocks_df` must have a `header` array and a `lines` array of field arrays. The result has its
    other columns, `line_no` (1-based within the block) and the columns of `schema`. Fields are
    matched by exact header name, using the first occurrence of a duplicate name. Missing columns,
    fields missing from a short line and unparseable cells are null.
    """
    passthrough_columns = [
        name for name in blocks_df.columns if name not in ("header", "lines")
    ]
    field_indices = F.transform(
        F.lit(schema.names), lambda name: F.array_position("header", name) - 1
    )
    lines_df = blocks_df.withColumn("_places", field_indices.cast("array<int>")).select(
        *passthrough_columns,
        "_places",
        F.posexplode("lines").alias("_index", "_fields"),
    )
    typed_columns = [
        cast_cell(F.expr(f"get(_fields, _places[{index}])"), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    return lines_df.select(
        *passthrough_columns, (F.col("_index") + 1).alias("line_no"), *typed_columns
    )
