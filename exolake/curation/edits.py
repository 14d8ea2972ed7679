"""Filter the curators' edit log. When edits conflict, the highest `edit_id` takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_edits(edits: DataFrame, kind: str, table: str = "planets") -> DataFrame:
    """Return the edits of the given `kind` ('update', 'rename' or 'delete') for `table`."""
    return edits.where((F.col("edit_kind") == kind) & (F.col("target_table") == table))
