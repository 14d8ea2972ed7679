"""Validate, rename and conform DataFrame columns. None of these helpers triggers a Spark job."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks the required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise an error listing all missing columns. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(source, missing)


def select_renamed(
    df: DataFrame, column_mapping: Mapping[str, str], keep: Iterable[str] = ()
) -> DataFrame:
    """Select the columns in `keep`, then those in `column_mapping` under their new names."""
    alias_exprs = [
        f"{quoted(old)} AS {quoted(new)}" for old, new in column_mapping.items()
    ]
    return df.selectExpr(*map(quoted, keep), *alias_exprs)


def right_only_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the columns of `right` that are not in `left`."""
    return [name for name in right.columns if name not in left.columns]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values are always null."""
    return df.selectExpr(
        *(
            f"{_nan_to_null_expr(name, dtype)} AS {quoted(name)}"
            for name, dtype in df.dtypes
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema`. Missing columns and NaN become null; extra columns are dropped."""
    column_exprs = {name: _nan_to_null_expr(name, dtype) for name, dtype in df.dtypes}
    return df.selectExpr(
        *(
            f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in schema
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins against it."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _nan_to_null_expr(name: str, dtype: str) -> str:
    if dtype in ("float", "double"):
        return f"nanvl({quoted(name)}, CAST(NULL AS {dtype}))"
    return quoted(name)
