"""Parse CSV string cells into typed values. Unparseable cells become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# Strings treated as missing values, matching the default NA values of pandas' CSV reader.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_present(cell: Column) -> Column:
    """Check that the cell is not a missing-value marker. Returns null for a null cell."""
    return ~cell.isin(*MISSING_MARKERS)


def text_value(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is a missing-value marker."""
    return F.when(is_present(cell), cell)


def number_value(cell: Column) -> Column:
    """Parse a decimal number as a double. A plain cast would also accept '1d', 'inf' or '0x1p3'."""
    return F.when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast the cell to a string or numeric type. Integer types accept '2020.0' but not '2020.5'."""
    if isinstance(data_type, StringType):
        return text_value(cell)
    number = number_value(cell)
    if isinstance(data_type, IntegralType):
        return F.when(number == F.rint(number), number.try_cast(data_type))
    return number.cast(data_type)
