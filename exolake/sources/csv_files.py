"""Read and write UTF-8 CSV files with headers, preserving cell values exactly.

Spark's built-in reader assigns a file with multiline cells to a single task, and lets an unclosed
quote consume the rest of the file. This module reads every file split as plain lines instead. A
split cannot know whether it starts inside a quoted cell, so its quote state is computed for both
cases, and one summary row per split then determines which case applies. Only multiline records are
shuffled again, to be reassembled.
"""

import logging
import re
from collections.abc import Callable, Sequence
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exolake.functions.csv_text import has_unclosed_quote, line_fields
from exolake.operators.columns import MissingColumnsError, empty_dataframe
from exolake.sources.tables import read_parquet
from exolake.storage import files
from exolake.storage.scratch import materialize

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPLIT_KEYS = ["file", "start"]

# Spark error conditions that indicate a corrupt or unreadable file.
_FILE_ERROR_PATTERN = re.compile(
    r"\[(?:FAILED_READ_FILE|CANNOT_READ_FILE|UNABLE_TO_INFER_SCHEMA).*"
)


class MalformedCsvError(ValueError):
    """A CSV file ends inside a quoted cell, or has a line with more fields than the header."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files with LF line endings and every cell quoted."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read `columns` as strings from a CSV file or directory, adding a 1-based `line_no`.

    Lines must end in LF or CRLF. Columns are matched case-insensitively against each file's header.
    Blank lines are skipped and short rows are padded with nulls.
    """
    records = materialize(
        _assemble_records(_read_lines_with_quote_state(spark, path)), "csv"
    )
    lowercase_header = F.transform("fields", lambda name: F.lower(name)).alias("header")
    headers = records.where("is_header").select("file", lowercase_header)
    for (header,) in headers.select("header").distinct().collect() or [([],)]:
        if any("\r" in name for name in header):
            raise MalformedCsvError(f"{path} has lines that end in neither LF nor CRLF")
        if missing := [name for name in columns if name.lower() not in header]:
            raise MissingColumnsError(path, missing)

    data_rows = records.where("NOT is_header").join(
        materialize(headers, "csv-headers"), "file"
    )
    if not data_rows.where(F.size("fields") > F.size("header")).isEmpty():
        raise MalformedCsvError(f"{path} has lines that do not fit its header")
    indices = {
        name: F.array_position("header", name.lower()).cast("int") - 1
        for name in columns
    }
    return data_rows.select(
        "line_no",
        *(F.get("fields", index).alias(name) for name, index in indices.items()),
    )


def read_numbered_lines(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the `schema` columns from CSV, or from a Parquet copy if `path` ends in `.parquet`."""
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, schema, required=schema.names)
    df = read_csv(spark, path, [name for name in schema.names if name != "line_no"])
    return df.select(*schema.names)


def read_optional(
    spark: SparkSession,
    description: str,
    path: str | None,
    schema: StructType,
    reader: Callable[[SparkSession, str, StructType], DataFrame] = read_numbered_lines,
) -> DataFrame:
    """Read an optional file. If it is missing or invalid, warn and return an empty DataFrame."""
    try:
        if path and files.exists(spark, path):
            return reader(spark, path, schema)
        reason = f"{path} does not exist" if path else "no file was named"
    except (MissingColumnsError, MalformedCsvError) as error:
        reason = str(error)
    except (PySparkException, Py4JJavaError) as error:
        # Re-raise cluster failures: they are unrelated to the file and must not look like no data.
        if not (file_error := _FILE_ERROR_PATTERN.search(str(error))):
            raise
        reason = f"{path} is unreadable: {file_error[0]}"
    log.warning("Skipping the %s: %s", description, reason)
    return empty_dataframe(spark, schema)


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with two parser states, for a split starting outside or inside a quoted cell.

    Each state in `traces` holds whether the line `continues` a record, whether it leaves a quote
    `open`, and how many `records` have started in the split so far.
    """
    text = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        text,
        text.rlike(r"\S").alias("is_filled"),
        has_unclosed_quote(text).cast("int").alias("opens"),
        has_unclosed_quote(F.concat(F.lit('"'), text)).cast("int").alias("stays_open"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    # A line preserves the quote state, flips it, or resets it to a fixed value. The current state
    # depends only on the last reset and the flips since then.
    opens, stays_open, flips = map(F.col, ("opens", "stays_open", "flips"))
    last_reset = F.last(
        F.when(opens == stays_open, opens + flips), ignorenulls=True
    ).over(split_window)
    lines = lines.withColumn("flips", F.count_if(opens > stays_open).over(split_window))
    lines = lines.withColumn("last_set", last_reset)
    states = []
    for starts_in_quote in (0, 1):
        is_open = (F.coalesce("last_set", F.lit(starts_in_quote)) + flips) % 2 == 1
        continues_col = f"continues_{starts_in_quote}"
        lines = lines.withColumn(
            continues_col, F.lag(is_open, 1, bool(starts_in_quote)).over(split_window)
        )
        record_count = F.count_if(F.col("is_filled") & ~F.col(continues_col)).over(
            split_window
        )
        state_fields = (
            F.col(continues_col).alias("continues"),
            is_open.alias("open"),
            record_count.alias("records"),
        )
        states.append(F.struct(*state_fields))
    with_states = lines.select(
        *_SPLIT_KEYS, "place", text, "is_filled", F.array(*states).alias("traces")
    )
    return materialize(with_states, "csv-lines")


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, record offset in its file, and file row offset.

    This collects one row per split to the driver, where Spark already lists the splits to plan the
    scan.
    """
    end_states = lines.groupBy(*_SPLIT_KEYS).agg(F.max_by("traces", "place")).collect()
    offsets, row_offset = [], 0
    for file, splits in groupby(sorted(end_states), key=lambda split: split.file):
        in_quote, record_count = 0, 0
        for _, start, states in splits:
            offsets.append((file, start, in_quote, record_count, row_offset))
            in_quote, record_count = (
                int(states[in_quote].open),
                record_count + states[in_quote].records,
            )
        if in_quote:
            raise MalformedCsvError(f"{file} ends inside a quoted cell")
        row_offset += max(record_count - 1, 0)
    schema = (
        "file string, start long, inside int, earlier_records long, earlier_rows long"
    )
    return materialize(
        lines.sparkSession.createDataFrame(offsets, schema).coalesce(1), "csv-splits"
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records with `file`, `is_header`, `line_no` and `fields` columns."""
    state = F.get("traces", "inside")
    record_no = F.col("earlier_records") + state["records"]
    lines = lines.join(_compute_split_offsets(lines), _SPLIT_KEYS).withColumns(
        {
            "is_header": record_no == 1,
            "line_no": F.col("earlier_rows") + record_no - 1,
            "is_part": state["continues"] | state["open"],
        }
    )
    record_keys = ["file", "is_header", "line_no"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "place", "value")))[
        "value"
    ]
    multiline_records = (
        lines.where("is_part")
        .groupBy(*record_keys)
        .agg(F.array_join(sorted_lines, "\n"))
    )
    records = (
        lines.where("is_filled AND NOT is_part")
        .select(*record_keys, "value")
        .union(multiline_records)
    )
    records = records.withColumn("value", F.rtrim("value", F.lit("\r")))
    return records.select(*record_keys, line_fields(F.col("value")).alias("fields"))
