"""Audit and parse the archive's saved CSV replies. Malformed replies never fail the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.functions.csv_text import (
    split_non_blank_lines,
    has_unclosed_quote,
    leading_fields,
    line_fields,
)
from exolake.functions.labels import is_success_status
from exolake.operators.columns import select_renamed
from exolake.operators.csv_blocks import parse_blocks
from exolake.schemas import ARCHIVE_RENAMES, PLANET_RESPONSE
from exolake.sources.tables import read_table
from exolake.storage.scratch import resolve_output_path
from exolake.storage.versions import VersionedFolder, read_parquet_folders

OUTCOME_OK = "ok"


def audit_replies(replies: DataFrame) -> DataFrame:
    """Return the `outcome`, `data_lines` count and `missing_columns` of each reply."""
    data_line_count = F.when(F.col("outcome") == OUTCOME_OK, F.size("lines")).otherwise(
        0
    )
    missing_columns = F.array_join(
        F.array_except(F.lit(PLANET_RESPONSE.names), "header"), ","
    )
    # Deduplicate after the audit so that the CSV text is never shuffled.
    return (
        _split_replies(replies)
        .select(
            "reply_id",
            "outcome",
            data_line_count.cast("long").alias("data_lines"),
            F.when(is_success_status(F.col("http_status")), missing_columns).alias(
                "missing_columns"
            ),
        )
        .distinct()
    )


def unusable_replies(replies: DataFrame) -> DataFrame:
    """Return the replies that fail validation, each with its rejection `reason`."""
    return (
        _split_replies(replies)
        .where(F.col("outcome") != OUTCOME_OK)
        .select("reply_id", F.col("outcome").alias("reason"))
        .distinct()
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each data line of the valid replies into a staged row with `reply_id` and `line_no`."""
    valid_replies = _split_replies(replies.dropDuplicates(["reply_id"])).where(
        F.col("outcome") == OUTCOME_OK
    )
    return _select_staged_columns(
        parse_blocks(
            valid_replies.select("reply_id", "header", "lines"), PLANET_RESPONSE
        )
    )


def archive_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which saved replies are valid and why the others are rejected."""
    return audit_replies(read_table(spark, data_dir, "archive_replies"))


def archive_reply_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the planets from the saved replies and quarantine invalid replies.

    The output table is partitioned by `outcome`. Each invalid reply is written to its outcome's
    partition as a single row with null planet columns.
    """
    replies = _split_replies(read_table(spark, data_dir, "archive_replies"))
    is_valid = F.col("outcome") == OUTCOME_OK
    lines = (
        F.when(is_valid, F.col("lines")).otherwise(F.array(F.lit(None))).alias("lines")
    )
    parsed = parse_blocks(
        replies.select("reply_id", "outcome", "header", lines), PLANET_RESPONSE
    )
    staged = _select_staged_columns(parsed, "outcome").distinct()
    version = VersionedFolder(spark, resolve_output_path(spark, output_dir)).draft()
    path = version.path("staged_planets")
    staged.write.partitionBy("outcome").parquet(path)
    version.publish()
    return (
        read_parquet_folders(spark, [path], staged.schema)
        .where(is_valid)
        .drop("outcome")
    )


def _select_staged_columns(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    return select_renamed(
        df, ARCHIVE_RENAMES, keep=["reply_id", "line_no", *passthrough_columns]
    )


def _split_replies(replies: DataFrame) -> DataFrame:
    """Split each reply into `header` names and tokenized data `lines`, and add its `outcome`."""
    raw_lines = F.col("texts")
    header = F.col("header")
    lines = F.col("lines")
    parsed_reply = F.struct(
        leading_fields(F.get(raw_lines, 0)).alias("header"),
        has_unclosed_quote(F.get(raw_lines, 0)).alias("is_header_cut"),
        F.transform(F.slice(raw_lines, 2, F.array_size(raw_lines)), line_fields).alias(
            "lines"
        ),
    )
    has_malformed_line = F.exists(
        lines, lambda line: line.isNull() | (F.size(line) > F.size(header))
    )
    outcome = (
        F.when(~is_success_status(F.col("http_status")), "failed")
        .when(header.isNull(), "blank")
        .when(~F.array_contains(header, "pl_name"), "no_name_column")
        .when(F.col("is_header_cut") | has_malformed_line, "malformed")
        .otherwise(OUTCOME_OK)
    )
    return (
        replies.withColumn("texts", split_non_blank_lines(F.col("csv_text")))
        # The generator blocks predicate pushdown, so filters on `outcome` do not re-parse the text.
        .select("reply_id", "http_status", F.inline(F.array(parsed_reply))).withColumn(
            "outcome", outcome
        )
    )
