"""Join planets to the supplement by name, ignoring case, whitespace and hyphens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.extract.planets import planet_extract
from exolake.extract.supplement import supplement_ingest
from exolake.functions.names import match_key
from exolake.operators.columns import right_only_columns, union_all
from exolake.operators.joins import skew_join
from exolake.operators.keys import distinct_keys, drop_null_keys, keep_first

MERGE_ORDER = ("row_no", "line_no")


def with_match_key(df: DataFrame, name_column: str) -> DataFrame:
    """Add a `match_key` for a name column. Null names get a sentinel that no real name can match.

    With a nullable key, Spark would evaluate the expression again for the join's null filter.
    """
    return df.withColumn(
        "match_key", F.coalesce(match_key(F.col(name_column)), F.lit("no name"))
    )


def merge_supplement(planets: DataFrame, supplement: DataFrame) -> DataFrame:
    """Left join planets to all matching supplement rows, with null attributes where none match.

    Planet columns take precedence on name collisions. The join is written as the union of an inner
    and an anti join because Spark can split a skewed key on either side of an inner join.
    """
    keyed_planets, keyed_supplement = _prepare_join_inputs(planets, supplement)
    unmatched = skew_join(
        keyed_planets,
        distinct_keys(keyed_supplement, "match_key"),
        "match_key",
        "left_anti",
    )
    merged = union_all([keyed_planets.join(keyed_supplement, "match_key"), unmatched])
    return merged.select(*MERGE_ORDER, *merged.drop("match_key", *MERGE_ORDER).columns)


def merge_first_lines(planets: DataFrame, supplement: DataFrame) -> DataFrame:
    """Left join each planet row to its first matching supplement row, avoiding join fan-out."""
    keyed_planets, keyed_supplement = _prepare_join_inputs(planets, supplement)
    deduplicated_supplement = keep_first(keyed_supplement, ["match_key"], ["line_no"])
    return skew_join(keyed_planets, deduplicated_supplement, "match_key").drop(
        "match_key"
    )


def matched_lines(planets: DataFrame, supplement: DataFrame) -> DataFrame:
    """Return each matched supplement row once, with the `row_no` of its first matching planet."""
    keyed_planets, keyed_supplement = _prepare_join_inputs(planets, supplement)
    first_row_numbers = keyed_planets.groupBy("match_key").agg(
        F.min("row_no").alias("row_no")
    )
    return skew_join(keyed_supplement, first_row_numbers, "match_key", "inner").drop(
        "match_key"
    )


def filter_matching_supplement(planets: DataFrame, supplement: DataFrame) -> DataFrame:
    """Return the supplement rows that match any planet, in a single scan if `planets` is small."""
    keyed_planets = with_match_key(drop_null_keys(planets, "pl_name"), "pl_name")
    keyed_supplement = with_match_key(supplement, "pl_name_local")
    return keyed_supplement.join(keyed_planets, "match_key", "left_semi").drop(
        "match_key"
    )


def count_merge_rows(planets: DataFrame, supplement: DataFrame) -> DataFrame:
    """Count the input `planet_rows` and the full merge's output `merged_rows` per `pl_name`."""
    planet_counts = planets.groupBy("pl_name").agg(F.count("*").alias("planet_rows"))
    keyed_counts, keyed_supplement = _prepare_join_inputs(planet_counts, supplement)
    joined_counts = skew_join(
        keyed_counts, keyed_supplement.groupBy("match_key").count(), "match_key"
    )
    merged_row_count = F.col("planet_rows") * F.coalesce("count", F.lit(1))
    return joined_counts.select(
        *planet_counts.columns, merged_row_count.alias("merged_rows")
    )


def supplement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the saved planet extract with the attributes of all matching supplement rows."""
    return merge_supplement(
        planet_extract(spark, data_dir), supplement_ingest(spark, data_dir)
    )


def _prepare_join_inputs(
    planets: DataFrame, supplement: DataFrame
) -> tuple[DataFrame, DataFrame]:
    attribute_columns = right_only_columns(planets, supplement.drop("pl_name_local"))
    valid_supplement = drop_null_keys(supplement, "pl_name_local")
    keyed_supplement = with_match_key(valid_supplement, "pl_name_local").select(
        "match_key", *attribute_columns
    )
    return with_match_key(planets, "pl_name"), keyed_supplement
