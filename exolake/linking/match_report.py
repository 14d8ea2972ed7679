"""Report matched, ambiguous and unmatched names in the merge, and suggest fuzzy matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.extract.planets import planet_extract
from exolake.extract.supplement import supplement_ingest
from exolake.linking.merge import with_match_key
from exolake.operators.columns import union_all
from exolake.operators.joins import skew_join
from exolake.operators.keys import drop_null_keys
from exolake.operators.one_edit import find_one_edit_pairs
from exolake.storage.scratch import materialize


def build_match_report(planets: DataFrame, supplement: DataFrame) -> DataFrame:
    """Return each match key's row count per source, merged row count and `match_state`."""
    archive_count = F.col("archive_rows")
    supplement_count = F.col("supplement_lines")
    counts_by_name = (
        _union_source_names(planets, supplement)
        .groupBy("name")
        .agg(
            F.count("row_no").alias("archive_rows"),
            F.count("line_no").alias("supplement_lines"),
        )
    )
    match_state = (
        F.when(supplement_count == 0, "archive_only")
        .when(archive_count == 0, "supplement_only")
        .when((archive_count == 1) & (supplement_count == 1), "one_to_one")
        .otherwise("ambiguous")
    )
    return (
        with_match_key(counts_by_name, "name")
        .groupBy("match_key")
        .agg(
            F.sum(archive_count).alias("archive_rows"),
            F.sum(supplement_count).alias("supplement_lines"),
            F.count_if(archive_count > 0).alias("archive_spellings"),
        )
        .withColumn(
            "merged_rows", archive_count * F.greatest(supplement_count, F.lit(1))
        )
        .withColumn("match_state", match_state)
    )


def suggest_matches(planets: DataFrame, supplement: DataFrame) -> DataFrame:
    """Return all pairs of unmatched planet and supplement keys at edit distance 1."""
    position = F.coalesce("row_no", "line_no")
    unmatched = materialize(
        with_match_key(_union_source_names(planets, supplement), "name")
        .groupBy(F.col("match_key").alias("text"))
        .agg(
            F.min(position).alias("id"),
            F.min_by("name", position).alias("name"),
            (F.count("row_no") > 0).alias("in_archive"),
            (F.count("line_no") > 0).alias("in_supplement"),
        )
        .where(F.col("in_archive") != F.col("in_supplement")),
        "unmatched-keys",
    )
    pairs = find_one_edit_pairs(
        unmatched.where("in_archive"), unmatched.where("in_supplement")
    )
    suggestions = materialize(
        pairs.selectExpr(
            "left.text AS archive_key",
            "right.text AS supplement_key",
            "left.name AS archive_name",
            "right.name AS supplement_name",
        ),
        "suggestions",
    )
    candidate_counts = suggestions.groupBy("archive_key").agg(
        F.count("*").alias("candidates")
    )
    return skew_join(suggestions, candidate_counts, "archive_key")


def name_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched, unmatched and ambiguous names in the saved extract and supplement."""
    return build_match_report(
        planet_extract(spark, data_dir), supplement_ingest(spark, data_dir)
    )


def name_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest supplement names for unmatched planets whose keys differ by a single edit."""
    return suggest_matches(
        planet_extract(spark, data_dir), supplement_ingest(spark, data_dir)
    )


def _union_source_names(planets: DataFrame, supplement: DataFrame) -> DataFrame:
    source_names = [
        planets.selectExpr("pl_name AS name", "row_no"),
        supplement.selectExpr("pl_name_local AS name", "line_no"),
    ]
    return drop_null_keys(union_all(source_names), "name")
