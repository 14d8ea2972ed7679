"""Query plan checks for scaling to very large tables with a skewed key."""

import re

import pytest
from pyspark.sql import functions as F
from exolake.analytics.planets import method_planet_counts, planet_lookup
from exolake.extract.replies import archive_reply_audit
from exolake.extract.stars import star_extract
from exolake.linking.merge import (
    matched_lines,
    merge_first_lines,
    merge_supplement,
    supplement_merge,
)
from exolake.measurements.summaries import star_measurement_spread
from exolake.operators.joins import skew_join
from exolake.schemas import STAR_MEASURES, SYSTEMS
from exolake.sources.sites import StoredCrawl
from exolake.sources.tables import read_table
from exolake.warehouse.load import build_systems, systems_table
from tests.support import (
    get_physical_plan,
    get_sample_data_dir,
    collect_shuffle_columns,
    table,
)

ROW_COUNT = 30_000


@pytest.fixture
def as_if_large(settings):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def make_keyed_df(spark, id_col, key_col, hot):
    """Build rows with a unique `id_col`. If `hot`, a third of them have `key_col` set to '1'."""
    key_expr = (
        F.when((F.col("id") % 3 == 0) & hot, 1).otherwise(F.col("id")).cast("string")
    )
    return spark.range(ROW_COUNT, numPartitions=8).select(
        F.xxhash64("id").alias(id_col), key_expr.alias(key_col)
    )


def has_skew_split(df):
    df.collect()
    return "skew=true" in get_physical_plan(df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_with_aggregate_splits_skewed_key(spark, as_if_large, how):
    counts_df = make_keyed_df(spark, "m", "key", hot=False).groupBy("key").count()
    assert has_skew_split(
        skew_join(make_keyed_df(spark, "n", "key", hot=True), counts_df, "key", how)
    )


@pytest.mark.parametrize(
    ("merge", "hot_side"),
    [
        (merge_supplement, "planets"),
        (merge_supplement, "lines"),
        (merge_first_lines, "planets"),
        (matched_lines, "lines"),
    ],
)
def test_merge_splits_skewed_planet_name(spark, as_if_large, merge, hot_side):
    planets_df = make_keyed_df(spark, "row_no", "pl_name", hot_side == "planets")
    assert has_skew_split(
        merge(
            planets_df,
            make_keyed_df(spark, "line_no", "pl_name_local", hot_side == "lines"),
        )
    )


def test_load_joins_do_not_fan_out_when_both_sides_are_skewed(spark):
    input_dfs = make_keyed_df(spark, "row_no", "pl_name", True), make_keyed_df(
        spark, "line_no", "pl_name_local", True
    )
    assert (
        merge_first_lines(*input_dfs).count()
        == matched_lines(*input_dfs).count()
        == ROW_COUNT
    )


def test_systems_table_prunes_rows_and_columns_before_join(spark, as_if_large):
    systems_df = systems_table(spark, get_sample_data_dir("sf0.001"))
    assert ["star_name_api", "match_key"] in collect_shuffle_columns(systems_df)
    plan_after_join, _, plan_before_join = get_physical_plan(systems_df).partition(
        "SortMergeJoin"
    )
    assert "Exchange" not in plan_after_join
    assert not re.search("p_esi|p_detection|p_discovery_facility", plan_before_join)


def test_build_systems_splits_planet_name_shared_by_many_hosts(
    spark, as_if_large, settings
):
    # Spread the first-row-per-host selection over several tasks, as on a large table.
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"})
    planets_df = make_keyed_df(spark, "row_no", "pl_name", hot=True)
    planets_df = planets_df.withColumn("star_name_api", F.col("row_no").cast("string"))
    supplement_df = make_keyed_df(spark, "line_no", "pl_name_local", hot=True)
    supplement_df = supplement_df.withColumns(
        dict.fromkeys(SYSTEMS[1:].names, F.col("line_no"))
    )
    systems_df = build_systems(planets_df, ["row_no"], supplement_df)
    assert has_skew_split(systems_df) and systems_df.count() == ROW_COUNT


def test_measurement_spread_shuffles_once_without_duplicate_aggregates(spark):
    (columns,) = collect_shuffle_columns(
        star_measurement_spread(spark, get_sample_data_dir("sf0.001"))
    )
    assert columns.count("count") == columns.count("sum") == len(STAR_MEASURES)


def test_small_request_set_filters_crawl_before_shuffle(spark):
    crawl = StoredCrawl(
        read_table(spark, get_sample_data_dir("sf0.001"), "catalog_pages")
    )
    (responses_df,) = crawl.fetch(
        table(spark, "pl_name string, url string", ("A b", "a-b/"))
    )
    plan = get_physical_plan(responses_df)
    assert plan.index("partial_max_by") < plan.index("LeftSemi, BuildRight")
    assert plan.index("partial_first(html") < plan.rindex("LeftSemi, BuildRight")
    assert not any("html" in line for line in plan.splitlines() if "max_by" in line)


def test_lookup_pushes_filter_down_to_scan(spark):
    plan = get_physical_plan(
        planet_lookup(spark, get_sample_data_dir("sf0.001"), "Aster")
    )
    assert "EqualTo(star_name,Aster)" in plan


def test_scans_prune_unused_columns(spark):
    assert "struct<method_id:bigint>" in get_physical_plan(
        method_planet_counts(spark, get_sample_data_dir("sf0.001"))
    )
    star_plan = get_physical_plan(star_extract(spark, get_sample_data_dir("sf0.001")))
    assert "st_refname" not in star_plan
    assert "partial_avg" in star_plan and star_plan.count("Exchange") == 1


@pytest.mark.parametrize("job", [supplement_merge, archive_reply_audit])
def test_relational_jobs_avoid_python_udfs_and_single_partition(spark, job):
    plan = get_physical_plan(job(spark, get_sample_data_dir("sf0.001")))
    assert not re.search("Python|MapIn|SinglePartition", plan)
