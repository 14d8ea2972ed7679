"""Tests for loading, validating, publishing, updating and querying the five warehouse tables."""

import pytest
from pyspark.sql import functions as F

from exolake.analytics.planets import planet_lookup
from exolake.curation.deletes import delete_rows
from exolake.curation.renames import apply_renames
from exolake.linking.merge import merge_supplement
from exolake.operators.columns import MissingColumnsError
from exolake.schemas import CATALOG_EDITS
from exolake.warehouse.catalog import TABLES, read_stored_catalog, violations
from exolake.warehouse.incremental import merge_catalogs
from exolake.warehouse.load import (
    load_catalog,
    stage_merge,
    stage_wide_table,
    stage_sources,
    systems_table,
)
from exolake.warehouse.publishing import PublishOutcome, RejectedLoadError, Warehouse
from tests.odd_rows import EDGE_CASE_TABLES, edit
from tests.small_catalog import PLANET_ROWS, STAR_ROWS, STAR_SCHEMA, WIDE_SCHEMA
from tests.support import (
    assert_table_equal,
    create_data_dir,
    collect_sorted_rows,
    table,
)


def load_test_catalog(warehouse, planets=PLANET_ROWS, stars=STAR_ROWS):
    wide_df = table(warehouse.spark, WIDE_SCHEMA, *planets)
    stars_df = table(warehouse.spark, STAR_SCHEMA, *stars)
    return load_catalog(warehouse, wide_df, stars_df, order_by=["row_no"])


def collect_catalog_tables(catalog):
    return {name: collect_sorted_rows(df) for name, df in catalog.tables.items()}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a shared warehouse loaded with the small catalog. Tests must not change its data."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    report = load_test_catalog(warehouse)
    assert (report.outcome, report.violation_count) == (PublishOutcome.PUBLISHED, 0)
    assert report.row_counts == {
        "methods": 2,
        "facilities": 2,
        "systems": 2,
        "stars": 3,
        "planets": 3,
    }
    return warehouse


def test_load_populates_all_tables_with_declared_schemas(loaded):
    catalog = loaded.read()
    assert [df.schema for df in catalog] == [spec.schema for spec in TABLES.values()]
    assert collect_sorted_rows(catalog.methods) == [(1, "Transit"), (2, "Imaging")]
    assert collect_sorted_rows(
        catalog.planets, "pl_name", "method_id", "facility_id", "planet_type"
    ) == [
        ("Aster b", 1, 1, "terrestrial"),
        ("Aster c", 1, 1, "Unknown"),
        ("Briar b", 2, 2, "gas giant"),
    ]
    assert collect_sorted_rows(catalog.planets, "visualization_url")[0][0].endswith(
        "/planet/Aster_b"
    )


def test_load_is_idempotent(loaded):
    tables_before = collect_catalog_tables(loaded.read())
    assert load_test_catalog(loaded).outcome is PublishOutcome.PUBLISHED
    assert collect_catalog_tables(loaded.read()) == tables_before


@pytest.mark.parametrize(
    ("planets", "stars"), [([], STAR_ROWS), (PLANET_ROWS, []), ([], [])]
)
def test_empty_input_skips_load(loaded, planets, stars):
    versions_before = loaded.folder.versions()
    assert load_test_catalog(loaded, planets, stars).outcome is PublishOutcome.SKIPPED
    assert loaded.folder.versions() == versions_before


def test_invalid_planet_type_rejects_load_and_keeps_previous_tables(loaded):
    tables_before = collect_catalog_tables(loaded.read())
    report = load_test_catalog(loaded, [(0, "Odd b", "Aster", None, None, "Gas Giant")])
    assert report.outcome is PublishOutcome.REJECTED
    assert collect_sorted_rows(report.violations) == [
        ("planet_types", "Gas Giant", "type_label", 1)
    ]
    with pytest.raises(RejectedLoadError, match="Gas Giant"):
        report.raise_if_rejected()
    assert collect_catalog_tables(loaded.read()) == tables_before


def test_missing_values_and_columns_load_as_null(spark, warehouse):
    schema = (
        "place int, pl_name string, star_name_api string, esi double, remark string"
    )
    wide_df = table(spark, schema, (1, "Bare b", "Bare", float("nan"), "ignored"))
    stars_df = table(spark, "star_name string, system_key string", ("Bare", "Bare"))
    load_catalog(warehouse, wide_df, stars_df, order_by=["place"])
    tables = collect_catalog_tables(warehouse.read())
    assert tables["planets"][0][:-1] == ("Bare b", "Bare", *[None] * 12)
    assert tables["stars"] == [("Bare", "Bare", None, None, None, None)]
    assert tables["methods"] == tables["facilities"] == []
    with pytest.raises(MissingColumnsError, match="star_name_api"):
        stage_wide_table(wide_df.drop("star_name_api"), stars_df, ["place"])


def test_system_uses_first_host_row_and_its_first_supplement_match(spark, tmp_path):
    planet_rows = [
        (4, "Aster", "Aster c"),
        *[(3, "Aster", "Aster b")] * 2,
        (5, "", "ASTER-B"),
        (6, "Nameless", None),
        (7, "Nameless", "Aster b"),
        (None, "Unmatched", "Unmatched b"),
        (8, "Unmatched", "Aster b"),
        (1, None, "Aster b"),
    ]
    supplement_rows = [
        (1, None, None, None, None, "Anvil", "1"),
        (2, "Aster c", None, None, None, "Anvil", "2"),
        (4, "Aster b", None, None, None, "Anvil", "4"),
        *[(3, "asterb", None, None, None, None, "3.5")] * 2,
    ]
    data_dir = create_data_dir(
        tmp_path, archive_planets=planet_rows, supplement_rows=supplement_rows
    )
    systems_df = systems_table(spark, data_dir)
    assert collect_sorted_rows(
        systems_df, "system_key", "constellation_en", "distance_pc"
    ) == [
        ("", None, 3.5),
        ("Aster", None, 3.5),
        ("Nameless", None, None),
        ("Unmatched", None, None),
    ]


def test_orphan_filter_and_deduplication_run_in_table_specific_order(warehouse):
    planet_rows = [
        (1, "Lost b", "Orphan", "Timing"),
        (2, "Lost b", "Aster"),
        (
            3,
            "Aster b",
            "Aster",
            "Transit",
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            12.0,
        ),
    ]
    load_test_catalog(
        warehouse,
        planet_rows,
        [("Orphan", "Elsewhere"), ("Aster", "Alias", 1), ("Aster", "Aster", 2)],
    )
    catalog = warehouse.read()
    assert collect_sorted_rows(catalog.planets, "pl_name", "method_id") == [
        ("Aster b", 2)
    ]
    assert collect_sorted_rows(catalog.stars, "star_name", "st_teff") == [
        ("Aster", 2.0)
    ]
    assert collect_sorted_rows(catalog.systems, "system_key", "distance_pc") == [
        ("Aster", None),
        ("Orphan", None),
    ]


def test_reports_primary_and_foreign_key_violations(loaded):
    catalog = loaded.read()
    invalid_catalog = catalog._replace(
        methods=catalog.methods.where("method_id = 2"),
        systems=catalog.systems.union(catalog.systems.where("system_key = 'Briar'")),
        stars=catalog.stars.withColumn(
            "star_name", F.nullif("star_name", F.lit("Aster B"))
        ),
    )
    assert collect_sorted_rows(violations(invalid_catalog)) == [
        ("methods", "1", "foreign_key", 2),
        ("stars", None, "primary_key", 1),
        ("systems", "Briar", "primary_key", 1),
    ]
    assert loaded.replace(invalid_catalog).violation_count == 4
    assert (
        loaded.replace(catalog._replace(stars=catalog.stars.limit(0))).outcome
        is PublishOutcome.SKIPPED
    )


def test_failed_write_publishes_no_tables(loaded, warehouse):
    catalog = loaded.read()
    failing_df = catalog.planets.withColumn(
        "esi", F.raise_error("stopped").cast("float")
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish(catalog._replace(planets=failing_df))
    assert collect_catalog_tables(warehouse.read()) == dict.fromkeys(TABLES, [])


def test_deleting_parent_sets_child_foreign_keys_to_null(spark, loaded):
    keys_to_delete = {
        "stars": table(spark, "star_name string", ("Aster",)),
        "systems": table(spark, "system_key string", ("Briar",)),
    }
    catalog = delete_rows(loaded.read(), keys_to_delete)
    assert collect_sorted_rows(catalog.stars, "star_name", "system_key") == [
        ("Aster B", "Aster"),
        ("Briar", None),
    ]
    assert collect_sorted_rows(catalog.planets, "star_name") == [
        (None,),
        (None,),
        ("Briar",),
    ]


def test_rename_updates_visualization_url(spark, loaded):
    edits_df = table(
        spark,
        CATALOG_EDITS,
        edit(1, "rename", "planets", "Aster b", None, "Aster b II"),
    )
    renamed_row = (
        apply_renames(loaded.read().planets, edits_df)
        .where("outcome = 'renamed'")
        .first()
    )
    assert renamed_row.visualization_url.endswith("/planet/Aster_b_II")
    assert (renamed_row.old_name, renamed_row.planet_type) == ("Aster b", "terrestrial")


@pytest.mark.parametrize(
    ("star", "planets"), [("Dim", 1), ("dim", 0), ("Di", 0), (None, 0)]
)
def test_lookup_requires_exact_match(spark, tmp_path, star, planets):
    assert (
        planet_lookup(
            spark, create_data_dir(tmp_path, **EDGE_CASE_TABLES), star
        ).count()
        == planets
    )


def test_stage_merge_builds_same_tables_as_full_merge(spark, tmp_path):
    planets_df, supplement_df, stars_df = stage_sources(
        spark, create_data_dir(tmp_path, **EDGE_CASE_TABLES)
    )
    expected = stage_wide_table(
        merge_supplement(planets_df, supplement_df), stars_df
    ).catalog()
    assert collect_catalog_tables(
        stage_merge(planets_df, supplement_df, stars_df).catalog()
    ) == collect_catalog_tables(expected)


def test_planet_column_takes_precedence_over_supplement_column(spark):
    planets_df = table(
        spark, "row_no long, pl_name string, esi double", (1, "A b", None)
    )
    supplement_df = table(
        spark,
        "line_no long, pl_name_local string, esi double, x int",
        (5, "ab", 0.5, 7),
    )
    assert collect_sorted_rows(merge_supplement(planets_df, supplement_df)) == [
        (1, 5, "A b", None, 7)
    ]


def test_incremental_merge_is_idempotent(spark, tmp_path, warehouse):
    data_dir = create_data_dir(tmp_path, **EDGE_CASE_TABLES)
    batch = stage_merge(*stage_sources(spark, data_dir)).catalog()
    report = warehouse.publish(
        merge_catalogs(read_stored_catalog(spark, data_dir), batch), enforce=False
    )
    assert report.outcome is PublishOutcome.PUBLISHED
    assert_table_equal(
        report.violations, violations(read_stored_catalog(spark, data_dir))
    )
    merged_catalog = warehouse.read()
    assert collect_catalog_tables(
        merge_catalogs(merged_catalog, batch)
    ) == collect_catalog_tables(merged_catalog)
