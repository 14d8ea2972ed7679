"""End-to-end tests for the catalog refresh, including the CLI. All input data is synthetic."""

from shutil import copytree
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from exolake import cli
from exolake.plans.refresh import (
    RefreshSources,
    catalog_full_refresh,
    catalog_trial_refresh,
    refresh_catalog,
    refresh_without_supplement,
)
from exolake.plans.restart import (
    SimulatedFailure,
    FaultInjectingWarehouse,
    refresh_restart,
)
from exolake.schemas import STAR_MEASURES
from exolake.sources.archive import TapService
from exolake.sources.sites import LiveSite
from exolake.statements import prepend_dependency_ctes
from exolake.warehouse.load import warehouse_load
from exolake.warehouse.publishing import PublishOutcome, Warehouse
from tests.odd_rows import EDGE_CASE_TABLES, page
from tests.support import (
    assert_table_equal,
    create_data_dir,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
)

PLANETS_WITH_SYSTEM_SQL = """
-- uses: catalog_full_refresh, stars_table
SELECT pl_name, star_name, system_key, method_id, facility_id, planet_type
FROM catalog_full_refresh JOIN stars_table USING (star_name)
"""


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loaded")
    warehouse_load(
        spark,
        create_data_dir(base_dir / "data", **EDGE_CASE_TABLES),
        str(base_dir / "output"),
    )
    return base_dir / "output"


@pytest.fixture
def earlier_planets(spark, loaded, output):
    """Seed the output directory with a published version and return its planet rows."""
    copytree(loaded, output)
    planets = collect_sorted_rows(Warehouse(spark, str(output)).read().planets)
    assert planets
    return planets


def make_single_planet_archive(
    planet_header="hostname,pl_name", star_header="hostname,sy_name"
):
    aggregate_columns = ",".join(f"{name}_sum,{name}_count" for name in STAR_MEASURES)
    responses = {
        "disc_year IS NULL": [f"{planet_header}\n", "Aster,Aster b\n"],
        "st_teff IS NULL": [
            f"{star_header},measurements,{aggregate_columns}\n",
            "Aster,Aster,1\n",
        ],
    }

    def fake_transport(url, timeout):
        return next(
            (
                lines
                for predicate, lines in responses.items()
                if predicate in unquote_plus(url)
            ),
            [],
        )

    return TapService("archive", fake_transport)


def make_edge_case_sources(spark, tmp_path, **overrides):
    return RefreshSources.from_folder(
        spark, create_data_dir(tmp_path / "data", **EDGE_CASE_TABLES | overrides)
    )


def test_trial_refresh_matches_full_refresh_of_first_100_rows(spark, tmp_path):
    sample_dir = get_sample_data_dir("sf0.001")
    table_names = [
        "archive_planets",
        "host_measurements",
        "supplement_rows",
        "type_cache",
        "catalog_pages",
    ]
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in table_names
    }
    tables["archive_planets"] = (
        tables["archive_planets"].sort_by("row_no").slice(0, 100)
    )
    expected = run_sql(
        create_data_dir(tmp_path, **tables),
        prepend_dependency_ctes(PLANETS_WITH_SYSTEM_SQL),
    )
    assert 0 < expected.num_rows <= 100
    assert_table_equal(catalog_trial_refresh(spark, sample_dir), expected)


def test_row_limit_also_limits_page_requests(spark, tmp_path, output):
    report = refresh_catalog(
        make_edge_case_sources(spark, tmp_path), str(output), limit=4
    )
    assert collect_sorted_rows(report.stages.types.requested, "pl_name") == [
        ("VELDRA 1\u00a0B",)
    ]


@pytest.mark.parametrize("empty", ["archive_planets", "host_measurements"])
def test_publish_is_skipped_without_planets_or_stars(spark, tmp_path, output, empty):
    report = refresh_catalog(
        make_edge_case_sources(spark, tmp_path, **{empty: []}), str(output)
    )
    assert report.publication.outcome is PublishOutcome.SKIPPED
    assert not output.exists()


def test_interrupted_refresh_publishes_nothing_and_restarts_without_refetching(
    spark, tmp_path, output
):
    sources = make_edge_case_sources(spark, tmp_path)
    with pytest.raises(SimulatedFailure):
        refresh_catalog(
            sources, str(output), warehouse=FaultInjectingWarehouse(spark, str(output))
        )
    assert list(output.glob("*/systems/*.parquet")) and not list(
        output.glob("*/planets")
    )
    assert all(df.isEmpty() for df in Warehouse(spark, str(output)).read())

    restart_report = refresh_catalog(sources, str(output))
    assert restart_report.stages.types.requested.isEmpty()
    baseline_report = refresh_catalog(sources, str(tmp_path / "undisturbed"))
    assert restart_report.publication == baseline_report.publication
    for actual_df, expected_df in zip(
        restart_report.warehouse.read(), baseline_report.warehouse.read(), strict=True
    ):
        assert_table_equal(actual_df, expected_df)


def test_refresh_from_services_skips_missing_supplement(spark, output, caplog):
    gas_giant_page = page("a gas giant")
    site = LiveSite(
        "site/", pause=0, transport=lambda url, timeout: (200, gas_giant_page)
    )
    sources = RefreshSources.from_services(
        spark, make_single_planet_archive(), site, f"{output}.csv"
    )
    catalog = refresh_catalog(sources, str(output)).warehouse.read()

    assert collect_sorted_rows(catalog.planets, "pl_name", "planet_type", "esi") == [
        ("Aster b", "gas giant", None)
    ]
    assert collect_sorted_rows(catalog.systems) == [("Aster", *[None] * 6)]
    assert (
        collect_sorted_rows(catalog.methods)
        == collect_sorted_rows(catalog.facilities)
        == []
    )
    assert "Skipping the supplement" in caplog.text


@pytest.mark.parametrize(
    ("headers", "missing"),
    [
        ({"planet_header": "hostname,planet"}, "pl_name"),
        ({"planet_header": "host,pl_name"}, "hostname"),
        ({"star_header": "hostname,system"}, "sy_name"),
    ],
)
def test_response_missing_required_column_leaves_warehouse_unchanged(
    spark, output, earlier_planets, headers, missing
):
    ranges = {
        "planet_ranges": {"all": "disc_year IS NULL"},
        "star_ranges": {"all": "st_teff IS NULL"},
    }
    with pytest.raises(PythonException, match=f"lacks the required columns: {missing}"):
        sources = RefreshSources.from_services(
            spark, make_single_planet_archive(**headers), LiveSite(), **ranges
        )
        refresh_catalog(sources, str(output))
    assert (
        collect_sorted_rows(Warehouse(spark, str(output)).read().planets)
        == earlier_planets
    )


REFRESH_JOBS = [
    catalog_full_refresh,
    catalog_trial_refresh,
    refresh_without_supplement,
    refresh_restart,
]


@pytest.mark.parametrize(
    ("job", "change", "outcome"),
    [
        *(
            (job, {"archive_planets": []}, PublishOutcome.SKIPPED)
            for job in [*REFRESH_JOBS, warehouse_load]
        ),
        *(
            (job, {"type_cache": [(1, "Slow b", "ice giant")]}, PublishOutcome.REJECTED)
            for job in REFRESH_JOBS
        ),
    ],
)
def test_skipped_or_rejected_load_returns_no_rows_and_reports_outcome(
    spark, tmp_path, output, earlier_planets, job, change, outcome
):
    data_dir = create_data_dir(tmp_path / "data", **EDGE_CASE_TABLES | change)
    reports = []
    assert job(spark, data_dir, str(output), on_report=reports.append).collect() == []
    assert [report.outcome for report in reports] == [outcome]
    assert (
        collect_sorted_rows(Warehouse(spark, str(output)).read().planets)
        == earlier_planets
    )


def test_cli_fails_on_invalid_cached_type(spark, tmp_path, output, command, capsys):
    data_dir = create_data_dir(
        tmp_path / "data",
        **EDGE_CASE_TABLES | {"type_cache": [(1, "Slow b", "ice giant")]},
    )
    assert command("refresh", output, "--data-dir", data_dir) == 1
    assert "ice giant" in capsys.readouterr().out
    assert Warehouse(spark, str(output)).read().planets.isEmpty()


def test_cli_runs_job_by_name(tmp_path, output, command, capsys):
    data_dir = create_data_dir(tmp_path / "data", **EDGE_CASE_TABLES)
    assert (
        command("run", "quality.losses.load_losses", data_dir, "--output-dir", output)
        == 0
    )
    assert "system_unknown" in capsys.readouterr().out
    assert list(output.glob("*/quarantine/*.parquet"))
    assert (
        command("run", "quality.checks.key_check", data_dir, "--output-dir", output)
        == 2
    )
