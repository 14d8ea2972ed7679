"""Tests for the type cache, page fetching and facility enrichment. All pages are synthetic."""

from dataclasses import replace

import pytest

from exolake.enrichment.facilities import classify_facilities, facility_enrichment
from exolake.enrichment.fetching import PageFetcher
from exolake.enrichment.planet_types import add_planet_types, extend_cache
from exolake.enrichment.recovery import evict_failed_entries, type_cache_retry
from exolake.enrichment.type_cache import CACHE_SCHEMA, TypeCache
from exolake.schemas import CATALOG_PAGES, FACILITIES
from exolake.sources.sites import LiveSite, StoredCrawl
from tests.odd_rows import EDGE_CASE_TABLES, T0, page, url
from tests.support import create_data_dir, collect_sorted_rows, table


@pytest.fixture
def fetcher(spark, tmp_path):
    crawl_df = table(
        spark, CATALOG_PAGES, (1, url("new-b"), T0, 200, page("a gas giant"))
    )
    return PageFetcher(StoredCrawl(crawl_df), str(tmp_path))


def names(spark, *values):
    return table(spark, "pl_name string", *((value,) for value in values))


def make_seeded_cache(spark, cache_dir, content):
    (cache_dir / "seed.csv").write_text(content)
    return TypeCache(spark, str(cache_dir), str(cache_dir / "seed.csv"))


def test_cache_read_keeps_last_entry_per_name(spark, tmp_path):
    content = "planet_type,pl_name\ngas giant,a\nterrestrial, a\n,a\nice giant,b\ngas giant,NA\n"
    cache = make_seeded_cache(spark, tmp_path, content)
    assert collect_sorted_rows(cache.read()) == [
        (" a", "terrestrial"),
        ("a", "Unknown"),
        ("b", "ice giant"),
    ]


@pytest.mark.parametrize(
    "content",
    [
        "",
        "name,type\na,b\n",
        "pl_name,planet_type\na,b\nc,d,e\n",
        'pl_name,planet_type\na,b\nc,"cut\ne,f\n',
    ],
)
def test_malformed_cache_is_read_as_empty(spark, tmp_path, content):
    assert collect_sorted_rows(make_seeded_cache(spark, tmp_path, content).read()) == []


def test_failed_save_preserves_previous_cache(spark, tmp_path):
    cache = TypeCache(spark, str(tmp_path))
    cache.save(table(spark, CACHE_SCHEMA, ("é", "terrestrial")))
    (cache_file,) = tmp_path.rglob("*.csv")
    assert (
        cache_file.read_text("utf-8") == '"pl_name","planet_type"\n"é","terrestrial"\n'
    )
    with pytest.raises(Exception, match="stopped"):
        cache.save(
            cache.read().selectExpr(
                "pl_name", "string(raise_error('stopped')) planet_type"
            )
        )
    assert collect_sorted_rows(cache.read()) == [("é", "terrestrial")]


def test_extend_cache_requests_only_cache_misses_once(spark, tmp_path, fetcher):
    cache = make_seeded_cache(
        spark, tmp_path, "pl_name,planet_type\nOld b,Unknown\nGone b,terrestrial\n"
    )
    planets_df = names(spark, "Old b", "New b", "New b", "Absent b", "", None)

    cold_run = extend_cache(planets_df, cache, fetcher)
    warm_run = extend_cache(planets_df, cache, fetcher)

    assert collect_sorted_rows(cold_run.requested, "pl_name", "http_status") == [
        ("Absent b", 404),
        ("New b", 200),
    ]
    assert collect_sorted_rows(warm_run.requested) == []
    assert collect_sorted_rows(warm_run.entries) == [
        ("Absent b", "Unknown", False),
        ("Gone b", "terrestrial", False),
        ("New b", "gas giant", False),
        ("Old b", "Unknown", False),
    ]
    assert len(cache.folder.versions()) == 1


def test_unwritable_cache_logs_warning_without_failing(
    spark, tmp_path, fetcher, caplog
):
    (tmp_path / "type_cache").write_text("a file where the folder should be")
    enriched_df = add_planet_types(
        names(spark, "New b"), TypeCache(spark, str(tmp_path)), fetcher
    )
    assert collect_sorted_rows(enriched_df) == [("New b", "gas giant", "page")]
    assert "could not be saved" in caplog.text


def test_input_without_rows_or_name_column_is_returned_unchanged(
    spark, tmp_path, fetcher
):
    for df in (names(spark), spark.range(2)):
        assert add_planet_types(df, TypeCache(spark, str(tmp_path)), fetcher) is df
    assert list(tmp_path.iterdir()) == []


def test_restarted_fetch_skips_stored_responses(spark, tmp_path):
    def failing_transport(request_url, timeout):
        if request_url == "c/":
            raise RuntimeError("stopped")
        return 200, "first run"

    def fetch_with(transport):
        site = LiveSite(
            "", pause=0, connections=1, instalment_size=2, transport=transport
        )
        return PageFetcher(site, str(tmp_path)).fetch(names(spark, "d", "c", "b", "a"))

    with pytest.raises(Exception, match="stopped"):
        fetch_with(failing_transport)
    responses_df, requested_df = fetch_with(
        lambda request_url, timeout: (200, "second run")
    )

    assert collect_sorted_rows(requested_df, "pl_name") == [("c",), ("d",)]
    assert [html for *_, html in collect_sorted_rows(responses_df)] == [
        "first run"
    ] * 2 + ["second run"] * 2


def make_fake_site(**statuses):
    """Return a site that serves a gas giant page with the given status per URL (default 200)."""
    body = page("a gas giant")
    return LiveSite(
        "",
        0,
        transport=lambda request_url, _: (statuses.get(request_url[:-1], 200), body),
    )


def test_timed_out_request_is_retried_after_cache_loss(spark, tmp_path):
    for attempt, (site, expected_type) in enumerate(
        [(make_fake_site(a=None), "Unknown"), (make_fake_site(), "gas giant")]
    ):
        cache = TypeCache(spark, str(tmp_path / f"cache-{attempt}"))
        result = extend_cache(
            names(spark, "a"), cache, PageFetcher(site, str(tmp_path))
        )
        assert collect_sorted_rows(result.entries) == [("a", expected_type, True)]


def test_response_from_incomplete_run_is_reused_only_for_same_url(spark, tmp_path):
    PageFetcher(make_fake_site(), str(tmp_path)).fetch(names(spark, "a"))
    new_url_fetcher = PageFetcher(
        replace(make_fake_site(), base_url="new/"), str(tmp_path)
    )
    assert collect_sorted_rows(
        new_url_fetcher.fetch(names(spark, "a")).answers, "url"
    ) == [("new/a/",)]


def test_only_failed_entries_are_evicted_and_refetched(spark, tmp_path):
    cache = make_seeded_cache(spark, tmp_path, "pl_name,planet_type\nold,Unknown\n")
    planets_df = names(spark, "a", "b", "c", "d", "old")
    failing_fetcher = PageFetcher(make_fake_site(a=None, b=503, c=404), str(tmp_path))
    extend_cache(planets_df, cache, failing_fetcher)
    assert collect_sorted_rows(evict_failed_entries(cache, failing_fetcher)) == [
        ("a",),
        ("b",),
    ]
    retry_result = extend_cache(
        planets_df, cache, PageFetcher(make_fake_site(), str(tmp_path))
    )
    assert collect_sorted_rows(retry_result.requested, "pl_name") == [("a",), ("b",)]
    assert collect_sorted_rows(
        cache.read().where("planet_type = 'Unknown'"), "pl_name"
    ) == [("c",), ("old",)]


def test_unknown_entries_are_retried_against_live_site(spark, tmp_path):
    entries = [(1, "a", "Unknown"), (2, "b", "Unknown"), (3, "c", "terrestrial")]
    data_dir = create_data_dir(tmp_path, type_cache=entries)
    retried_df = type_cache_retry(spark, data_dir, site=make_fake_site(b=500))
    assert collect_sorted_rows(retried_df, "planet_type") == [
        ("Unknown",),
        ("gas giant",),
        ("terrestrial",),
    ]


def test_facilities_are_classified_by_name(spark):
    expected = [
        (1, "Mount Özrel Orbital Telescope", "space telescope", "space", "Mount Özrel"),
        (
            2,
            "Pic d'Ulmèze Deep Array, North",
            "telescope array",
            "ground",
            "Pic d'Ulmèze",
        ),
        (3, 'Orrun "Lantern" Observatory', "observatory", "ground", "Orrun"),
        (4, "Joint Programme of Veldra and Orrun", "collaboration", "mixed", None),
        (5, "Domenico", None, None, None),
    ]
    facilities_df = table(spark, FACILITIES, *(row[:2] for row in expected))
    assert collect_sorted_rows(classify_facilities(facilities_df)) == expected


def test_facility_enrichment_adds_discovery_statistics(spark, tmp_path):
    facilities = [*EDGE_CASE_TABLES["stored_facilities"], (2, "Idle Dome")]
    data_dir = create_data_dir(
        tmp_path, **EDGE_CASE_TABLES | {"stored_facilities": facilities}
    )
    enriched_df = facility_enrichment(spark, data_dir)
    assert collect_sorted_rows(
        enriched_df, "facility_id", *enriched_df.columns[-5:]
    ) == [
        (-2, 1, -3, -3, 1, "Astrometry"),
        (1, 3, 2010, 2021, 2, "Transit"),
        (2, 0, None, None, 0, None),
    ]


def test_type_cache_retry_is_idempotent(spark, tmp_path):
    data_dir = create_data_dir(tmp_path / "data", **EDGE_CASE_TABLES)
    output_dir = str(tmp_path / "out")
    first_df, second_df = (
        type_cache_retry(spark, data_dir, output_dir) for _ in range(2)
    )
    assert collect_sorted_rows(first_df.where("changed"), "pl_name") == [
        ("Near 100 b",)
    ]
    assert collect_sorted_rows(second_df.where("changed")) == []
    assert collect_sorted_rows(
        second_df, "pl_name", "planet_type"
    ) == collect_sorted_rows(first_df, "pl_name", "planet_type")
