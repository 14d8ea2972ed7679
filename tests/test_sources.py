"""Tests for the CSV, archive TAP service and website sources. All responses are faked."""

import csv
import random
import time
from itertools import pairwise
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from exolake.extract.planets import planet_extract, request_planets, stage_planets
from exolake.extract.stars import request_star_averages
from exolake.extract.supplement import read_supplement_cells, stage_supplement
from exolake.operators.columns import MissingColumnsError, union_all
from exolake.schemas import STAR_MEASURES, SUPPLEMENT_RENAMES, SUPPLEMENT_ROWS
from exolake.sources.archive import TapService, http_lines, build_range_predicates
from exolake.sources.csv_files import read_csv, read_optional, write_csv
from exolake.sources.sites import LiveSite, http_get
from tests.support import (
    add_parquet_file,
    assert_table_equal,
    collect_sorted_rows,
    get_sample_data_dir,
    table,
)

SUPPLEMENT_HEADER = ",".join(SUPPLEMENT_RENAMES).upper()
PARTITION_SIZE_CONFIGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


@pytest.mark.parametrize("line_breaks", [[], ["a\nb", "a\r\nb"], ["\r"]])
def test_csv_round_trip_preserves_values(spark, tmp_path, line_breaks):
    values = [
        " a ",
        '"',
        'a"",b',
        "\\",
        '\\"',
        "#x",
        "\ufeffx",
        "\0",
        "ξ\t",
        *line_breaks,
    ]
    rows = [(value, str(i)) for i, value in enumerate([*values, "x" * 100_000])]
    write_csv(table(spark, "cell string, number string", *rows), str(tmp_path / "out"))
    result_df = read_csv(spark, str(tmp_path / "out"), ["cell", "number"])
    assert collect_sorted_rows(result_df, "cell", "number") == sorted(rows)


@pytest.mark.parametrize(("files", "line_end"), [(1, "\r\n"), (3, "\n")])
def test_csv_supplement_matches_parquet(spark, tmp_path, files, line_end):
    source_table = pq.read_table(
        f"{get_sample_data_dir('sf0.01')}/supplement_rows.parquet"
    ).sort_by("line_no")
    records = source_table.drop_columns("line_no").to_pylist()
    rows_per_file = len(records) // files + 1
    for i in range(files):
        with (tmp_path / f"part-{i}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerow(name.upper() for name in reversed(records[0]))
            chunk = records[i * rows_per_file : (i + 1) * rows_per_file]
            writer.writerows(reversed(record.values()) for record in chunk)

    renumbered_table = source_table.set_column(
        0, "line_no", pa.array(range(1, len(records) + 1))
    )
    assert_table_equal(
        stage_supplement(read_supplement_cells(spark, str(tmp_path))),
        stage_supplement(spark.createDataFrame(renumbered_table)),
    )


def test_large_csv_is_split_across_tasks_and_preserves_order(spark, tmp_path, settings):
    settings(dict.fromkeys(PARTITION_SIZE_CONFIGS, "4k"))
    names = [f"planet {i}" for i in range(3000)]
    (tmp_path / "large.csv").write_text(
        "\n".join([SUPPLEMENT_HEADER, *names]), "utf-8-sig"
    )
    supplement_df = read_supplement_cells(spark, str(tmp_path / "large.csv"))
    assert collect_sorted_rows(supplement_df, "line_no", "p_name") == list(
        enumerate(names, start=1)
    )
    assert len(supplement_df.inputFiles()) > 4


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_fields_are_reassembled_across_splits(
    spark, tmp_path, settings, line_end
):
    settings(dict.fromkeys(PARTITION_SIZE_CONFIGS, "2k"))
    rng = random.Random(0)
    tokens = ["a", " ", ",", '"', "\n", "\n\n", "\r\n", ',"', "é"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in "ab"]
        for _ in range(2000)
    ]
    rows[900][1] = "a line, of a long note\n" * 500
    with (tmp_path / "notes.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([["name", "notes"], *rows])
    result_df = read_csv(spark, str(tmp_path / "notes.csv"), ["name", "notes"])
    assert collect_sorted_rows(result_df) == [
        (line_no, *row) for line_no, row in enumerate(rows, start=1)
    ]
    assert len(result_df.inputFiles()) > 10


@pytest.mark.parametrize("name", ["A, b", "A\nb"])
def test_short_supplement_rows_are_padded_with_nulls(spark, tmp_path, name):
    (tmp_path / "short.csv").write_text(f'{SUPPLEMENT_HEADER}\n"{name}",0.5\n\nB c\n')
    supplement_df = read_supplement_cells(spark, str(tmp_path / "short.csv"))
    assert collect_sorted_rows(supplement_df, "line_no", "p_name", "p_esi") == [
        (1, name, "0.5"),
        (2, "B c", None),
    ]


@pytest.mark.parametrize(
    ("name", "content", "reason"),
    [
        ("absent.csv", None, "does not exist"),
        ("empty.csv", "", "lacks the required columns: p_name, p_esi"),
        (
            "partial.csv",
            SUPPLEMENT_HEADER.replace("_MIN", ""),
            ": s_hz_con_min, s_hz_opt_min",
        ),
        ("wide.csv", f"{SUPPLEMENT_HEADER}\n{'x,' * 11}x\n", "do not fit its header"),
        (
            "noted.csv",
            f"{SUPPLEMENT_HEADER},NOTES\n{'x,' * 11}x\n",
            "do not fit its header",
        ),
        ("cut.csv", f'{SUPPLEMENT_HEADER}\na,"b\n', "ends inside a quoted cell"),
        (
            "open.csv",
            f'{SUPPLEMENT_HEADER},NOTES\n{"x," * 10}"cut\na\nb\n',
            "inside a quoted cell",
        ),
        (
            "ended.csv",
            f'{SUPPLEMENT_HEADER}\na\n{"x," * 9}"1.',
            "ends inside a quoted cell",
        ),
        ("returns.csv", f"{SUPPLEMENT_HEADER},NOTES\ra\rb\r", "neither LF nor CRLF"),
        ("broken.parquet", "not a Parquet file", "broken.parquet"),
    ],
)
def test_invalid_supplement_logs_warning_and_returns_empty(
    spark, tmp_path, caplog, name, content, reason
):
    if content is not None:
        (tmp_path / name).write_text(content)
    supplement_df = read_supplement_cells(spark, str(tmp_path / name))
    assert (supplement_df.columns, supplement_df.count()) == (SUPPLEMENT_ROWS.names, 0)
    assert "Skipping the supplement" in caplog.text
    assert reason in caplog.text


def test_read_optional_propagates_cluster_failures(spark, tmp_path):
    def failing_read(*_):
        return spark.range(1).selectExpr("raise_error('executor lost')").collect()

    with pytest.raises(Exception, match="executor lost"):
        read_optional(spark, "supplement", str(tmp_path), SUPPLEMENT_ROWS, failing_read)


def test_extract_raises_on_missing_name_column(spark, tmp_path):
    add_parquet_file(
        tmp_path, "archive_planets", pa.table({"row_no": [1], "hostname": ["S"]})
    )
    with pytest.raises(MissingColumnsError, match="pl_name"):
        planet_extract(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("limit", "kept"), [(2, 2), (9, 3), (None, 3), (0, 3), (-1, 3)]
)
def test_limit_applies_only_when_positive(spark, limit, kept):
    planets_df = table(
        spark, "row_no long, pl_name string, extra int", (7, "c"), (1, None), (3, "b")
    )
    assert (
        collect_sorted_rows(stage_planets(planets_df, limit), "row_no")
        == [(1,), (3,), (7,)][:kept]
    )


def make_fake_tap_service(log_dir, responses):
    """Build a TAP service that looks up responses by WHERE clause and logs requests to a file."""

    def transport(url, timeout):
        (query,) = parse_qs(urlsplit(url).query)["query"]
        with open(f"{log_dir}/requests", "a") as request_log:
            request_log.write(f"{timeout} {query}\n")
        response = responses.get(
            query.partition(" WHERE ")[2].partition(" GROUP BY ")[0], " \n"
        )
        if isinstance(response, Exception):
            raise response
        return response.splitlines(keepends=True)

    return TapService("https://archive.example/sync", transport)


def test_each_range_is_requested_once_and_parsed_by_header(spark, tmp_path):
    csv_body = "".join(f"p{i},2015.0\n" for i in range(2500))
    responses = {
        "disc_year IS NULL": 'pl_rade,other,pl_name,hostname\r\nNaN,x,"two\n""lines""",NA\r\n',
        "disc_year >= 2010": f"pl_name,disc_year,hostname\n{csv_body}",
    }
    planets_df = request_planets(
        spark,
        make_fake_tap_service(tmp_path, responses),
        build_range_predicates("disc_year", [2010]),
    )
    sorted_df = planets_df.orderBy("row_no").select(
        "range_name", "pl_name", "disc_year", "hostname"
    )
    assert planets_df.count() == 2501
    assert [tuple(row) for row in sorted_df.collect()] == [
        ("none", 'two\n"lines"', None, None),
        *(("from_2010", f"p{i}", 2015, None) for i in range(2500)),
    ]
    requests = (tmp_path / "requests").read_text().splitlines()
    assert len(requests) == 3
    assert all(
        request.startswith("300 SELECT hostname, pl_name, ") for request in requests
    )


def test_limit_is_pushed_down_and_shortens_timeout(spark, tmp_path):
    responses = {"a": "pl_name,hostname\na1\n", "b": "pl_name,hostname\nb1\nb2\n"}
    planets_df = request_planets(
        spark, make_fake_tap_service(tmp_path, responses), {"a": "a", "b": "b"}, limit=2
    )
    assert collect_sorted_rows(planets_df, "pl_name") == [("a1",), ("b1",)]
    assert (tmp_path / "requests").read_text().count("60 SELECT TOP 2 hostname") == 2


def test_unescaped_quotes_do_not_merge_rows(spark, tmp_path):
    names = ["a", 'A 5" b', "c", 'B 7" b', "e"]
    response = "".join(f"{name},hostname\n" for name in ["pl_name", *names])
    planets_df = request_planets(
        spark, make_fake_tap_service(tmp_path, {"x": response}), {"all": "x"}
    )
    assert [
        name for _, name in collect_sorted_rows(planets_df, "row_no", "pl_name")
    ] == names


def test_star_averages_combine_sums_and_counts_across_ranges(spark, tmp_path):
    aggregate_cols = ",".join(f"{name}_sum,{name}_count" for name in STAR_MEASURES)
    header = f"sy_name,hostname,measurements,{aggregate_cols}"
    responses = {
        "st_teff < 4000": f"{header}\nX,X A,4,9000,3,,0\n",
        "st_teff >= 6000": f"{header}\nX,X A,1,7000,1,,0\n",
    }
    stars_df = request_star_averages(spark, make_fake_tap_service(tmp_path, responses))
    assert collect_sorted_rows(stars_df) == [
        ("X", "X A", 2, 5, 4000.0, None, None, None)
    ]
    request = (tmp_path / "requests").read_text().splitlines()[0]
    assert request.startswith(
        "120 SELECT sy_name, hostname, SUM(st_teff) AS st_teff_sum"
    )
    assert request.endswith("GROUP BY sy_name, hostname")


@pytest.mark.parametrize(
    "answer", [TimeoutError(), 'hostname,pl_name\na,"cut off', "<error>busy</error>\n"]
)
def test_failed_request_raises_instead_of_returning_empty(spark, tmp_path, answer):
    with pytest.raises(PythonException, match="The request for range 'recent' failed"):
        request_planets(
            spark, make_fake_tap_service(tmp_path, {"x": answer}), {"recent": "x"}
        )


def test_live_site_is_rate_limited_and_fetches_each_url_once(spark, tmp_path):
    def transport(url, timeout):
        with open(f"{tmp_path}/requests", "a") as request_log:
            request_log.write(f"{time.time()} {url} {timeout}\n")
        if url == "u3":
            raise TimeoutError
        return (404, None) if url == "u4" else (200, f"page {url}")

    urls_df = table(
        spark, "pl_name string, url string", *((f"p{n}", f"u{n}") for n in range(9))
    )
    site = LiveSite(pause=0.05, connections=2, instalment_size=6, transport=transport)
    batches = [
        spark.createDataFrame(batch_df.toArrow()) for batch_df in site.fetch(urls_df)
    ]

    assert [batch_df.count() for batch_df in batches] == [6, 3]
    responses = {
        url: (status, html)
        for _, url, status, html in collect_sorted_rows(union_all(batches))
    }
    assert [responses[f"u{n}"] for n in (2, 3, 4)] == [
        (200, "page u2"),
        (None, None),
        (404, None),
    ]
    requests = [
        line.split() for line in (tmp_path / "requests").read_text().splitlines()
    ]
    assert sorted(request[1:] for request in requests) == [
        [f"u{n}", "15"] for n in range(9)
    ]
    # Among any three requests, two share a connection, so they are at least 2 * pause apart.
    timestamps = sorted(float(request[0]) for request in requests)
    assert all(later - earlier >= 0.099 for earlier, later in pairwise(timestamps[::2]))


def test_default_transports_read_url(tmp_path):
    (tmp_path / "ξ+1").write_bytes("é,b\r\nc\n".encode())
    assert list(http_lines((tmp_path / "ξ+1").as_uri(), 1)) == ["é,b\r\n", "c\n"]
    assert http_get(f"{tmp_path.as_uri()}/ξ+1", 1)[1] == "é,b\r\nc\n"
