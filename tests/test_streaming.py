"""Tests that streams match batch results in any arrival order and restart exactly-once."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from exolake.schemas import LONG, TEXT, build_schema
from exolake.sources.tables import stream_table
from exolake.statements import load_statement, prepend_dependency_ctes
from exolake.storage import files
from exolake.streaming import crawl, discoveries, edits, measurements
from exolake.streaming.sinks import StreamTable, upsert_by_key
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    INPUT_SCHEMAS,
    add_parquet_file,
    assert_table_equal,
    create_data_dir,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
    table,
)

AMOUNTS_SCHEMA = build_schema(key=TEXT, amount=LONG)
UNUSABLE_REPLIES_SQL = """
-- uses: archive_reply_audit
SELECT reply_id, outcome AS reason FROM archive_reply_audit WHERE outcome <> 'ok'
"""


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    (commits_dir,) = output_dir.glob("*/_checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed", "expected"),
    [
        (measurements.stream_star_averages, "host_measurements", None),
        (measurements.stream_measurement_intake, "host_measurements", None),
        (crawl.stream_page_types, "catalog_pages", None),
        (crawl.stream_fetch_health, "catalog_pages", None),
        (discoveries.stream_reply_ingest, "archive_replies", None),
        (discoveries.stream_habitable_alerts, "archive_planets", None),
        (edits.stream_planet_edits, "catalog_edits", None),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, tmp_path, job, streamed, expected
):
    data_path = tmp_path / "data"
    output_dir = tmp_path / "output"
    tables = {
        name: pq.read_table(f"{get_sample_data_dir('sf0.01')}/{name}.parquet")
        for name in INPUT_SCHEMAS
    }
    rows = tables.pop(streamed)
    rows = rows.take(random.Random(6).sample(range(len(rows)), len(rows)))
    data_dir = create_data_dir(
        data_path, **tables, **{streamed: rows[: len(rows) // 2]}
    )

    job(spark, data_dir, str(output_dir))
    delete_last_checkpoint_commit(output_dir)
    add_parquet_file(data_path, streamed, rows[len(rows) // 2 :])

    result_df = job(spark, data_dir, str(output_dir))
    assert_table_equal(
        result_df, run_sql(data_dir, load_statement(expected or job.__name__))
    )


def test_late_arriving_edits_do_not_overwrite_newer_edits(spark, tmp_path):
    data_path = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    data_dir = create_data_dir(data_path, **EDGE_CASE_TABLES | {"catalog_edits": []})
    for edit_ids in ({2, 40}, {1, 3, 41}, range(100)):
        add_parquet_file(
            data_path,
            "catalog_edits",
            [e for e in EDGE_CASE_TABLES["catalog_edits"] if e[0] in edit_ids],
        )
        result_df = edits.stream_planet_edits(spark, data_dir, output_dir)
        assert_table_equal(
            result_df, run_sql(data_dir, load_statement("stream_planet_edits"))
        )
    rejected_df = edits.rejected_updates_table(output_dir).read(spark)
    assert_table_equal(
        rejected_df, run_sql(data_dir, load_statement("planet_update_refusals"))
    )


def test_running_stream_quarantines_invalid_responses_once(spark, tmp_path):
    data_path = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    data_dir = create_data_dir(data_path, **EDGE_CASE_TABLES)
    responses_df = stream_table(spark, data_dir, "archive_replies", files_per_batch=1)
    existing_planets_df = table(spark, "pl_name string", ("Veldra-1 b",))
    query = discoveries.start_response_ingest(
        responses_df, existing_planets_df, output_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_parquet_file(
            data_path, "archive_replies", EDGE_CASE_TABLES["archive_replies"]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    invalid_df = discoveries.invalid_responses_table(output_dir).read(spark)
    assert_table_equal(
        invalid_df, run_sql(data_dir, prepend_dependency_ctes(UNUSABLE_REPLIES_SQL))
    )
    new_planets_df = discoveries.new_planets_table(output_dir).read(spark)
    assert_table_equal(
        new_planets_df, run_sql(data_dir, load_statement("stream_reply_ingest"))
    )


def add_amounts(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize(
    ("combine", "amount"), [(add_amounts, 10), (upsert_by_key("key"), 4)]
)
def test_replayed_and_compacted_batches_are_applied_once(
    spark, tmp_path, combine, amount
):
    sink = StreamTable(str(tmp_path), AMOUNTS_SCHEMA, combine, fold_every=2)
    assert collect_sorted_rows(sink.read(spark)) == []
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        sink.merge(
            table(spark, AMOUNTS_SCHEMA, (None, batch_id), (f"k{batch_id}", 1)),
            batch_id,
        )
    assert collect_sorted_rows(sink.read(spark)) == [
        (None, amount),
        *((f"k{n}", 1) for n in range(5)),
    ]
    assert all("/whole/" in path for path in sink.read(spark).inputFiles())


def test_running_stream_lists_versions_only_once(spark, tmp_path, monkeypatch):
    list_calls = []
    original_list_names = files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: list_calls.append(args) or original_list_names(*args),
    )
    sink = StreamTable(
        str(tmp_path), AMOUNTS_SCHEMA, upsert_by_key("key"), fold_every=2
    )
    for batch_id in range(5):
        sink.merge(
            table(spark, AMOUNTS_SCHEMA, ("ab"[batch_id % 2], batch_id)), batch_id
        )
    assert len(list_calls) == 1
    assert collect_sorted_rows(sink.read(spark)) == [("a", 4), ("b", 3)]
