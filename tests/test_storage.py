"""Tests for scratch storage and versioned folders."""

from types import SimpleNamespace

import pytest

from exolake.schemas import INT, build_schema
from exolake.session import run_concurrently
from exolake.storage.scratch import materialize, get_shared_folder
from exolake.storage.versions import VersionedFolder
from tests.support import collect_sorted_rows, table

NUMBERS_SCHEMA = build_schema(n=INT)


def make_fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_shared_folder(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert get_shared_folder(make_fake_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(table(spark, NUMBERS_SCHEMA, (1,)), "numbers")
    assert collect_sorted_rows(materialized_df) == [(1,)]
    assert all(
        get_shared_folder(spark) in path for path in materialized_df.inputFiles()
    )


def test_read_returns_latest_published_version_of_each_table(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "odd, name"))
    folder.publish(
        a=table(spark, NUMBERS_SCHEMA, (1,)), b=table(spark, NUMBERS_SCHEMA, (1,))
    )
    first_version_df = folder.read(a=NUMBERS_SCHEMA)["a"]
    folder.publish(a=first_version_df.selectExpr("n + 1 AS n"))
    folder.draft().write({"a": table(spark, NUMBERS_SCHEMA, (99,))})

    tables = folder.read(a=NUMBERS_SCHEMA, b=NUMBERS_SCHEMA, c=NUMBERS_SCHEMA)
    assert {name: collect_sorted_rows(df) for name, df in tables.items()} == {
        "a": [(2,)],
        "b": [(1,)],
        "c": [],
    }
    assert collect_sorted_rows(first_version_df) == [(1,)]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
