"""Test exact deduplication against hand-computed results and the reference SQL."""

import hashlib
import re

from pyspark.sql import functions as F

from exolake.llm import exact_dedup, queries, statements
from exolake.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    assert_preserves_input_columns,
    write_corpus,
    documents,
    prose,
)
from tests.support import (
    assert_table_equal,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
)

LONG_TEXT = prose("long", 200_000)
ROWS = [
    (5, "a  b"),
    (3, "a\t\r\nb"),
    (3, "a\t\r\nb"),
    (None, "a\x0bb"),
    (4, " a b"),
    (6, "A b"),
    (7, "a\N{NO-BREAK SPACE}b"),
    (9, None),
    (8, ""),
    (None, "alone"),
    (10, LONG_TEXT + " x"),
    (11, LONG_TEXT + " y"),
    (12, LONG_TEXT + "\ny"),
]


def test_marks_duplicates_in_edge_cases(spark):
    marked_df = mark_exact_duplicates(documents(spark, ROWS))
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 3, 4, False),
        (3, 3, 4, False),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 3, 4, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (10, 10, 1, True),
        (11, 11, 2, True),
        (12, 11, 2, False),
    ]
    assert (
        marked_df.where("doc_id = 5").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_retained_rows_are_unchanged(spark):
    rows_by_id = {
        row.doc_id: row
        for row in drop_exact_duplicates(documents(spark, ROWS)).collect()
    }
    assert set(rows_by_id) == {None, 3, 4, 6, 7, 8, 10, 11}
    assert rows_by_id[3].text == "a\t\r\nb"
    assert_preserves_input_columns(rows_by_id[3])


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0


def test_skewed_groups_are_split_across_sort_partitions(spark, tmp_path, written):
    rows = [(n, "hot  text" if n % 3 == 1 else f"text {n % 700}") for n in range(3000)]
    data_dir = write_corpus(
        tmp_path, documents=rows + [(9000 + n // 3, None) for n in range(900)]
    )
    assert_table_equal(
        queries.exact_dedup(spark, data_dir),
        run_sql(data_dir, statements.EXACT_DEDUP_SQL),
    )
    partition_counts = (
        written["runs"].where(F.isnotnull("part")).groupBy("part").count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 1900
    assert max(row["count"] for row in partition_counts) < 400


def test_identical_rows_from_many_partitions_are_split_across_sort_partitions(
    spark, written
):
    docs_df = spark.range(3200, numPartitions=32).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    counts_df = (
        mark_exact_duplicates(docs_df).groupBy("keep_id", "group_size", "kept").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (7, 3200, False, 3199),
        (7, 3200, True, 1),
    ]
    assert written["runs"].select("part").distinct().count() > 8


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup.F, "xxhash64", lambda col, *_: F.length(col).cast("long")
    )
    rows = [(n, "x" * 40 + "abc"[n % 3]) for n in range(150)]
    marked_df = mark_exact_duplicates(documents(spark, rows))
    assert collect_sorted_rows(marked_df, "doc_id", "keep_id", "group_size") == [
        (n, n % 3, 50) for n in range(150)
    ]


def test_job_matches_reference_sql(spark, written):
    data_dir = get_sample_data_dir("sf0.01")
    assert_table_equal(
        queries.exact_dedup(spark, data_dir),
        run_sql(data_dir, statements.EXACT_DEDUP_SQL),
    )
    assert re.findall(r"Exchange (\w+)partitioning", written.plans["runs"]) == ["range"]
    assert not written.used_python()
