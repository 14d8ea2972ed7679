"""Test benchmark decontamination against hand-computed results and the reference SQL."""

import pytest

from exolake.llm import queries, statements
from exolake.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    SCHEMAS,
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
    table,
)

# Synthetic benchmark items.
QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "Two, three: four five six seven eight nine ten ELEVEN"),
    (2, "Élan vital"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]
ROWS = [
    (1, f"(Start) {QUESTION.upper()}. End"),
    (2, "one two three four five six seven eight nine"),
    (3, "Élan-VITAL, élan vital, Élan vital"),
    (3, "Élan-VITAL, élan vital, Élan vital"),
    (3, "another text"),
    (4, None),
    (5, ""),
    (None, "a nameless hit"),
    (6, f"{prose(1, 250)} {QUESTION} {prose(2, 100_000)} Élan vital"),
]


@pytest.fixture
def benchmark(spark):
    return table(spark, SCHEMAS["benchmark"], *BENCHMARK_ITEMS)


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0])
def test_finds_contamination_in_edge_cases(spark, benchmark, limit):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark, max_broadcast_bytes=limit
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids"
    ) == [
        (None, 3, 1, [(1, 2)], []),
        (1, 14, 12, [(1, 13)], [9, 10]),
        (2, 9, 0, [], []),
        (3, 2, 0, [], []),
        (3, 6, 4, [(0, 2), (4, 6)], [2]),
        (3, 6, 4, [(0, 2), (4, 6)], [2]),
        (4, 0, 0, [], []),
        (5, 0, 0, [], []),
        (6, 100_264, 14, [(250, 262), (100_262, 100_264)], [2, 9, 10]),
    ]
    assert_preserves_input_columns(result_df.first())


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs_df = documents(spark, ROWS[:-1])
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark), "doc_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        remove_contaminated_spans(docs_df, benchmark), "doc_id", "text"
    ) == [
        (None, "a hit"),
        (1, "(Start) End"),
        ROWS[1],
        (3, "another text"),
        (3, "élan vital, "),
        (3, "élan vital, "),
        (4, None),
        (5, ""),
    ]


@pytest.mark.parametrize(
    ("rows", "items"),
    [(ROWS[:-1], BENCHMARK_ITEMS), (ROWS[:-1], []), ([], BENCHMARK_ITEMS)],
)
def test_edge_cases_and_empty_tables_match_reference_sql(spark, tmp_path, rows, items):
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=items)
    expected = run_sql(data_dir, statements.BENCHMARK_DECONTAMINATION_SQL)
    assert_table_equal(queries.benchmark_decontamination(spark, data_dir), expected)


def test_job_matches_reference_sql(spark, written):
    data_dir = get_sample_data_dir("sf0.01")
    expected = run_sql(data_dir, statements.BENCHMARK_DECONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_table_equal(queries.benchmark_decontamination(spark, data_dir), expected)
    assert "BroadcastHashJoin" in written.plans["hits"] and not written.used_python()
