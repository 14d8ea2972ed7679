"""Test the suffix array and line deduplication against brute-force Python implementations."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from exolake.llm import queries
from exolake.llm.line_dedup import (
    MIN_DOCUMENTS,
    MIN_LINE_CHARS,
    MIN_RUN_LINES,
    drop_repeated_lines,
    remove_repeated_lines,
)
from exolake.llm.suffix_array import SuffixArray
from tests.llm.corpus import assert_preserves_input_columns, documents, prose
from tests.support import collect_sorted_rows, get_sample_data_dir, table


def brute_force_line_dedup(
    rows: list[tuple], min_run_lines: int, min_line_chars: int, min_documents: int
) -> list[tuple]:
    """Return the expected (doc_id, text, repeated_runs) for each row. IDs must be unique."""
    non_blank_lines = {
        doc_id: [
            (n, line)
            for n, raw_line in enumerate(text.split("\n"))
            if (line := raw_line.strip(" \t\r"))
        ]
        for doc_id, text in rows
    }
    run_counts = Counter(
        tuple(line for _, line in lines[start:end])
        for lines in non_blank_lines.values()
        for end in range(len(lines) + 1)
        for start in range(end)
    )
    doc_frequencies = Counter(
        line
        for lines in non_blank_lines.values()
        for line in {line for _, line in lines}
    )
    removable_single_lines = {
        line
        for line, count in doc_frequencies.items()
        if len(line) >= min_line_chars
        or (
            count >= min_documents
            and any(char.isalnum() or not char.isascii() for char in line)
        )
    }
    seen_runs, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_line_nos, maximal_runs = non_blank_lines[doc_id], set(), []
        for start, (first_line_no, line) in enumerate(lines):
            run_end = None
            for run_length, (last_line_no, _) in enumerate(lines[start:], 1):
                run = tuple(line for _, line in lines[start : start + run_length])
                if run in seen_runs and (
                    run_length >= min_run_lines
                    or run_length == 1
                    and line in removable_single_lines
                ):
                    removed_line_nos.update(range(first_line_no, last_line_no + 1))
                if run_counts[run] > 1 and run_length >= min_run_lines:
                    run_end = last_line_no + 1
                seen_runs.add(run)
            if run_end and not (maximal_runs and maximal_runs[-1][1] >= run_end):
                maximal_runs.append((first_line_no, run_end))
        retained_lines = [
            line for n, line in enumerate(text.split("\n")) if n not in removed_line_nos
        ]
        result.append((doc_id, "\n".join(retained_lines), maximal_runs))
    return result


def test_suffix_ranks_and_lcp_match_brute_force(spark):
    rng = random.Random(0)
    symbols = [-(2**63), -5, 7, 2**63 - 1]
    strings = [
        rng.choices(symbols, [1, 9, 1, 1], k=rng.randint(1, 16)) for _ in range(40)
    ]
    strings += [
        strings[0],
        [-5] * 64,
        [-5] * 63 + [7],
        [7] * 8 + [-5] * 71,
        [7] * 8 + [-5] * 70 + [7],
    ]
    rows = [
        (100 * string_id + offset, 100 * string_id + len(string), len(string), symbol)
        for string_id, string in enumerate(strings)
        for offset, symbol in enumerate(string)
    ]
    suffix_by_position = {
        position: strings[position // 100][position % 100 :] for position, *_ in rows
    }
    sorted_suffixes = sorted(suffix_by_position.values())

    suffix_array = SuffixArray.build(
        table(spark, "position long, end long, length long, symbol long", *rows)
    )
    expected_ranks = [
        (position, sorted_suffixes.index(suffix))
        for position, suffix in suffix_by_position.items()
    ]
    assert (
        collect_sorted_rows(suffix_array.suffixes(), "position", "rank")
        == expected_ranks
    )
    assert collect_sorted_rows(suffix_array.common_prefixes(), "rank", "lcp") == [
        (rank, len(commonprefix(sorted_suffixes[rank - 1 : rank + 1])) if rank else 0)
        for rank in sorted({rank for _, rank in expected_ranks})
    ]


def test_removes_repeated_lines_in_edge_cases(spark):
    long_line = prose(1, 100_000)
    rows = [
        (1, "a\nb\nc\n}"),
        (1, "a\nb\nc\n}"),
        (2, "x\n  a\r\n\nb\n\ny\n}"),
        (None, "b\nc"),
        (3, f"{long_line}\nz\n{long_line}"),
        (4, None),
        (5, ""),
        (6, "\n\n"),
        (7, "e\ne\ne\ne"),
    ]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines", "repeated_runs"
    ) == [
        (None, "", 2, [(0, 2)], [(0, 2)]),
        (1, "a\nb\nc\n}", 4, [], [(0, 2), (1, 3)]),
        (1, "a\nb\nc\n}", 4, [], [(0, 2), (1, 3)]),
        (2, "x\n\ny\n}", 7, [(1, 4)], [(1, 4)]),
        (3, f"{long_line}\nz", 3, [(2, 3)], []),
        (4, None, 0, [], []),
        (5, "", 0, [], []),
        (6, "\n\n", 3, [], []),
        (7, "e", 4, [(1, 4)], [(0, 3), (1, 4)]),
    ]
    assert_preserves_input_columns(result_df.first())


@pytest.mark.parametrize("deduplicate", [remove_repeated_lines, drop_repeated_lines])
def test_removes_short_lines_with_words_and_high_document_frequency(spark, deduplicate):
    # Synthetic test pages.
    common_rows = [(n, f"a{n}\nShare this\nb{n}\n}}\nc{n}") for n in range(5)]
    rare_rows = [(n, f"a{n}\nYes.\nb{n}\nYes.") for n in [5, 6, 7, 8, 8]]
    cleaned_rows = [(n, f"a{n}\nb{n}\n}}\nc{n}") for n in range(1, 5)]
    result_df = deduplicate(documents(spark, common_rows + rare_rows))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        common_rows[0],
        *cleaned_rows,
        *rare_rows,
    ]


# With 150 documents, a document-frequency threshold of 151 is never met, so in that case short
# lines are only removed as part of a repeated run.
@pytest.mark.parametrize("sharers", [MIN_DOCUMENTS, 151])
def test_random_texts_with_skewed_lines_match_brute_force(spark, sharers):
    rng = random.Random(1)
    lines = ["hot", "b", "c", "", "long line"]
    weights = [6, 3, 2, 1, 1]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices([*lines, f"u{doc_id}"], [*weights, 1], k=doc_id % 14)
            ),
        )
        for doc_id in range(150)
    ]
    result_df = remove_repeated_lines(
        documents(spark, rows).repartition(3), 5, 6, sharers
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "repeated_runs"
    ) == brute_force_line_dedup(rows, 5, 6, sharers)


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats")]])
def test_input_without_repeated_lines_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_job_matches_brute_force(spark, written):
    data_dir = get_sample_data_dir("sf0.001")
    rows = collect_sorted_rows(queries.read(spark, data_dir), "doc_id", "text")
    result = collect_sorted_rows(
        queries.line_dedup(spark, data_dir), "doc_id", "text", "repeated_runs"
    )
    assert result == brute_force_line_dedup(
        rows, MIN_RUN_LINES, MIN_LINE_CHARS, MIN_DOCUMENTS
    )
    assert not written.used_python()
