"""Test the license scan against hand-computed results and brute-force template matching."""

import random
import re

import pytest

from exolake.llm import queries
from exolake.llm.license_notices import LICENSE_PHRASES
from exolake.llm.licenses import scan_licenses
from tests.llm.corpus import write_corpus, documents, prose
from tests.support import collect_sorted_rows, get_sample_data_dir

# Synthetic documents that quote license text.
ROWS = [
    (1, "MIT-License. See the GNU general\npublic LICENSE, or the mit license"),
    (
        2,
        "Permission is hereby granted, free of charge, to anybody\n"
        "obtaining a copy of this software and files",
    ),
    (3, "Licensed under CC BY-NC 4.0."),
    (3, "Licensed under CC BY-NC 4.0."),
    (4, "Submit license papers. All seats are reserved. Rights matter"),
    (5, None),
    (None, ""),
    (6, f"{prose(1, 100_000)} Apache License"),
]


def split_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def test_detects_licenses_in_edge_cases(spark, tmp_path):
    assert collect_sorted_rows(
        queries.license_scan(spark, write_corpus(tmp_path, documents=ROWS))
    ) == [
        (None, 0, 0, None, None, "", "", 0.0),
        (1, 12, 3, 0, 10, "gpl,mit", "gpl,mit", 1.0),
        (2, 17, 0, None, None, "", "", 0.0),
        (3, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
        (3, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
        (4, 9, 0, None, None, "", "", 0.0),
        (5, 0, 0, None, None, "", "", 0.0),
        (6, 100_002, 1, 100_000, 100_000, "apache", "apache", 1.0),
    ]


def test_detects_reworded_notice_at_lower_threshold(spark):
    (row,) = scan_licenses(documents(spark, [ROWS[1]]), threshold=0.75).collect()
    assert (row.matches, row.labels, row.score) == (
        [(0, "mit", 15 / 19)],
        ["mit"],
        15 / 19,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def make_sentence(max_words: int) -> str:
        word_ids = rng.choices(range(16), range(1, 17), k=rng.randint(1, max_words))
        return " ".join(f"w{word_id}" for word_id in word_ids)

    templates = [(f"t{i}", make_sentence(14)) for i in range(12)] + [("empty", "--")]
    blocks_per_doc = [[make_sentence(30) for _ in range(4)] for _ in range(60)]
    expected = [
        [
            (block_index, label, containment)
            for block_index, block in enumerate(blocks)
            for label, template in sorted(templates[:-1])
            if (
                containment := len({*block.split()} & {*template.split()})
                / len({*template.split()})
            )
            >= threshold
        ]
        for blocks in blocks_per_doc
    ]
    docs_df = documents(spark, enumerate(map(". ".join, blocks_per_doc)))
    result_df = scan_licenses(docs_df, templates, threshold=threshold)
    assert any(expected) and collect_sorted_rows(
        result_df, "doc_id", "matches"
    ) == list(enumerate(expected))


def test_handles_empty_inputs(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        scan_licenses(documents(spark, ROWS[:1]), [], {}), "labels"
    ) == [([],)]


def test_job_finds_every_license_phrase(spark, written):
    data_dir = get_sample_data_dir("sf0.01")
    expected = []
    for doc_id, text in (
        queries.read(spark, data_dir).select("doc_id", "text").collect()
    ):
        padded_text = f" {' '.join(split_words(text))} "
        positions = [
            padded_text.count(" ", 0, match.start())
            for phrase in LICENSE_PHRASES
            for match in re.finditer(f"(?= {phrase} )", padded_text)
        ]
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (doc_id, len(split_words(text)), len(positions), *position_bounds)
        )
    result_df = queries.license_scan(spark, data_dir)
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == sorted(expected)
    assert not written.used_python()
