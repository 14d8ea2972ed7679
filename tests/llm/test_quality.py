"""Test the Bradley-Terry quality model, its quantile threshold and its holdout accuracy."""

import zlib

import numpy as np
import pytest

from exolake.llm import queries
from exolake.llm.quality import fit_pairwise_model, score_quality
from exolake.llm.training import sigmoid
from tests.llm.corpus import assert_preserves_input_columns, documents, labels, prose
from tests.support import collect_sorted_rows, get_sample_data_dir


def junk(seed: int) -> str:
    """Return deliberately corrupted text to use as a low-quality example."""
    return (
        prose(seed).replace(" ", "### ")
        if seed % 2
        else " ".join([prose(seed, 1)] * 70)
    )


TRAINING_ROWS = [(n, junk(n) if n % 5 == 0 else prose(n, 40 + n)) for n in range(200)]
LABELS = [(n, int(n % 5 != 0)) for n in range(200)]


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    a, b = rng.normal(size=(2, 40_000, 3))
    a_wins = (rng.random(len(a)) < sigmoid((a - b) @ weights))[:, None]
    fitted_weights = fit_pairwise_model(np.where(a_wins, a, b), np.where(a_wins, b, a))
    assert fitted_weights == pytest.approx(weights, abs=0.06)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, junk(901)),
        (901, prose(901)),
        (901, prose(901)),
        (902, junk(902) * 3000),
    ]
    docs_df = documents(spark, [*TRAINING_ROWS, *rows, (903, None), (904, "")])
    scored_df = score_quality(
        docs_df, labels(spark, [*LABELS, (None, 1), (1, None), (2, 1)])
    )
    *text_rows, null_row, empty_row = collect_sorted_rows(
        scored_df, "doc_id", "predicted", "score"
    )
    assert [row[:2] for row in text_rows] == [
        (None, 0),
        *LABELS,
        (901, 1),
        (901, 1),
        (902, 0),
    ]
    assert null_row[1:] == empty_row[1:]
    assert all(
        0 <= score <= 1 and passed == (score >= 0.3)
        for _, passed, score in [*text_rows, null_row]
    )
    assert_preserves_input_columns(scored_df.first(), replaced=["Score"])


def test_threshold_is_quantile_of_all_rows_and_ties_pass(spark):
    partial_labels_df = labels(spark, LABELS[:40])
    scored_df = score_quality(
        documents(spark, TRAINING_ROWS), partial_labels_df, reject_share=0.6
    )
    assert scored_df.where("predicted = 0").count() == 119
    tied_df = documents(
        spark, [*TRAINING_ROWS[:2], *((n, TRAINING_ROWS[1][1]) for n in range(50, 90))]
    )
    assert collect_sorted_rows(
        score_quality(tied_df, partial_labels_df, 0.5).where("predicted = 0"), "doc_id"
    ) == [(0,)]


@pytest.mark.parametrize(
    ("rows", "known"), [([], LABELS), (TRAINING_ROWS, []), (TRAINING_ROWS, [(1, 1)])]
)
def test_all_rows_pass_without_preference_pairs(spark, rows, known):
    scored_df = score_quality(documents(spark, rows), labels(spark, known))
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 1)] * len(
        rows
    )


def test_job_is_accurate_on_holdout_set(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labeled_df = queries.quality_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    rows = labeled_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.97
    )
