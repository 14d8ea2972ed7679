"""Test the toxicity model's gradients, sliding windows and holdout accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from exolake.llm import queries
from exolake.llm.text_arrays import Ragged
from exolake.llm.toxicity import (
    UNEXPLAINED,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from exolake.llm.training import sample_per_label
from exolake.llm.word_inputs import (
    WINDOW_WORDS,
    Tokens,
    Vocabulary,
    build_sliding_windows,
)
from tests.llm.corpus import (
    assert_gradients,
    assert_preserves_input_columns,
    documents,
    labels,
    prose,
)
from tests.support import get_physical_plan, collect_sorted_rows, get_sample_data_dir


def make_toxic_text(seed: int) -> str:
    """Return text containing a made-up insult whose suffix varies with the seed."""
    return f"{prose(seed, 30 + seed % 90)} zugwax{prose(seed, 1)} {prose(-seed, 30)}"


TRAINING_ROWS = [
    (n, make_toxic_text(n) if n % 4 == 0 else prose(n, 60 + n % 90))
    for n in range(1, 300)
]
LABELS = [(n, int(n % 4 == 0)) for n, _ in TRAINING_ROWS]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs_df = documents(spark, [*TRAINING_ROWS, (300, None), (None, "no id")])
    return train_toxicity_model(
        docs_df, labels(spark, [*LABELS, (300, 0), (None, 1), (1, None)])
    )


def test_gradients_match_numerical_gradients(model):
    texts = pa.array(["ba zugwaxba di", "ko zugwax", "ba di lu mo"])
    is_toxic = np.array([1, 0, 1]) == 1
    rng = np.random.default_rng(1)
    random_params = {
        name: rng.normal(0, 0.2, param.shape)
        for name, param in model.parameters.items()
    }
    random_model = ToxicityModel(model.vocabulary, random_params)
    gradients = random_model.gradients(
        random_model.vocabulary.inputs(Tokens.of(texts)), np.arange(3), is_toxic
    )

    def compute_loss() -> float:
        scores = random_model.scores(texts)
        return -np.log(np.where(is_toxic, UNEXPLAINED + scores, 1 - scores)).mean()

    assert gradients.keys() == random_params.keys()
    assert_gradients(random_params, gradients, compute_loss)


@pytest.mark.parametrize("length", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000])
def test_windows_overlap_and_cover_every_word(length):
    windows = build_sliding_windows(
        Ragged(np.arange(length), np.array([0, length]))
    ).values
    assert set(windows[windows >= 0]) == set(range(length))
    assert (windows[1:, 0] < windows[:-1, -1]).all()


def test_vocabulary_excludes_rare_words_from_duplicated_toxic_text():
    near_duplicates = [
        f"{make_toxic_text(5000)} innocent {prose(n, 1)}" for n in range(30)
    ]
    texts = pa.array([*(text for _, text in TRAINING_ROWS), *near_duplicates])
    is_toxic = (
        np.array([label for _, label in LABELS] + [1] * len(near_duplicates)) == 1
    )
    vocabulary = Vocabulary.learn(Tokens.of(texts), is_toxic)
    known_word_counts = [
        vocabulary.inputs(Tokens.of(pa.array([w]))).known_words
        for w in ("innocent", "zugwax")
    ]
    assert known_word_counts == [0, 1]


def test_handles_edge_case_rows_and_unseen_spellings(spark, model):
    long_text = prose("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, make_toxic_text(1001)),
        (3, "ZUGWAXQQ!"),
        (3, "ZUGWAXQQ!"),
        (4, long_text),
    ]
    docs_df = documents(spark, [*rows, (5, f"{long_text} zugwaxing")])
    scored_df = score_toxicity(docs_df, model)
    expected = [(None, 1), (1, 0), (2, 0), (3, 1), (3, 1), (4, 0), (5, 1)]
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == expected
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_preserves_input_columns(scored_df.first(), replaced=["Score"])
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id", "Score") == [
        (n, "own Score") for n in (1, 2, 4)
    ]


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, known):
    docs_df = documents(spark, TRAINING_ROWS[:4])
    untrained_model = train_toxicity_model(docs_df, labels(spark, known))
    assert (
        collect_sorted_rows(
            score_toxicity(docs_df, untrained_model), "score", "predicted"
        )
        == [(0.5, 0)] * 4
    )
    assert score_toxicity(documents(spark, []), untrained_model).count() == 0


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark, [*TRAINING_ROWS, *((4, f"another text {n}") for n in range(100))]
    )
    dirty_labels_df = labels(
        spark, [*LABELS[:12], (1, 1), (2, 0), (None, 1), (20, 7), (999, 1)]
    )
    assert collect_sorted_rows(
        sample_per_label(docs_df, dirty_labels_df, "text", 10).groupBy("label").count()
    ) == [(0, 8), (1, 10)]


def test_job_is_accurate_on_holdout_set(spark):
    data_dir = get_sample_data_dir("sf0.1")
    holdout_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = holdout_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    confusion = {
        row[:2]: row[2]
        for row in collect_sorted_rows(labeled_df.groupBy("toxic", "predicted").count())
    }
    assert confusion[1, 1] > 0.9 * (confusion[1, 1] + confusion.get((1, 0), 0))
    assert confusion.get((0, 1), 0) < 0.015 * confusion[0, 0]
    assert (
        queries.TOXICITY_HOLDOUT.training_labels(spark, data_dir)
        .join(holdout_df, "doc_id")
        .isEmpty()
    )
