"""Test the context-window network and pseudo-likelihood scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from exolake.llm import queries, window_network
from exolake.llm.language_model import (
    LanguageModel,
    build_lexicon,
    score_pseudo_likelihood,
    train_language_model,
)
from exolake.llm.text_arrays import Ragged
from tests.llm.corpus import (
    assert_gradients,
    assert_preserves_input_columns,
    documents,
    prose,
)
from tests.support import collect_sorted_rows, get_sample_data_dir


def make_paired_text(seed: int, num_pairs: int = 60) -> str:
    """Generate synthetic text in which each `open` word is followed by its matching `close`."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(12), k=num_pairs)
    )


TRAINING_ROWS = [(n, make_paired_text(n)) for n in range(400)]


def score_untrained(
    spark, corpus: list[str], max_words: int, texts: list[str]
) -> list[float]:
    """Return the log-likelihood of each text using only the corpus unigram counts."""
    lexicon = build_lexicon(
        documents(spark, enumerate(corpus)).select("text"), max_words
    )
    untrained_model = LanguageModel(
        lexicon, window_network.init_parameters(lexicon.symbol_counts)
    )
    scored_df = score_pseudo_likelihood(
        documents(spark, enumerate(texts)), untrained_model
    )
    return [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "log_likelihood")
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(documents(spark, TRAINING_ROWS), shard_words=10_000)


def test_gradients_match_finite_differences(model):
    parameters = {
        name: values.astype(np.float64) / 2 for name, values in model.parameters.items()
    }
    texts = Ragged(np.array([3, 1, 4, 1, 500, 9, 2], np.uint16), np.array([0, 5, 5, 7]))
    gradients = window_network.gradients(
        parameters, window_network.build_context_windows(texts), texts.values
    )
    assert_gradients(
        parameters,
        gradients,
        lambda: -window_network.compute_log_probabilities(parameters, texts).mean(),
    )


def test_masked_word_probabilities_sum_to_one(model):
    symbols = np.array(
        [[1, symbol, 2] for symbol in range(window_network.NUM_SYMBOLS)], np.uint16
    )
    texts = Ragged(symbols.ravel(), np.arange(0, symbols.size + 1, 3))
    masked_log_probs = window_network.compute_log_probabilities(
        model.parameters, texts
    )[1::3]
    assert np.exp(masked_log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_predicts_held_out_text_from_left_and_right_context(model):
    symbols, _ = model.lexicon.encode(pa.array([make_paired_text(9999)]))
    log_probs = window_network.compute_log_probabilities(model.parameters, symbols)
    assert min(log_probs[0::2].mean(), log_probs[1::2].mean()) > math.log(0.5)


def test_untrained_model_matches_unigram_frequencies_over_all_rows(spark):
    texts = ["a a a b", "a a a b", "b c c d e"]
    probs = np.exp(score_untrained(spark, texts, 2, ["A", "b", "c", "d", "e", "new"]))
    # Out-of-vocabulary words are assigned a count of one.
    assert probs / probs[0] == pytest.approx(
        [1, 3 / 6, 2 / 6, 1 / 6, 1 / 6, 1 / 6], rel=0.01
    )


@pytest.mark.parametrize("max_words", [0, 30, 10_000])
def test_untrained_scores_match_unigram_counts_for_any_max_words(spark, max_words):
    texts = [prose(n % 25, 400) for n in range(30)]
    counts = Counter(" ".join(texts).split())
    expected = [
        sum(math.log(counts[word] / (counts.total() + 1)) for word in text.split())
        for text in texts
    ]
    assert score_untrained(spark, texts, max_words, texts) == pytest.approx(
        expected, rel=1e-4
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_language_model(
        documents(spark, TRAINING_ROWS).repartition(5), shard_words=10_000
    )
    for name, values in model.parameters.items():
        assert retrained_model.parameters[name] == pytest.approx(values, abs=1e-4)


def test_scores_edge_cases(spark, model):
    reordered_text = " ".join(sorted(make_paired_text(1).split()))
    rows = [
        (None, reordered_text),
        (1, None),
        (2, "?!"),
        *[(3, make_paired_text(1))] * 2,
        (4, make_paired_text(2, 100_000)),
    ]
    scored_df = score_pseudo_likelihood(documents(spark, rows), model)
    reordered_row, null_row, no_words_row, first_dup, second_dup, long_row = (
        collect_sorted_rows(
            scored_df, "doc_id", "n_words", "log_likelihood", "perplexity"
        )
    )
    assert null_row[1:] == no_words_row[1:] == (0, 0.0, None)
    assert first_dup == pytest.approx(second_dup) and first_dup[3] == pytest.approx(
        math.exp(-first_dup[2] / 120)
    )
    assert long_row[1] == 200_000 and long_row[3] < 2 < 20 < reordered_row[3]
    assert_preserves_input_columns(scored_df.first())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "one")]])
def test_trains_on_empty_or_minimal_input(spark, rows):
    docs_df = documents(spark, rows)
    assert len(
        score_pseudo_likelihood(docs_df, train_language_model(docs_df)).collect()
    ) == len(rows)


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    docs_df = queries.read(spark, get_sample_data_dir("sf0.01"))
    trained_model = train_language_model(docs_df.where("doc_id % 5 > 0"))
    unigram_parameters = window_network.init_parameters(
        trained_model.lexicon.symbol_counts
    )
    mean_score_dfs = [
        score_pseudo_likelihood(
            docs_df.where("doc_id % 5 = 0"), candidate_model
        ).selectExpr("sum(log_likelihood) / sum(n_words)")
        for candidate_model in (
            trained_model,
            LanguageModel(trained_model.lexicon, unigram_parameters),
        )
    ]
    assert mean_score_dfs[0].first()[0] > mean_score_dfs[1].first()[0] + 0.2


def test_job_scores_every_document(spark):
    scored_rows = queries.language_model_scores(
        spark, get_sample_data_dir("sf0.001")
    ).collect()
    assert (
        len(scored_rows) == queries.read(spark, get_sample_data_dir("sf0.001")).count()
    )
    assert all(row.log_likelihood < 0 for row in scored_rows if row.n_words)
