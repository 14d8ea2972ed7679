"""Score document quality with a Bradley-Terry model, and threshold at a quantile of the scores.

A document's strength is a linear function of its text features, and document A is preferred to B
with probability sigmoid(strength A - strength B). The weights are therefore fitted by logistic
regression on the feature differences between preferred and rejected documents.
"""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exolake.llm.documents import (
    DOC_KEY,
    join_doc_results,
    with_doc_key,
    unpack_with_results,
)
from exolake.llm.text_arrays import GOLDEN, Ragged, Words, apply_in_batches
from exolake.llm.training import sample_per_label, sigmoid
from exolake.storage.scratch import materialize

MAX_ROWS_PER_LABEL = 10_000
TRAINING_PAIRS = 50_000
QUALITY_THRESHOLD = 0.3
_L2_PENALTY = 1e-4
_NUM_QUANTILES = 2000

# Bytes are counted per group; all unlisted bytes fall into one extra group.
_BYTE_GROUPS = [
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    "\t\r",
    "\n",
    *punctuation,
]
_GROUP_INDEX_BY_BYTE = {
    ord(char): i for i, group in enumerate(_BYTE_GROUPS, 1) for char in group
}
_BYTE_GROUP_LOOKUP = np.uint8(
    [_GROUP_INDEX_BY_BYTE.get(byte, 0) for byte in range(256)]
)
# The byte group frequencies, seven word-level features, and one inverse text length feature.
_NUM_FEATURES = len(_BYTE_GROUPS) + 9


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_rows_per_label: int = MAX_ROWS_PER_LABEL,
) -> DataFrame:
    """Add `strength`, `score` (0 to 1) and `predicted` (1 if score >= QUALITY_THRESHOLD, else 0).

    `labels` has `doc_id` and `label`. The model is trained on pairs of a positive (1) and a negative
    (0) document, drawn from at most `max_rows_per_label` of each. The cutoff is the `reject_share`
    quantile of the strengths of all rows, accurate to 0.01% of the rows; by default it is the
    quantile that best fits the training labels. The score is a logistic transform of the strength
    that maps the cutoff to QUALITY_THRESHOLD, and rows exactly at the cutoff pass. Null and empty
    texts are scored as texts without words. If either label is absent, every row scores 0.5.
    """
    featurized = with_doc_key(docs).withColumn(
        "measures", extract_text_features(F.col("text"))
    )
    featurized = materialize(
        featurized.select(*DOC_KEY, "row.doc_id", "measures"), "measures"
    )
    sample = sample_per_label(
        featurized, labels, "measures", max_rows_per_label
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    features = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    is_positive = sample["label"].to_numpy() == 1

    if is_positive.any() and not is_positive.all():
        weights = fit_pairwise_model(
            *_sample_pairs(features[is_positive], features[~is_positive])
        )
        scored = featurized.select(
            *DOC_KEY, _dot(F.col("measures"), weights).alias("strength")
        )
        cutoff = _select_cutoff(scored, features @ weights, is_positive, reject_share)
        odds = F.exp(F.least(F.col("strength") - cutoff, F.lit(100.0)))
        score = QUALITY_THRESHOLD * odds / (1 + QUALITY_THRESHOLD * (odds - 1))
    else:
        scored = featurized.select(*DOC_KEY, F.lit(0.0).alias("strength"))
        score = F.lit(0.5)
    return unpack_with_results(
        join_doc_results(
            docs, scored.groupBy(*DOC_KEY).agg(F.max("strength").alias("strength"))
        ),
        {
            "strength": F.col("strength"),
            "score": F.least(score, F.lit(1.0)),
            "predicted": (score >= QUALITY_THRESHOLD).cast("int"),
        },
    )


def fit_pairwise_model(preferred: np.ndarray, rejected: np.ndarray) -> np.ndarray:
    """Fit weights that minimize the logistic loss on pairwise differences, by Newton's method."""
    differences = preferred.astype(np.float64) - rejected
    # The lower bound stops a feature that is nearly constant in the sample getting a huge weight.
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.02)
    differences /= scale
    weights = np.zeros(len(scale))
    for _ in range(50):
        error_probs = sigmoid(-differences @ weights)
        gradient = _L2_PENALTY * weights - error_probs @ differences / len(error_probs)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(scale)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def extract_text_features(text: Column) -> Column:
    """Return a text's feature vector: character distribution, word lengths and repetition."""

    @F.arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return apply_in_batches(_compute_features, texts)

    return featurize(F.make_valid_utf8(text))


def _compute_features(texts: pa.Array) -> pa.Array:
    text_bytes = Ragged.from_arrow(texts)
    words = Words.of(texts)
    num_groups = len(_BYTE_GROUPS) + 1
    bin_indices = (
        text_bytes.owners() * num_groups + _BYTE_GROUP_LOOKUP[text_bytes.values]
    )
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * num_groups).reshape(
        -1, num_groups
    )

    word_hashes = words.hashes
    salted_hashes = word_hashes.values + word_hashes.owners().astype(np.uint64) * GOLDEN
    is_first_occurrence = np.zeros(len(salted_hashes), bool)
    is_first_occurrence[np.unique(salted_hashes, return_index=True)[1]] = True
    word_features = [
        ~is_first_occurrence,
        _equals_lagged(salted_hashes, 1),
        _equals_lagged(salted_hashes, 2),
        words.lengths <= 3,
        words.lengths >= 6,
        words.lengths >= 20,
        np.log(words.lengths),
    ]
    word_feature_sums = np.column_stack(
        [word_hashes.sums(feature) for feature in word_features]
    )
    features = np.column_stack(
        [
            np.sqrt(byte_counts / np.maximum(text_bytes.lengths, 1)[:, None]),
            word_feature_sums / np.maximum(word_hashes.lengths, 1)[:, None],
            (1.0 + word_hashes.lengths) ** -0.25,
        ]
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * _NUM_FEATURES
    return pa.ListArray.from_arrays(offsets, features.astype(np.float32).ravel())


def _equals_lagged(values: np.ndarray, lag: int) -> np.ndarray:
    is_equal = np.zeros(len(values), bool)
    is_equal[lag:] = values[lag:] == values[:-lag]
    return is_equal


def _sample_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    num_pairs = min(TRAINING_PAIRS, 4 * len(positives) * len(negatives))
    return rng.choice(positives, num_pairs), rng.choice(negatives, num_pairs)


def _dot(values: Column, weights: np.ndarray) -> Column:
    products = F.zip_with(
        values, F.lit(weights.tolist()), lambda value, weight: value * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _select_cutoff(
    scored: DataFrame,
    sample_strengths: np.ndarray,
    is_positive: np.ndarray,
    reject_share: float | None,
) -> float:
    """Return the cutoff quantile of the corpus. If several fit the labels best, use the midpoint."""
    levels = (
        np.linspace(0, 1, _NUM_QUANTILES + 1).tolist()
        if reject_share is None
        else [reject_share]
    )
    quantiles = np.array(
        scored.agg(F.percentile_approx("strength", levels, 10_000)).first()[0]
    )
    if reject_share is not None:
        return float(quantiles[0])
    cutoffs = (quantiles[:-1] + quantiles[1:]) / 2
    false_negatives = np.searchsorted(np.sort(sample_strengths[is_positive]), cutoffs)
    true_negatives = np.searchsorted(np.sort(sample_strengths[~is_positive]), cutoffs)
    errors = false_negatives - true_negatives
    best_cutoffs = cutoffs[errors == errors.min()]
    return float(best_cutoffs.min() + best_cutoffs.max()) / 2
