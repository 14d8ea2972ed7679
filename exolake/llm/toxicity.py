"""Score toxicity with a bidirectional recurrent network over words and their characters.

The network reads overlapping windows that cover the whole text, and a document scores as its worst
window does. Labels are given for documents, so training alternates between finding each document's
worst window and learning from those windows.
"""

from dataclasses import dataclass
from io import BytesIO
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exolake.llm import recurrent
from exolake.llm.documents import with_doc_key, text_or_empty, unpack_with_results
from exolake.llm.text_arrays import Ragged, apply_in_batches
from exolake.llm.training import Adam, Parameters, sample_per_label, sigmoid, sum_by_row
from exolake.llm.word_inputs import EncodedInputs, Tokens, Vocabulary

TOXICITY_THRESHOLD = 0.7
MAX_ROWS_PER_LABEL = 2000
MAX_BYTES_PER_LABEL = 6_000_000
_EMBEDDING_DIM = 6
# A word has many n-grams. At full weight, their steps would add up and saturate its vector.
_TABLE_WEIGHTS = {"words": 1.0, "grams": 0.2}
_HIDDEN_UNITS = 12
_SEARCHES = 4
_STEPS_PER_SEARCH = 60
_TRAINING_BATCH_SIZE = 128
_SCORING_BATCH_SIZE = 1000
# Some toxic labels have no visible cause. Their loss is bounded, so that they are not memorised.
UNEXPLAINED = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. Its size is bounded by constants, at a few megabytes."""

    vocabulary: Vocabulary
    parameters: Parameters

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray) -> Self:
        """Train on texts in memory. Unless both labels occur, every text will score 0.5."""
        random = np.random.default_rng(0)
        tokens = Tokens.of(texts)
        vocabulary = Vocabulary.learn(tokens, toxic)
        parameters = recurrent.init_parameters(
            2 * _EMBEDDING_DIM, _HIDDEN_UNITS, random
        )
        for name, log_odds in vocabulary._asdict().items():
            parameters[name] = (
                random.standard_normal((len(log_odds), _EMBEDDING_DIM), "f4") / 100
            )
            parameters[name][:, 0] = log_odds / 10
        model = cls(vocabulary, parameters)
        if toxic.any() and not toxic.all():
            model._train(vocabulary.inputs(tokens), toxic, random)
        else:
            parameters["readout"][:] = 0
        return model

    @classmethod
    def from_bytes(cls, saved: bytes) -> Self:
        """The model that `to_bytes` saved."""
        arrays = dict(np.load(BytesIO(saved)))
        tables = [
            pd.Series(arrays.pop(f"{name}_log_odds"), arrays.pop(f"{name}_keys"))
            for name in Vocabulary._fields
        ]
        return cls(Vocabulary(*tables), arrays)

    def to_bytes(self) -> bytes:
        """The model as a NumPy archive."""
        arrays, saved = dict(self.parameters), BytesIO()
        for name, table in self.vocabulary._asdict().items():
            arrays |= {
                f"{name}_keys": np.uint64(table.index),
                f"{name}_log_odds": table.to_numpy(),
            }
        np.savez(saved, **arrays)
        return saved.getvalue()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        logits = self.window_logits(self.vocabulary.inputs(Tokens.of(texts)))
        return sigmoid(
            np.maximum.reduceat(logits.values, logits.offsets[:-1]).astype(np.float64)
        )

    def window_logits(self, inputs: EncodedInputs) -> Ragged:
        """Per text, the log-odds that each of its windows is toxic."""
        vectors, (windows, offsets) = self._word_vectors(inputs), inputs.windows
        logits = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            words = windows[start : start + _SCORING_BATCH_SIZE].T
            run = recurrent.forward(
                self.parameters, vectors.take(words, axis=0), words >= 0
            )
            logits[start : start + _SCORING_BATCH_SIZE] = run.logits
        return Ragged(logits, offsets)

    def gradients(
        self, inputs: EncodedInputs, windows: np.ndarray, toxic: np.ndarray
    ) -> Parameters:
        """The gradients of the mean loss of the windows with these numbers.

        The loss is -ln(1 - p) for a clean window and -ln(UNEXPLAINED + p) for a toxic one.
        """
        vectors = self._word_vectors(inputs)
        words = inputs.windows.values[windows].T
        run = recurrent.forward(
            self.parameters, vectors[words], words >= 0, training=True
        )
        chance = sigmoid(run.logits)
        d_logits = (
            chance
            * np.where(toxic, (chance - 1) / (UNEXPLAINED + chance), 1)
            / len(toxic)
        )
        gradients, d_inputs = recurrent.backward(self.parameters, run, d_logits)
        d_vectors = sum_by_row(words[words > 0], d_inputs[words > 0].T, len(vectors))
        d_sums = np.split(d_vectors * (1 - vectors**2), 2, axis=1)
        for (table, (word, row)), d_sum in zip(
            inputs.lookups.items(), d_sums, strict=True
        ):
            d_rows = _TABLE_WEIGHTS[table] * d_sum[word].T
            gradients[table] = sum_by_row(row, d_rows, len(self.parameters[table]))
        return gradients

    def _train(
        self, inputs: EncodedInputs, toxic: np.ndarray, random: np.random.Generator
    ) -> None:
        windows, offsets = inputs.windows
        sides = np.flatnonzero(toxic), np.flatnonzero(~toxic)
        optimiser = Adam(self.parameters, rate=0.02)
        log_odds = self._word_vectors(inputs)[:, ::_EMBEDDING_DIM].sum(axis=1)
        first_guess = Ragged(log_odds[windows].sum(axis=1), offsets)
        for search in range(_SEARCHES):
            badness = self.window_logits(inputs) if search else first_guess
            worst = offsets[:-1] + [row.argmax() for row in badness.rows()]
            for _ in range(_STEPS_PER_SEARCH):
                batch = np.hstack(
                    [random.choice(side, _TRAINING_BATCH_SIZE // 2) for side in sides]
                )
                optimiser.step(self.gradients(inputs, worst[batch], toxic[batch]))
            optimiser.rate /= 2

    def _word_vectors(self, inputs: EncodedInputs) -> np.ndarray:
        """Each word's vector beside that of its characters. The first and last rows are zero."""
        size = inputs.known_words + 2
        sums = [
            _TABLE_WEIGHTS[table]
            * sum_by_row(word, self.parameters[table][row].T, size)
            for table, (word, row) in inputs.lookups.items()
        ]
        return np.tanh(np.hstack(sums))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = MAX_ROWS_PER_LABEL,
    max_bytes_per_label: int = MAX_BYTES_PER_LABEL,
) -> ToxicityModel:
    """Train, in one task, on a random sample of whole texts that keeps within both bounds.

    `labels` has `doc_id` and a `label` that is 1 for toxic; see `labelled_sample` for odd labels.
    """
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    sample = sample_per_label(texts, labels, "text", max_rows_per_label)
    sample = sample.where(F.octet_length("text") <= max_bytes_per_label)
    bytes_so_far = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    sample = sample.withColumn("bytes", bytes_so_far).where(
        F.col("bytes") <= max_bytes_per_label
    )
    trained = sample.groupBy().applyInArrow(_fit_sample, "model binary").collect()
    if not trained:
        return ToxicityModel.fit(pa.array([""]), np.array([False]))
    return ToxicityModel.from_bytes(trained[0].model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from TOXIC_SCORE on, else 0), without a shuffle.

    A null or empty text is scored as one window without words.
    """
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return unpack_with_results(
        _score_documents(docs, model), {"score": F.col("score"), "predicted": predicted}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows that score below TOXIC_SCORE, unchanged."""
    return unpack_with_results(
        _score_documents(docs, model).where(F.col("score") < TOXICITY_THRESHOLD), {}
    )


def _fit_sample(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    model = ToxicityModel.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
    )
    return pa.table({"model": [model.to_bytes()]})


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return apply_in_batches(lambda piece: pa.array(model.scores(piece)), texts)

    return with_doc_key(docs).select(
        "row", toxicity(F.make_valid_utf8("text")).alias("score")
    )
