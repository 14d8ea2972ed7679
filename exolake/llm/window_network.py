"""A neural network that predicts a masked symbol from its left and right context.

The context embeddings feed one hidden layer. The output is a class-based hierarchical softmax: it
predicts a symbol class and then a member of that class, which costs two small softmaxes instead of
a large one (Goodman, ICASSP 2001). Arrays have one column per prediction.
"""

from typing import NamedTuple

import numpy as np

from exolake.llm.text_arrays import Ragged, lengths_to_offsets
from exolake.llm.training import Adam, Parameters, softmax, sum_by_row

# The number of classes, which is also the number of members per class.
NUM_CLASSES = 48
NUM_SYMBOLS = NUM_CLASSES * NUM_CLASSES
# Relative positions of the context symbols, and the padding used beyond either end of the text.
CONTEXT_OFFSETS = np.array([-2, -1, 1, 2])
PADDING_SYMBOL = NUM_SYMBOLS
_EMBEDDING_DIM = 8
_HIDDEN_UNITS = 24
_BATCH_SIZE = 4000
_MIN_STEPS = 50


class _ForwardPass(NamedTuple):
    """Activations for one batch. Array columns follow `order`, which sorts by target class."""

    order: np.ndarray
    by_class: list[slice]
    inputs: np.ndarray
    hidden: np.ndarray
    # Class probabilities stacked on top of the member probabilities of the target class, and the
    # indices of the targets in that array.
    probabilities: np.ndarray
    chosen: tuple[np.ndarray, np.ndarray]


def init_parameters(symbol_counts: np.ndarray) -> Parameters:
    """Initialise the weights so that the network predicts the unigram distribution."""
    rng = np.random.default_rng(0)
    input_dim = len(CONTEXT_OFFSETS) * _EMBEDDING_DIM
    counts = (symbol_counts + 1e-3).reshape(NUM_CLASSES, NUM_CLASSES).T
    parameters = {
        "embeddings": rng.normal(0, 0.1, (NUM_SYMBOLS + 1, _EMBEDDING_DIM)),
        "hidden": rng.normal(0, input_dim**-0.5, (_HIDDEN_UNITS, input_dim)),
        "classes": np.zeros((NUM_CLASSES, _HIDDEN_UNITS)),
        "members": np.zeros((NUM_CLASSES, NUM_CLASSES, _HIDDEN_UNITS)),
        "class_bias": np.log(counts.sum(axis=1, keepdims=True) / counts.sum()),
        "member_bias": np.log(counts / counts.sum(axis=1, keepdims=True))[..., None],
    }
    return {
        name: np.ascontiguousarray(values, np.float32)
        for name, values in parameters.items()
    }


def build_context_windows(texts: Ragged) -> np.ndarray:
    """Return the context window of every symbol, padded at text boundaries."""
    pad_width = CONTEXT_OFFSETS.max()
    padded = np.insert(
        texts.values, np.repeat(texts.offsets, pad_width), PADDING_SYMBOL
    )
    positions = np.arange(len(texts.values)) + pad_width * (texts.owners() + 1)
    return np.column_stack([padded[positions + offset] for offset in CONTEXT_OFFSETS])


def compute_log_probabilities(parameters: Parameters, texts: Ragged) -> np.ndarray:
    """Return the natural log-probability of every symbol given its context."""
    contexts = build_context_windows(texts)
    log_probs = np.empty(len(texts.values))
    for start in range(0, len(log_probs), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        output = _forward(parameters, contexts[batch], texts.values[batch])
        log_probs[start + output.order] = np.log(
            output.probabilities[output.chosen] + 1e-37
        ).sum(axis=0)
    return log_probs


def gradients(
    parameters: Parameters, contexts: np.ndarray, symbols: np.ndarray
) -> Parameters:
    """Compute gradients of the mean negative log-likelihood. Biases stay fixed at corpus priors."""
    order, class_slices, inputs, hidden, d_logits, target_indices = _forward(
        parameters, contexts, symbols
    )
    d_logits[target_indices] -= 1
    d_classes, d_members = np.split(d_logits, 2)
    d_hidden = parameters["classes"].T @ d_classes
    for weights, columns in zip(parameters["members"], class_slices, strict=True):
        d_hidden[:, columns] += weights.T @ d_members[:, columns]
    d_hidden *= (1 - hidden**2) / len(symbols)
    weights_by_dim = (
        parameters["hidden"]
        .reshape(_HIDDEN_UNITS, -1, _EMBEDDING_DIM)
        .T.reshape(-1, _HIDDEN_UNITS)
    )
    d_inputs = (weights_by_dim @ d_hidden).reshape(_EMBEDDING_DIM, -1)
    scaled_hidden = hidden.T / len(symbols)
    return {
        "embeddings": sum_by_row(
            contexts[order].T.astype(np.intp).ravel(), d_inputs, NUM_SYMBOLS + 1
        ),
        "hidden": d_hidden @ inputs.T,
        "classes": d_classes @ scaled_hidden,
        "members": np.stack(
            [d_members[:, columns] @ scaled_hidden[columns] for columns in class_slices]
        ),
    }


def train_epoch(
    parameters: Parameters, texts: Ragged, learning_rate: float
) -> Parameters:
    """Train for one epoch on the shuffled symbols and return an updated copy of the parameters."""
    optimiser = Adam(
        {name: values.copy() for name, values in parameters.items()}, learning_rate
    )
    contexts = build_context_windows(texts)
    num_examples = len(texts.values)
    num_steps = min(max(num_examples // _BATCH_SIZE, _MIN_STEPS), num_examples)
    for batch in np.array_split(
        np.random.default_rng(0).permutation(num_examples), num_steps
    ):
        optimiser.step(
            gradients(optimiser.parameters, contexts[batch], texts.values[batch])
        )
    return optimiser.parameters


def _forward(
    parameters: Parameters, contexts: np.ndarray, symbols: np.ndarray
) -> _ForwardPass:
    order = np.argsort(symbols % NUM_CLASSES, kind="stable")
    members, classes = np.divmod(symbols[order], NUM_CLASSES)
    class_offsets = lengths_to_offsets(
        np.bincount(classes, minlength=NUM_CLASSES)
    ).tolist()
    class_slices = list(map(slice, class_offsets[:-1], class_offsets[1:]))
    inputs = (
        parameters["embeddings"]
        .take(contexts[order], axis=0)
        .reshape(len(symbols), -1)
        .T
    )
    hidden = np.tanh(parameters["hidden"] @ inputs)
    scores = np.empty((2 * NUM_CLASSES, len(symbols)), hidden.dtype)
    np.matmul(parameters["classes"], hidden, out=scores[:NUM_CLASSES])
    scores[:NUM_CLASSES] += parameters["class_bias"]
    for weights, bias, columns in zip(
        parameters["members"], parameters["member_bias"], class_slices
    ):
        scores[NUM_CLASSES:, columns] = weights @ hidden[:, columns] + bias
    for logits in np.split(scores, 2):
        softmax(logits)
    target_indices = np.stack([classes, NUM_CLASSES + members]), np.arange(len(symbols))
    return _ForwardPass(order, class_slices, inputs, hidden, scores, target_indices)
