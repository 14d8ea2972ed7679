"""NumPy implementation of the physics-informed network, applied to batches of rows within a task.

Each row of `features` starts with the logarithms of radius, mass and temperature and ends with the
published Earth similarity index (ESI). NaN marks a missing value. The hidden layer is random and
fixed, and only the output weights are learned (Dwivedi and Srinivasan, Neurocomputing 391, 2020).
"""

import numpy as np

from exolake.functions.physics import SIMILARITY_WEIGHTS
from exolake.models.consistency import PenaltyWeights

NUM_OUTPUTS = 3

_HIDDEN_UNITS = 40
# Scale of the arcsinh input transform: roughly linear below this value, logarithmic far above it.
_INPUT_SCALE = 20

# Linear map from the log outputs to log radius, density, escape velocity and temperature.
_RELATIONS = np.array([[1, -3, -0.5, 0], [0, 1, 0.5, 0], [0, 0, 0, 1]])
_EXPONENTS = np.array(list(SIMILARITY_WEIGHTS.values())) / len(SIMILARITY_WEIGHTS)


def init_weights(num_features: int) -> np.ndarray:
    """Return zero-initialized weights, which predict Earth's values for every planet."""
    return np.zeros((1 + _HIDDEN_UNITS + 2 * num_features) * NUM_OUTPUTS)


def predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Predict log radius, mass and temperature. Only meaningful where the value is missing."""
    return _last_layer_features(features) @ weights.reshape(-1, NUM_OUTPUTS)


def compute_residuals_and_jacobian(
    weights: np.ndarray,
    features: np.ndarray,
    mask: np.ndarray,
    penalties: PenaltyWeights,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals of the least-squares loss and their Jacobian w.r.t. the weights.

    The network must reconstruct the parameters where `mask` is true. A planet has a residual for
    each of those and for its density, escape velocity and ESI, wherever there is an observation to
    compare with.
    """
    targets = features[:, :NUM_OUTPUTS]
    masked_targets = np.where(mask, np.nan, targets)
    activations = _last_layer_features(
        np.hstack([masked_targets, features[:, NUM_OUTPUTS:]])
    )
    imputed = np.where(
        np.isnan(masked_targets),
        activations @ weights.reshape(-1, NUM_OUTPUTS),
        targets,
    )

    log_esi_inputs = imputed @ _RELATIONS
    similarity = 1 - np.tanh(np.abs(log_esi_inputs) * np.log(10) / 2)
    esi = np.prod(similarity**_EXPONENTS, axis=1, keepdims=True)
    esi_gradient = (
        -np.log(10) * esi * _EXPONENTS * np.sign(log_esi_inputs) * (1 - similarity / 2)
    )

    output_errors = imputed - targets
    residuals = np.hstack(
        [
            output_errors,
            output_errors[:, :2] @ _RELATIONS[:2, 1:3],
            esi - features[:, -1:],
        ]
    )
    output_jacobian = np.empty((*residuals.shape, NUM_OUTPUTS))
    output_jacobian[:, :-1] = np.vstack([np.eye(NUM_OUTPUTS), _RELATIONS[:, 1:3].T])
    output_jacobian[:, -1] = esi_gradient @ _RELATIONS.T
    output_jacobian *= np.isnan(masked_targets)[:, None]

    row_idx, term_idx = np.nonzero(~np.isnan(residuals) & output_jacobian.any(axis=2))
    scale = np.sqrt([1, 1, 1, penalties.density, penalties.escape, penalties.esi])[
        term_idx
    ]
    jacobian = (scale[:, None] * activations[row_idx])[:, :, None] * output_jacobian[
        row_idx, term_idx, None
    ]
    return scale * residuals[row_idx, term_idx], jacobian.reshape(
        len(row_idx), len(weights)
    )


def _last_layer_features(features: np.ndarray) -> np.ndarray:
    """Return a bias, the inputs (a skip connection for linear relations) and the hidden units."""
    scaled_features = _INPUT_SCALE * np.arcsinh(np.nan_to_num(features) / _INPUT_SCALE)
    inputs = np.hstack(
        [np.ones((len(features), 1)), scaled_features, np.isnan(features)]
    )
    rng = np.random.default_rng(0)
    hidden_weights = rng.normal(0, 0.3, (inputs.shape[1], _HIDDEN_UNITS))
    # Half of the units use only the three parameters, to fit the nonlinear mass-radius relation.
    hidden_weights[: 1 + NUM_OUTPUTS, ::2] *= 4
    hidden_weights[1 + NUM_OUTPUTS :, ::2] = 0
    return np.hstack([inputs, np.tanh(inputs @ hidden_weights)])
