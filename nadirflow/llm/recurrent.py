"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays use a batch-last layout so each time step operates on long contiguous rows. Both directions
are computed together, stacked along an axis of length 2.
"""

import numpy as np

Weights = dict[str, np.ndarray]

# Sharpens attention so a single word can dominate a window early in training.
_ATTENTION_GAIN = 4.0
# With this bias, the update gate retains about 5% of the previous hidden state.
_UPDATE_GATE_BIAS = -3.0


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights, with the update, reset and candidate gates stacked on axis 1."""

    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "recurrent": sample_normal(2, 3 * n_hidden, n_hidden) / 2,
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), dtype=np.float32),
        "attention": sample_normal(2 * n_hidden) / 10,
        "output": sample_normal(2 * n_hidden) / 10,
        "bias": np.zeros(1, dtype=np.float32),
    }


def init_feature_attention(
    weights: Weights, feature: int, limit: float, slope: float, reach: float
) -> None:
    """Warm-start training by setting each direction's first hidden unit to track one feature.

    The network then attends to the time step where that feature is highest, and its logit is about
    `reach * tanh(slope * (input - limit))`.
    """
    n_hidden = weights["recurrent"].shape[2]
    update_idx, candidate_idx = 0, 2 * n_hidden
    for name in ("input", "recurrent"):
        weights[name][:, [update_idx, candidate_idx]] = 0
    weights["input"][:, candidate_idx, feature] = slope
    weights["gate_bias"][:, candidate_idx] = -slope * limit
    weights["gate_bias"][:, update_idx] = _UPDATE_GATE_BIAS
    weights["attention"][::n_hidden], weights["output"][::n_hidden] = 1, reach / 2


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over `inputs[step, window, feature]`; `logits` has one value per window.

    `mask[step, window]` is false at padded positions, which are excluded from attention.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, mask: np.ndarray, learn: bool
    ):
        self._weights = weights
        self._inputs = inputs
        self._gates = []
        n_steps, n_windows, _ = inputs.shape
        n_hidden = weights["recurrent"].shape[2]
        state = np.zeros((2, n_hidden, n_windows), dtype=inputs.dtype)
        self._states = np.empty((n_steps, 2 * n_hidden, n_windows), dtype=inputs.dtype)
        for step in range(n_steps):
            input_proj = weights["input"] @ self._at(step).mT + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            update, reset = np.split(
                sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden]),
                2,
                axis=1,
            )
            candidate = np.tanh(
                input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
            )
            if learn:
                self._gates.append(
                    (state, update, reset, candidate, hidden_proj[:, -n_hidden:])
                )
            state = candidate + update * (state - candidate)
            self._states[step, :n_hidden], self._states[-1 - step, n_hidden:] = state

        scores = np.where(
            mask, _ATTENTION_GAIN * (weights["attention"] @ self._states), -np.inf
        )
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("sw,shw->hw", self._attention, self._states)
        self.logits = weights["output"] @ self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the weight gradients and input gradients."""
        weights = self._weights
        n_hidden = weights["recurrent"].shape[2]
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grads["bias"], grads["output"] = (
            d_logits.sum(keepdims=True),
            self._pooled @ d_logits,
        )

        d_step_logits = self._attention * d_logits
        centered_logits = (
            weights["output"] @ self._states - weights["output"] @ self._pooled
        )
        d_scores = _ATTENTION_GAIN * d_step_logits * centered_logits
        grads["attention"] = np.einsum("sw,shw->h", d_scores, self._states)
        d_states = d_step_logits[:, None] * weights["output"][:, None]
        d_states += d_scores[:, None] * weights["attention"][:, None]

        d_inputs = np.zeros_like(self._inputs)
        d_state = 0.0
        for step in reversed(range(len(self._gates))):
            prev_state, update, reset, candidate, candidate_hidden_proj = self._gates[
                step
            ]
            d_state = d_state + np.stack(
                [d_states[step, :n_hidden], d_states[-1 - step, n_hidden:]]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ self._at(step)
            grads["recurrent"] += d_hidden_proj @ prev_state.mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = d_input_proj.mT @ weights["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
        return grads, d_inputs

    def _at(self, step: int) -> np.ndarray:
        return np.stack([self._inputs[step], self._inputs[-1 - step]])


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015), with a learning rate per weight array."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float]):
        self._weights = weights
        self._rates = learning_rates
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, pace: float) -> None:
        """Update the weights in place, scaling each learning rate by `pace`."""
        self._steps += 1
        correction = pace * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            self._weights[name] -= (
                self._rates[name] * correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
            )
