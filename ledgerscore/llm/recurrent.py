"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (n_steps, n_features, batch_size). With the batch axis last, each gate is a contiguous block, and
both directions are computed in a single vectorised call.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


@dataclass
class ForwardCache:
    """Activations saved during the forward pass for use in the backward pass."""

    steps: list = field(default_factory=list)
    attention: np.ndarray | None = None
    votes: np.ndarray | None = None


class Adam:
    """Adam optimiser that updates the given weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.n_steps = weights, 0
        self.moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.n_steps += 1
        learning_rate *= (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Each direction stores its gates in the order reset, update, candidate."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "hidden": (2, 3 * n_hidden, n_hidden),
        "heads": (2, 2, n_hidden),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * n_hidden, 1)), "offset": np.zeros(1)}
    return {name: value.astype(np.float32) for name, value in weights.items()}


def forward(
    weights: Weights,
    inputs: np.ndarray,
    lengths: np.ndarray,
    cache: ForwardCache | None = None,
) -> np.ndarray:
    """Return the logit for each sequence. Inputs must be zero-padded; padded steps are masked out of the attention.

    Two linear heads map each step's forward and backward hidden states to an attention score and a per-step logit.
    """
    n_steps, _, batch_size = inputs.shape
    n_hidden = weights["hidden"].shape[-1]
    state = np.zeros((2, n_hidden, batch_size), inputs.dtype)
    heads = np.zeros((n_steps, 2, batch_size), inputs.dtype)
    for step in range(n_steps):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_inputs
        hidden_proj = weights["hidden"] @ state
        input_proj += weights["bias"]
        gates = input_proj[:, : 2 * n_hidden]
        candidate = input_proj[:, 2 * n_hidden :]
        gates += hidden_proj[:, : 2 * n_hidden]
        _sigmoid_in_place(gates)
        candidate += gates[:, :n_hidden] * hidden_proj[:, 2 * n_hidden :]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[:, n_hidden:]
        state += candidate
        forward_heads, backward_heads = weights["heads"] @ state
        heads[step] += forward_heads
        heads[-1 - step] += backward_heads
        if cache:
            cache.steps.append(
                (
                    step_inputs,
                    prev_state,
                    gates,
                    hidden_proj[:, 2 * n_hidden :],
                    candidate,
                    state,
                )
            )

    scores = np.where(np.arange(n_steps)[:, None] < lengths, heads[:, 0], -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    if cache:
        cache.attention, cache.votes = attention, heads[:, 1]
    return (attention * heads[:, 1]).sum(axis=0) + weights["offset"]


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the logit gradients through time and return the weight and input gradients."""
    n_hidden = weights["hidden"].shape[-1]
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (
        cache.votes - (cache.attention * cache.votes).sum(axis=0)
    )
    d_heads = np.stack([d_scores, d_step_logits], axis=1)
    d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)

    step_inputs, prev_states, gates, hidden_proj, candidate, states = map(
        np.stack, zip(*cache.steps)
    )
    reset = gates[:, :, :n_hidden]
    update = gates[:, :, n_hidden:]
    candidate_grad = (1 - update) * (1 - candidate**2)
    gate_grads = [
        candidate_grad * hidden_proj * reset * (1 - reset),
        (prev_states - candidate) * update * (1 - update),
    ]
    d_input_proj = np.concatenate([*gate_grads, candidate_grad], axis=2)
    d_hidden_proj = np.concatenate([*gate_grads, candidate_grad * reset], axis=2)
    d_state_from_heads = weights["heads"].mT @ d_heads
    d_state = 0
    for step in reversed(range(len(states))):
        d_state = d_state + d_state_from_heads[step]
        d_state_per_gate = np.concatenate([d_state] * 3, axis=1)
        d_input_proj[step] *= d_state_per_gate
        d_hidden_proj[step] *= d_state_per_gate
        d_state = d_state * update[step] + weights["hidden"].mT @ d_hidden_proj[step]

    gradients = {
        "input": (d_input_proj @ step_inputs.mT).sum(axis=0),
        "hidden": (d_hidden_proj @ prev_states.mT).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "heads": (d_heads @ states.mT).sum(axis=0),
        "offset": d_logits.sum(keepdims=True),
    }
    d_step_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_step_inputs[:, 0] + d_step_inputs[::-1, 1]


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the logistic sigmoid in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
