"""Forward and backward passes of a bidirectional GRU with attention pooling, implemented in NumPy.

The cell follows Cho et al. (EMNLP 2014) and the pooling follows Yang et al. (NAACL 2016). Arrays are laid out as
(step, direction, unit, sequence), so one time step for both directions takes a few operations on contiguous memory.
"""

from __future__ import annotations

import numpy as np

from reelkin.llm.learning import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Each gate matrix stacks three blocks: reset gate, update gate and candidate state."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "from_input": scaled_normal(2, 3 * hidden_size, input_size),
        "from_state": scaled_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": scaled_normal(hidden_size, 2 * hidden_size),
        "context": scaled_normal(hidden_size),
        "output": scaled_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over ``inputs`` of shape (step, sequence, feature), producing one logit per sequence.

    Steps where ``mask`` is false are padding and get zero attention weight.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ) -> None:
        self.weights, self.inputs = weights, inputs
        n_steps, batch_size, _ = inputs.shape
        hidden_size = weights["from_state"].shape[-1]
        self.states = np.zeros((n_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
        self.trace: list[tuple[np.ndarray, ...]] = []
        input_proj = np.empty((2, 3 * hidden_size, batch_size), inputs.dtype)
        for step in range(n_steps):
            np.matmul(weights["from_input"][0], inputs[step].T, out=input_proj[0])
            np.matmul(weights["from_input"][1], inputs[-1 - step].T, out=input_proj[1])
            input_proj += weights["gate_bias"]
            state_proj = weights["from_state"] @ self.states[step]
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * state_proj[:, -hidden_size:]
            )
            np.add(
                candidate,
                update * (self.states[step] - candidate),
                out=self.states[step + 1],
            )
            if learning:
                self.trace.append(
                    (reset, update, candidate, state_proj[:, -hidden_size:])
                )

        self.annotations = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        self.keys = np.tanh(weights["attention"] @ self.annotations)
        attn_scores = np.where(mask, weights["context"] @ self.keys, -np.inf)
        self.shares = np.exp(attn_scores - attn_scores.max(axis=0))
        self.shares /= self.shares.sum(axis=0)
        self.pooled = np.einsum("ts,tus->us", self.shares, self.annotations)
        self.logits = weights["output"] @ self.pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the weight and input gradients. Requires ``learning=True``."""
        weights = self.weights
        grad_pooled = np.outer(weights["output"], grad_logits)
        grad_attn_weights = (self.annotations * grad_pooled).sum(axis=1)
        grad_attn_scores = self.shares * (
            grad_attn_weights - (self.shares * grad_attn_weights).sum(axis=0)
        )
        grad_keys = (
            grad_attn_scores[:, None] * weights["context"][:, None] * (1 - self.keys**2)
        )
        grad_fwd, grad_bwd = np.split(
            self.shares[:, None] * grad_pooled + weights["attention"].T @ grad_keys,
            2,
            axis=1,
        )
        grad_input_proj, grad_state_proj = self._through_time(
            np.stack([grad_fwd, grad_bwd[::-1]], axis=1)
        )

        stacked_inputs = np.stack([self.inputs, self.inputs[::-1]], axis=1)
        grad_stacked_inputs = grad_input_proj.swapaxes(2, 3) @ weights["from_input"]
        gradients = {
            "from_input": (grad_input_proj @ stacked_inputs).sum(axis=0),
            "from_state": (grad_state_proj @ self.states[:-1].swapaxes(2, 3)).sum(
                axis=0
            ),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": (grad_keys @ self.annotations.swapaxes(1, 2)).sum(axis=0),
            "context": np.einsum("ts,tus->u", grad_attn_scores, self.keys),
            "output": self.pooled @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_stacked_inputs[:, 0] + grad_stacked_inputs[::-1, 1]

    def _through_time(self, grad_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the per-step gradients of the input and hidden state projections."""
        grad_input_proj = []
        grad_state_proj = []
        grad_carry = 0
        for step in reversed(range(len(self.trace))):
            reset, update, candidate, state_proj = self.trace[step]
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (self.states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * state_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
            )
            grad_state_proj.append(
                np.concatenate(
                    [grad_reset, grad_update, grad_candidate * reset], axis=1
                )
            )
            grad_carry = (
                grad_state * update
                + self.weights["from_state"].swapaxes(1, 2) @ grad_state_proj[-1]
            )
        return np.stack(grad_input_proj[::-1]), np.stack(grad_state_proj[::-1])
