"""Multiple instance learning classifier with gated attention (Ilse, Tomczak and Welling, ICML 2018)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

HIDDEN_UNITS = 32
ATTENTION_UNITS = 16

STEPS = 1_000
BAGS_PER_STEP = 64
LEARNING_RATE = 0.005
# L2 penalties. The three attention arrays multiply each other, so the larger penalty would make attention uniform.
PENALTIES = {
    "encoder": 2e-3,
    "output": 2e-3,
    "signal": 1e-5,
    "gate": 1e-5,
    "attention": 1e-5,
}
# Added to the standard deviation so standardization does not amplify features with low training variance.
MIN_SPREAD = 0.1


@dataclass(frozen=True)
class GatedAttention:
    """Embeds each instance, applies attention pooling, and classifies the pooled embedding."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, bags: Sequence[np.ndarray], labels: Sequence[int], seed: int = 0
    ) -> "GatedAttention":
        """Train with Adam on one binary label (0 or 1) per bag. Each bag is a matrix with one row per instance."""
        rng = np.random.default_rng(seed)
        labels = np.array(labels, np.float32)
        mean = np.mean([bag.mean(axis=0) for bag in bags], axis=0)
        std = (
            np.sqrt(np.mean([((bag - mean) ** 2).mean(axis=0) for bag in bags], axis=0))
            + MIN_SPREAD
        )
        model = cls(mean, std, _initial_weights(len(mean), rng))

        first_moments = dict.fromkeys(model.weights, 0.0)
        second_moments = dict.fromkeys(model.weights, 0.0)
        for step in range(1, STEPS + 1):
            batch_indices = rng.choice(
                len(bags), min(BAGS_PER_STEP, len(bags)), replace=False
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                [bags[i] for i in batch_indices], labels[batch_indices]
            ).items():
                gradient = gradient + PENALTIES.get(name, 0) * model.weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                model.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )
        return model

    def predict(self, chunks: Iterable[np.ndarray]) -> tuple[float, np.ndarray]:
        """Return the probability of label 1 and per-instance attention weights for a bag given in ordered chunks."""
        hidden = np.concatenate([self._encode(self._scaled(chunk)) for chunk in chunks])
        attention = _softmax(
            np.multiply(*self._gates(hidden)) @ self.weights["attention"],
            np.array([len(hidden)]),
        )
        return float(self._classify(attention @ hidden)[0]), attention

    def gradients(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss over the bags with respect to each weight array."""
        weights = self.weights
        sizes = np.array([len(bag) for bag in bags])
        inputs = self._scaled(np.concatenate(bags))
        hidden = self._encode(inputs)
        signal, gate = self._gates(hidden)
        attention = _softmax((signal * gate) @ weights["attention"], sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, sizes.cumsum() - sizes)

        error = (self._classify(pooled) - labels) / len(bags)
        weighted_error = attention * np.repeat(error, sizes)
        d_logit = weighted_error * (
            (hidden - np.repeat(pooled, sizes, axis=0)) @ weights["output"]
        )
        d_product = np.outer(d_logit, weights["attention"])
        d_signal = d_product * gate * (1 - signal**2)
        d_gate = d_product * signal * gate * (1 - gate)
        d_hidden = (
            np.outer(weighted_error, weights["output"])
            + d_signal @ weights["signal"].T
            + d_gate @ weights["gate"].T
        )
        d_hidden *= 1 - hidden**2
        return {
            "encoder": inputs.T @ d_hidden,
            "encoder_bias": d_hidden.sum(axis=0),
            "signal": hidden.T @ d_signal,
            "gate": hidden.T @ d_gate,
            "attention": d_logit @ (signal * gate),
            "output": error @ pooled,
            "output_bias": error.sum(keepdims=True),
        }

    def _scaled(self, instances: np.ndarray) -> np.ndarray:
        return (instances - self.centre) / self.spread

    def _encode(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh(inputs @ self.weights["encoder"] + self.weights["encoder_bias"])

    def _gates(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.tanh(hidden @ self.weights["signal"]), _sigmoid(
            hidden @ self.weights["gate"]
        )

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(pooled @ self.weights["output"] + self.weights["output_bias"])


def _initial_weights(
    num_features: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    shapes = {
        "encoder": (num_features, HIDDEN_UNITS),
        "signal": (HIDDEN_UNITS, ATTENTION_UNITS),
        "gate": (HIDDEN_UNITS, ATTENTION_UNITS),
        "attention": (ATTENTION_UNITS,),
        "output": (HIDDEN_UNITS,),
    }
    weights = {
        name: rng.standard_normal(shape, np.float32) / shape[0] ** 0.5
        for name, shape in shapes.items()
    }
    return {
        **weights,
        "encoder_bias": np.zeros(HIDDEN_UNITS, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _softmax(logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the softmax within each contiguous segment of the given sizes."""
    offsets = sizes.cumsum() - sizes
    exp_logits = np.exp(logits - np.repeat(np.maximum.reduceat(logits, offsets), sizes))
    return exp_logits / np.repeat(np.add.reduceat(exp_logits, offsets), sizes)
