"""Dense network arithmetic used inside Spark tasks.

A network is a list of layers ``act(x W + b)``.  These helpers run on one
Arrow batch (scoring) or one mini-batch (training) at a time; Spark
decides which rows each task sees.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

ACTIVATIONS = ("relu", "sigmoid", "softmax", "linear")


@dataclass
class Layer:
    """One dense layer; ``weights`` has shape (in_dim, out_dim)."""

    weights: np.ndarray
    bias: np.ndarray
    activation: str

    @property
    def in_dim(self) -> int:
        return int(self.weights.shape[0])

    @property
    def out_dim(self) -> int:
        return int(self.weights.shape[1])


@dataclass
class NetworkModel:
    """A registered or fitted model: scaler, clip limit and layers."""

    layers: list[Layer]
    output_kind: str
    threshold: float = 0.5
    clip_limit: float | None = None
    feature_mean: np.ndarray | None = None
    feature_scale: np.ndarray | None = None
    version: int | None = None
    preset: str | None = None
    input_name: str = "input:0"
    output_name: str = "pred_label:0"
    extra: dict = field(default_factory=dict)

    @property
    def input_dim(self) -> int:
        return self.layers[0].in_dim

    @property
    def nbytes(self) -> int:
        """Size of the arrays shipped to executors."""
        arrays = [a for l in self.layers for a in (l.weights, l.bias)]
        if self.feature_mean is not None:
            arrays += [self.feature_mean, self.feature_scale]
        return int(sum(a.nbytes for a in arrays))

    def prepare_input(self, x: np.ndarray) -> np.ndarray:
        """Standardise and clamp raw features when the model has a scaler."""
        if self.feature_mean is None:
            return x
        z = (x - self.feature_mean) / self.feature_scale
        if self.clip_limit is not None:
            z = np.clip(z, -self.clip_limit, self.clip_limit)
        return z


def relu(z: np.ndarray) -> np.ndarray:
    return np.maximum(z, 0.0)


def sigmoid(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


def softmax(z: np.ndarray) -> np.ndarray:
    shifted = z - z.max(axis=1, keepdims=True)
    e = np.exp(shifted)
    return e / e.sum(axis=1, keepdims=True)


def activate(z: np.ndarray, activation: str) -> np.ndarray:
    if activation == "relu":
        return relu(z)
    if activation == "sigmoid":
        return sigmoid(z)
    if activation == "softmax":
        return softmax(z)
    if activation == "linear":
        return z
    raise ValueError(f"unknown activation {activation!r}")


def forward(layers: list[Layer], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inference pass: (logits of the last layer, its activation)."""
    h = x
    for layer in layers[:-1]:
        h = activate(h @ layer.weights + layer.bias, layer.activation)
    last = layers[-1]
    logits = h @ last.weights + last.bias
    return logits, activate(logits, last.activation)


def spam_probability(probabilities: np.ndarray) -> np.ndarray:
    """Sigmoid output, or the class-1 element of a two-way softmax."""
    return probabilities[:, 0] if probabilities.shape[1] == 1 else probabilities[:, 1]


# --------------------------------------------------------------------------
# Training arithmetic
# --------------------------------------------------------------------------

def loss_and_gradients(layers: list[Layer], x: np.ndarray, y: np.ndarray,
                       keep_probs: list[float] | None = None,
                       rng: np.random.Generator | None = None
                       ) -> tuple[float, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Mean loss over the batch, its gradients and the output probabilities.

    ``y`` is the 0/1 label for a sigmoid head and a one-hot matrix for a
    softmax head.  The loss is computed from logits (binary cross-entropy
    as ``log(1 + e^z) - y z``; softmax cross-entropy as
    ``logsumexp(z) - z_y``).  Inverted dropout with keep probability
    ``keep_probs[k]`` follows hidden layer ``k`` when ``rng`` is given.
    The derivative of relu at 0 is taken as 0.

    Each layer computes in the precision of its weights, the loss always in
    double precision.
    """
    n = x.shape[0]
    acts = [x]
    gates: list[np.ndarray] = []     # derivative of each hidden layer's output by its pre-activation
    h = x
    for k, layer in enumerate(layers[:-1]):
        if layer.activation != "relu":
            raise ValueError(f"cannot train a hidden layer with activation {layer.activation!r}")
        h = h @ layer.weights
        h += layer.bias
        # What leaves the layer has the precision of the next one.
        dtype = layers[k + 1].weights.dtype
        h = h.astype(dtype, copy=False)
        passes = h > 0
        keep = 1.0 if rng is None or keep_probs is None else keep_probs[k]
        if keep < 1.0:
            passes &= rng.random(h.shape, dtype=dtype) < keep
        gate = np.multiply(passes, 1.0 / keep, dtype=dtype)
        h *= gate
        gates.append(gate)
        acts.append(h)
    last = layers[-1]
    logits = (h @ last.weights + last.bias).astype(np.float64, copy=False)
    if last.activation == "sigmoid":
        z = logits[:, 0]
        yv = y.reshape(-1).astype(np.float64)
        loss = float(np.mean(np.logaddexp(0.0, z) - yv * z))
        probs = sigmoid(logits)
        delta = (probs[:, 0] - yv).reshape(-1, 1) / n
    else:
        yv = y.astype(np.float64)
        m = logits.max(axis=1, keepdims=True)
        lse = (m + np.log(np.exp(logits - m).sum(axis=1, keepdims=True)))[:, 0]
        # Cross-entropy against the one-hot target: sum_c y_c (lse - z_c); an
        # all-zero target (a label outside the classes) adds nothing.
        weight = yv.sum(axis=1)
        loss = float(np.mean(lse * weight - (logits * yv).sum(axis=1)))
        probs = softmax(logits)
        delta = (probs * weight[:, None] - yv) / n
    delta = delta.astype(last.weights.dtype, copy=False)
    grads: list[tuple[np.ndarray, np.ndarray]] = [None] * len(layers)  # type: ignore[list-item]
    for k in range(len(layers) - 1, -1, -1):
        a_prev = acts[k]
        grads[k] = (a_prev.T @ delta, delta.sum(axis=0))
        if k == 0:
            break
        delta = delta @ layers[k].weights.T
        delta *= gates[k - 1]
    return loss, grads, probs


def flatten(layers: list[Layer]) -> np.ndarray:
    """All weights and biases as one vector, layer by layer."""
    return np.concatenate([a.ravel() for l in layers for a in (l.weights, l.bias)])


def unflatten(vector: np.ndarray, shapes: list[tuple[int, int]], activations: list[str]) -> list[Layer]:
    """The layers of :func:`flatten`'s vector, as views: they follow when the vector changes in place."""
    out, pos = [], 0
    for (i, o), act in zip(shapes, activations):
        w = vector[pos:pos + i * o].reshape(i, o)
        pos += i * o
        b = vector[pos:pos + o]
        pos += o
        out.append(Layer(w, b, act))
    return out


def flatten_grads(grads: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.concatenate([a.ravel() for pair in grads for a in pair])
