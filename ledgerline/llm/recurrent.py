"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word inputs and gives one logit per window.  Inputs are projected once per distinct word, so a
window only gathers projected rows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(inputs: int, hidden: int, seed: int = 11) -> Weights:
    draw = np.random.default_rng(seed)
    weights = {"attend": np.zeros(2 * hidden), "out": draw.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
    for way in ("ahead", "back"):
        weights |= {f"{way}_in": draw.normal(0, 0.5, (inputs, 3 * hidden)), f"{way}_bias": np.zeros(3 * hidden),
                    f"{way}_state": draw.normal(0, 0.3, (hidden, 3 * hidden))}
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _run(projected: np.ndarray, places: np.ndarray, state_weights: np.ndarray, keep: list | None) -> np.ndarray:
    """States (steps, hidden, windows).  projected: a row per distinct word; places: (steps, windows) rows of it."""
    hidden = state_weights.shape[0]
    turned = np.ascontiguousarray(state_weights.T)
    state = np.zeros((hidden, places.shape[1]), np.float32)
    states = np.empty((len(places), *state.shape), np.float32)
    for t, at in enumerate(places):
        given, past = np.ascontiguousarray(projected.take(at, axis=0).T), turned @ state
        gates = _sigmoid(given[:2 * hidden] + past[:2 * hidden])
        update, reset = gates[:hidden], gates[hidden:]
        fresh = np.tanh(given[2 * hidden:] + reset * past[2 * hidden:])
        if keep is not None:
            keep.append((state, update, reset, fresh, past[2 * hidden:]))
        state = fresh + update * (state - fresh)
        states[t] = state
    return states


def _project(weights: Weights, way: str, inputs: np.ndarray) -> np.ndarray:
    return (inputs @ weights[f"{way}_in"] + weights[f"{way}_bias"]).astype(np.float32)


def _pooled(weights: Weights, ahead: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, ...]:
    """Logits, and what the gradient needs: attention and pooled states."""
    hidden = ahead.shape[1]
    share = np.exp(weights["attend"][:hidden] @ ahead + weights["attend"][hidden:] @ back)
    share /= share.sum(axis=0)
    pooled = np.concatenate([np.einsum("tb,thb->hb", share, half) for half in (ahead, back)])
    return weights["out"] @ pooled + weights["bias"][0], share, pooled


def logits(weights: Weights, inputs: np.ndarray, places: np.ndarray, at_once: int = 2048) -> np.ndarray:
    """One logit per window.  inputs: a row per distinct word; places: (steps, windows) rows of inputs."""
    projected = {way: _project(weights, way, inputs) for way in ("ahead", "back")}
    found = []
    for i in range(0, places.shape[1], at_once):
        some = places[:, i:i + at_once]
        ahead = _run(projected["ahead"], some, weights["ahead_state"], None)
        back = _run(projected["back"], some[::-1], weights["back_state"], None)[::-1]
        found.append(_pooled(weights, ahead, back)[0])
    return np.concatenate(found)


def gradients(weights: Weights, inputs: np.ndarray, places: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradient of the mean logistic loss over the windows."""
    inputs, places = inputs[places.ravel()], np.arange(places.size).reshape(places.shape)
    kept: dict[str, list] = {"ahead": [], "back": []}
    orders = {"ahead": places, "back": places[::-1]}
    states = {way: _run(_project(weights, way, inputs), orders[way], weights[f"{way}_state"], kept[way]) for way in kept}
    states["back"] = states["back"][::-1]
    logit, share, pooled = _pooled(weights, states["ahead"], states["back"])
    off = (_sigmoid(logit) - labels) / len(labels)
    slopes = {"out": pooled @ off, "bias": off.sum(keepdims=True), "attend": np.zeros_like(weights["attend"])}
    to_pooled = weights["out"][:, None] * off
    hidden = len(pooled) // 2
    halves = {"ahead": slice(0, hidden), "back": slice(hidden, None)}
    to_score = share * (sum(np.einsum("thb,hb->tb", states[way], to_pooled[half]) for way, half in halves.items())
                        - (pooled * to_pooled).sum(axis=0))
    for way, half in halves.items():
        slopes["attend"][half] = np.einsum("tb,thb->h", to_score, states[way])
        to_states = share[:, None] * to_pooled[half] + to_score[:, None] * weights["attend"][half][:, None]
        if way == "back":
            to_states = to_states[::-1]
        recurrent = weights[f"{way}_state"]
        slopes |= {f"{way}_{k}": np.zeros_like(weights[f"{way}_{k}"]) for k in ("in", "bias", "state")}
        carried = np.zeros_like(to_states[0])
        for t in range(len(places) - 1, -1, -1):
            before, update, reset, fresh, past = kept[way][t]
            carried = carried + to_states[t]
            to_fresh = carried * (1 - update) * (1 - fresh**2)
            to_gates = [carried * (before - fresh) * update * (1 - update), to_fresh * past * reset * (1 - reset)]
            to_given = np.concatenate([*to_gates, to_fresh])
            to_past = np.concatenate([*to_gates, to_fresh * reset])
            slopes[f"{way}_in"] += (to_given @ inputs[orders[way][t]]).T
            slopes[f"{way}_bias"] += to_given.sum(axis=1)
            slopes[f"{way}_state"] += before @ to_past.T
            carried = carried * update + recurrent @ to_past
    return slopes


class Adam:
    """Adaptive steps for every weight."""

    def __init__(self, weights: Weights, rate: float = 0.02):
        self.rate, self.steps = rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def step(self, weights: Weights, slopes: Weights) -> None:
        self.steps += 1
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope**2 - self.square[k])
            scale = np.sqrt(self.square[k] / (1 - 0.999**self.steps)) + 1e-8
            weights[k] -= (self.rate / (1 - 0.9**self.steps) * self.mean[k] / scale).astype(np.float32)
