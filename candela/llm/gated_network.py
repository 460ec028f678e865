"""A bidirectional gated recurrent network with attention pooling, in numpy.

It reads runs of tokens, each a small vector of inputs. Attention weighs the states of both directions
into one vector, and its product with a weight vector is the run's logit.
"""

from __future__ import annotations

import numpy as np

#: Added to the update gate of padding, so that the state passes through unchanged.
PASS = np.float32(40)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class GatedNetwork:
    """Parameters of the network for tokens of `size` inputs.

    Its methods take the tokens' inputs and the runs, which are equally long: `places` holds the place
    of each token among the inputs. Place 0 is padding.
    """

    def __init__(self, size: int, states: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.states = states
        self.p = {"look": weights(2 * states, states), "weigh": weights(states),
                  "out": weights(2 * states), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.p |= {f"{way}_in": weights(size, 3 * states), f"{way}_state": weights(states, 3 * states),
                       f"{way}_bias": np.zeros(3 * states, np.float32)}

    def _pass(self, way: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """The state after each step; x holds the gates' inputs, steps x runs x 3 states."""
        n, weights = self.states, self.p[f"{way}_state"]
        state = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)):
            inner = state @ weights
            gates = 1 / (1 + np.exp(-(x[t, :, :2 * n] + inner[:, :2 * n])))
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[t, :, 2 * n:] + reset * inner[:, 2 * n:])
            if keep is not None:
                keep.append((state, inner[:, 2 * n:], update, reset, new))
            state = new + update * (state - new)
            out[t] = state
        return out

    def logits(self, inputs: np.ndarray, places: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit for each run."""
        padding = places.T == 0
        x = np.take(inputs, places.T, axis=0)
        both = []
        for way, step in (("ahead", 1), ("back", -1)):
            gates = x @ self.p[f"{way}_in"] + self.p[f"{way}_bias"]
            gates[..., :self.states] += PASS * padding[..., None]
            steps = None if keep is None else keep.setdefault(way, [])
            both.append(self._pass(way, gates[::step], steps)[::step])
        states = np.concatenate(both, axis=2)
        look = np.tanh(states @ self.p["look"])
        score = np.where(padding, np.float32(-1e9), look @ self.p["weigh"])
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[..., None] * states).sum(axis=0)
        if keep is not None:
            keep |= {"x": x, "states": states, "look": look, "share": share, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, inputs: np.ndarray, places: np.ndarray, labels: np.ndarray,
                  weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted mean log loss for all parameters."""
        keep: dict = {}
        logits = self.logits(inputs, places, keep)
        p, n = self.p, self.states
        error = ((sigmoid(logits) - labels) * weights / weights.sum()).astype(np.float32)
        grad = {"bias": error.sum(keepdims=True), "out": keep["pooled"].T @ error}
        pooled = error[:, None] * p["out"]
        states, share, look = keep["states"], keep["share"], keep["look"]
        fit = (states * pooled).sum(axis=2)
        score = share * (fit - (share * fit).sum(axis=0))
        grad["weigh"] = np.einsum("tb,tba->a", score, look)
        inner = score[..., None] * p["weigh"] * (1 - look * look)
        grad["look"] = np.einsum("tbs,tba->sa", states, inner)
        down = share[..., None] * pooled + inner @ p["look"].T
        x = keep["x"].reshape(-1, keep["x"].shape[2])
        for way, step, part in (("ahead", 1, slice(0, n)), ("back", -1, slice(n, 2 * n))):
            grad[f"{way}_state"] = np.zeros_like(p[f"{way}_state"])
            into = np.empty((*share.shape, 3 * n), np.float32)
            coming = down[::step, :, part]
            state = np.zeros_like(coming[0])
            for t in range(len(share) - 1, -1, -1):
                before, inner, update, reset, new = keep[way][t]
                state = state + coming[t]
                fresh = state * (1 - update) * (1 - new * new)
                gates = np.concatenate([state * (before - new) * update * (1 - update),
                                        fresh * inner * reset * (1 - reset), fresh * reset], axis=1)
                grad[f"{way}_state"] += before.T @ gates
                state = state * update + gates @ p[f"{way}_state"].T
                into[t, :, :2 * n], into[t, :, 2 * n:] = gates[:, :2 * n], fresh
            into = into[::step].reshape(-1, 3 * n)
            grad[f"{way}_in"], grad[f"{way}_bias"] = x.T @ into, into.sum(axis=0)
        return grad


class Adam:
    """Steps down the gradients, each scaled by its own recent size."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            size = np.sqrt(self.square[k] / (1 - 0.99 ** self.steps)) + 1e-8
            self.parameters[k] -= self.rate * self.mean[k] / (1 - 0.9 ** self.steps) / size
