"""A character tagger: bidirectional LSTM with conditional-random-field transitions, in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _lstm(x: np.ndarray, table: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (batch, time, units) of character classes ``x``; ``table`` holds their part of the gates."""
    units = len(inner)
    h = c = np.zeros((len(x), units), np.float32)
    states, steps = np.empty((*x.shape, units), np.float32), []
    for t in range(x.shape[1]):
        gates = table[x[:, t]] + h @ inner
        gates[:, : 3 * units] = 0.5 * np.tanh(0.5 * gates[:, : 3 * units]) + 0.5
        gates[:, 3 * units :] = np.tanh(gates[:, 3 * units :])
        i, f, o, g = np.split(gates, 4, axis=1)
        before, h_before = c, h
        c = f * c + i * g
        squashed = np.tanh(c)
        h = o * squashed
        states[:, t] = h
        steps.append((i, f, o, g, before, squashed, h_before))
    return states, steps


def _lstm_gradient(x, inner, steps, d_states, classes) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``table`` and ``inner``."""
    d_table, d_inner = np.zeros((classes, 4 * len(inner)), np.float32), np.zeros_like(inner)
    dh_next = dc_next = np.zeros_like(d_states[:, 0])
    for t in range(x.shape[1] - 1, -1, -1):
        i, f, o, g, before, squashed, h_before = steps[t]
        dh = d_states[:, t] + dh_next
        dc = dh * o * (1 - squashed**2) + dc_next
        d_gates = np.concatenate(
            [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1
        )
        d_table += (x[:, t, None] == np.arange(classes)).astype(np.float32).T @ d_gates
        d_inner += h_before.T @ d_gates
        dh_next, dc_next = d_gates @ inner.T, dc * f
    return d_table, d_inner


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class CharacterTagger:
    """Tags for sequences of character classes."""

    def __init__(self, classes: int, tags: int, units: int = 16, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(units)).astype(np.float32)
        self.classes = classes
        self.weights = {
            "table": draw(classes, 4 * units), "inner": draw(units, 4 * units),
            "back_table": draw(classes, 4 * units), "back_inner": draw(units, 4 * units),
            "out": draw(2 * units, tags), "bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32),
        }

    def _states(self, x: np.ndarray):
        w = self.weights
        ahead, steps = _lstm(x, w["table"], w["inner"])
        back, back_steps = _lstm(x[:, ::-1], w["back_table"], w["back_inner"])
        return np.concatenate([ahead, back[:, ::-1]], axis=2), steps, back_steps

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Score of each tag at each place."""
        return self._states(x)[0] @ self.weights["out"] + self.weights["bias"]

    def loss_and_gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences ``y``, and its gradient."""
        w, (states, steps, back_steps) = self.weights, self._states(x)
        scores, moves = states @ w["out"] + w["bias"], w["moves"]
        n, length, tags = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        truth = np.take_along_axis(scores, y[..., None], 2).sum() + moves[y[:, :-1], y[:, 1:]].sum()
        d_scores = np.exp(ahead + behind - total[:, None, None])
        joint = ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        d_moves = np.exp(joint).sum(axis=(0, 1))
        np.subtract.at(d_moves, (y[:, :-1], y[:, 1:]), 1)
        d_scores[np.arange(n)[:, None], np.arange(length), y] -= 1
        d_scores /= n
        d_states = d_scores @ w["out"].T
        units = len(w["inner"])
        table, inner = _lstm_gradient(x, w["inner"], steps, d_states[..., :units], self.classes)
        back_table, back_inner = _lstm_gradient(x[:, ::-1], w["back_inner"], back_steps, d_states[:, ::-1, units:], self.classes)
        return float(total.sum() - truth) / n, {
            "table": table, "inner": inner, "back_table": back_table, "back_inner": back_inner,
            "out": np.einsum("nts,ntk->sk", states, d_scores), "bias": d_scores.sum(axis=(0, 1)), "moves": d_moves / n,
        }

    def fit(self, batch: Callable[[int], tuple[np.ndarray, np.ndarray]], steps: int, rate: float = 0.02) -> list[float]:
        """Adam over ``batch(step)`` with a rate that falls to zero; returns the losses."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for step in range(steps):
            loss, gradient = self.loss_and_gradient(*batch(step))
            losses.append(loss)
            norm = np.sqrt(sum(float((g**2).sum()) for g in gradient.values()))
            for k, g in gradient.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                corrected = mean[k] / (1 - 0.9 ** (step + 1)), square[k] / (1 - 0.99 ** (step + 1))
                self.weights[k] -= (rate * (1 - step / steps) * corrected[0] / (np.sqrt(corrected[1]) + 1e-8)).astype(np.float32)
        return losses

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence for emission scores (batch, time, tags)."""
        moves = self.weights["moves"]
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            reached = best[:, :, None] + moves
            back[:, t] = reached.argmax(axis=1)
            best = reached.max(axis=1) + scores[:, t]
        tags = np.empty(scores.shape[:2], np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            tags[:, t - 1] = back[np.arange(len(tags)), t, tags[:, t]]
        return tags
