"""A character tagger: a bidirectional LSTM under a conditional random field, in numpy.

Sequences are windows, as rows of character classes; 0 is padding.
Tags are numbers.  Transitions that training never saw stay expensive, so decoded
paths are well formed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _run_lstm(rows: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, list]:
    """States of every position, and what the gradient needs."""
    size = w["u"].shape[0]
    h = c = np.zeros((len(rows), size), dtype=np.float32)
    states, kept = np.zeros((rows.shape[1], len(rows), size), dtype=np.float32), []
    for t in range(rows.shape[1]):
        gates = w["x"][rows[:, t]] + h @ w["u"]
        i, f, o = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
        g = np.tanh(gates[:, 3 * size :])
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        kept.append((h, before, i, f, o, g, squashed))
        h = o * squashed
        states[t] = h
    return states, kept


def _lstm_gradient(rows: np.ndarray, w: dict, kept: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
    out = {k: np.zeros_like(v) for k, v in w.items()}
    one_hot = np.eye(len(w["x"]), dtype=np.float32)
    dh = dc = 0.0
    for t in range(rows.shape[1] - 1, -1, -1):
        h, before, i, f, o, g, squashed = kept[t]
        dh = dh + d_states[t]
        dc = dc + dh * o * (1 - squashed**2)
        gates = np.concatenate(
            [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1
        )
        out["x"] += one_hot[rows[:, t]].T @ gates
        out["u"] += h.T @ gates
        dh, dc = gates @ w["u"].T, dc * f
    return out


@dataclass
class CharTagger:
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    output: dict[str, np.ndarray]

    @classmethod
    def new(cls, classes: int, tags: int, size: int, rng: np.random.Generator) -> CharTagger:
        make = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        lstm = lambda: {"x": make(classes, 4 * size), "u": make(size, 4 * size)}
        return cls(lstm(), lstm(), {"w": make(2 * size, tags), "b": make(tags), "move": make(tags, tags)})

    def _emissions(self, rows: np.ndarray):
        ahead, a = _run_lstm(rows, self.forward)
        back, b = _run_lstm(rows[:, ::-1], self.backward)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.output["w"] + self.output["b"], both, a, b

    def _add_scores(self, steps: np.ndarray, weights: dict[str, np.ndarray], output: np.ndarray, out: np.ndarray) -> None:
        """Add what one direction says about every tag; ``steps`` and ``out`` run in its reading order.

        The same recursion as in training, with one column per sequence and all gates in one call.
        """
        size, count = len(weights["u"]), steps.shape[1]
        # 1 / (1 + exp(-x)) is the gate itself, and tanh(x) is twice the gate of 2 x, less 1.
        factor = np.repeat(np.float32([-1, -2]), [3 * size, size])
        inputs, inner = weights["x"] * factor, np.ascontiguousarray((weights["u"] * factor).T)
        outer = np.ascontiguousarray(output.T)
        h, c, squashed = (np.zeros((size, count), dtype=np.float32) for _ in range(3))
        gates = np.empty((4 * size, count), dtype=np.float32)
        i, f, o, g = np.split(gates, 4)
        for symbols, scores in zip(steps, out):
            np.matmul(inner, h, out=gates)
            gates += inputs.take(symbols, axis=0).T
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            g *= 2
            g -= 1
            c *= f
            i *= g
            c += i
            np.exp(np.multiply(c, -2, out=squashed), out=squashed)
            squashed += 1
            np.divide(2, squashed, out=squashed)
            squashed -= 1
            np.multiply(o, squashed, out=h)
            scores += outer @ h

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The best tag path of every row."""
        size, steps = len(self.forward["u"]), np.ascontiguousarray(rows.T)
        scores = np.empty((len(steps), len(self.output["b"]), len(rows)), dtype=np.float32)
        scores[:] = self.output["b"][:, None]
        with np.errstate(over="ignore"):
            self._add_scores(steps, self.forward, self.output["w"][:size], scores)
            self._add_scores(steps[::-1], self.backward, self.output["w"][size:], scores[::-1])
        # Tag 0 throughout is the best path where no step with another tag can gain
        # anything, even with the best transitions into it and back to 0.
        move = self.output["move"]
        gain = np.maximum(move.max(axis=0) - move[0, 0], 0)[1:] + max(0, (move[1:, 0] - move[0, 0]).max())
        open_rows = np.zeros(len(rows), dtype=bool)
        for step in scores:
            open_rows |= (step[1:] + gain[:, None] >= step[0]).any(axis=0)
        tags = np.zeros(rows.shape, dtype=np.int64)
        tags[open_rows] = self._best_paths(scores[:, :, open_rows])
        return tags

    def _best_paths(self, scores: np.ndarray) -> np.ndarray:
        move, best = self.output["move"], scores.copy()
        for t in range(1, len(best)):
            best[t] += (best[t - 1][:, None] + move[:, :, None]).max(axis=0)
        tags = [best[-1].argmax(axis=0)]
        for before in best[-2::-1]:
            tags.append((before + move[:, tags[-1]]).argmax(axis=0))
        return np.stack(tags[::-1], axis=1)

    def _gradient(self, rows: np.ndarray, tags: np.ndarray) -> tuple[float, list[dict]]:
        """Negative log-likelihood per row and its gradient, by the forward-backward recursions."""
        scores, both, a, b = self._emissions(rows)
        scores = scores.astype(np.float64)
        move = self.output["move"].astype(np.float64)
        length, n, k = scores.shape
        alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + move, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            beta[t] = _log_sum(move + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[:, None])
        d_move = np.zeros_like(move)
        for t in range(1, length):
            pair = alpha[t - 1][:, :, None] + move + (scores[t] + beta[t])[:, None, :] - total[:, None, None]
            d_move += np.exp(pair).sum(axis=0)
        row, gold = np.arange(n), 0.0
        for t in range(length):
            d_scores[t, row, tags[:, t]] -= 1
            gold += scores[t, row, tags[:, t]].sum()
            if t:
                gold += move[tags[:, t - 1], tags[:, t]].sum()
                np.subtract.at(d_move, (tags[:, t - 1], tags[:, t]), 1)
        d_scores = (d_scores / n).astype(np.float32)
        d_both = d_scores @ self.output["w"].T
        size = d_both.shape[2] // 2
        out = {
            "w": np.einsum("tnh,tnk->hk", both, d_scores),
            "b": d_scores.sum(axis=(0, 1)),
            "move": (d_move / n).astype(np.float32),
        }
        grads = [
            _lstm_gradient(rows, self.forward, a, d_both[:, :, :size]),
            _lstm_gradient(rows[:, ::-1], self.backward, b, d_both[::-1, :, size:]),
            out,
        ]
        return float((total.sum() - gold) / n), grads

    def fit(self, rows: np.ndarray, tags: np.ndarray, rng: np.random.Generator, epochs: int = 12, batch: int = 64, rate: float = 0.01):
        """Adam over shuffled batches; returns the mean loss of the last pass."""
        parts = [self.forward, self.backward, self.output]
        first = [{k: np.zeros_like(v) for k, v in p.items()} for p in parts]
        second = [{k: np.zeros_like(v) for k, v in p.items()} for p in parts]
        step, losses = 0, []
        for _ in range(epochs):
            order, losses = rng.permutation(len(rows)), []
            for at in range(0, len(rows), batch):
                some = order[at : at + batch]
                loss, grads = self._gradient(rows[some], tags[some])
                losses.append(loss)
                step += 1
                for part, grad, m, v in zip(parts, grads, first, second):
                    for name, g in grad.items():
                        g = np.clip(g, -1, 1)
                        m[name] = 0.9 * m[name] + 0.1 * g
                        v[name] = 0.99 * v[name] + 0.01 * g * g
                        scale = np.sqrt(v[name] / (1 - 0.99**step)) + 1e-6
                        part[name] -= (rate * m[name] / (1 - 0.9**step) / scale).astype(np.float32)
        return float(np.mean(losses)) if losses else 0.0
