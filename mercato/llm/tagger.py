"""A character-level bidirectional LSTM with CRF transitions, written and trained in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
# Characters by what they tell about an identifier: digits and letters as
# classes, white space, every other ASCII character on its own.
CODES = np.full(129, 3, np.int64)
CODES[:128] = [1 if chr(c).isdigit() else 2 if chr(c).isalpha() else 4 if chr(c) in "\t\n\v\f\r " else c - 28 if 33 <= c else 0
               for c in range(128)]
CODES[123:127] = [96, 97, 98, 99]
SYMBOLS = 100


def encode(text: str) -> np.ndarray:
    """Symbol of every code point."""
    return CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Scores ``labels`` labels for every character of equally long windows."""

    def __init__(self, labels: int, seed: int = 0):
        rng = np.random.default_rng(seed)

        def some(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)

        self.values = {"transitions": some(labels, labels), "out": some(2 * HIDDEN, labels),
                       "bias": np.zeros(labels, np.float32)}
        for way in ("right", "left"):
            self.values |= {f"{way}_in": some(SYMBOLS, 4 * HIDDEN), f"{way}_state": some(HIDDEN, 4 * HIDDEN)}

    def _read(self, windows: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one LSTM over the columns of ``windows``, and what its gradient needs."""
        inputs, recurrent = self.values[f"{way}_in"], self.values[f"{way}_state"]
        state = cell = np.zeros((len(windows), HIDDEN), np.float32)
        states, steps = [], []
        for symbols in windows.T:
            gates = inputs[symbols] + state @ recurrent
            let_in, keep, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, last = cell, state
            cell = keep * before + let_in * new
            seen = np.tanh(cell)
            state = show * seen
            states.append(state)
            steps.append((symbols, last, before, let_in, keep, show, new, seen))
        return np.stack(states, axis=1), steps

    def _learn(self, steps: list, slopes: np.ndarray, way: str, gradient: dict[str, np.ndarray]) -> None:
        recurrent = self.values[f"{way}_state"]
        on_inputs, on_recurrent = np.zeros((SYMBOLS, 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
        on_state = on_cell = np.zeros((len(slopes), HIDDEN), np.float32)
        for at in range(len(steps) - 1, -1, -1):
            symbols, last, before, let_in, keep, show, new, seen = steps[at]
            on_state = on_state + slopes[:, at]
            on_cell = on_cell + on_state * show * (1 - seen ** 2)
            on_gates = np.concatenate([
                on_cell * new * let_in * (1 - let_in), on_cell * before * keep * (1 - keep),
                on_state * seen * show * (1 - show), on_cell * let_in * (1 - new ** 2)], axis=1)
            np.add.at(on_inputs, symbols, on_gates)
            on_recurrent += last.T @ on_gates
            on_state, on_cell = on_gates @ recurrent.T, on_cell * keep
        gradient[f"{way}_in"], gradient[f"{way}_state"] = on_inputs, on_recurrent

    def _chain(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward log sums of the CRF, and each window's log normaliser."""
        moves = self.values["transitions"]
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for at in range(1, scores.shape[1]):
            ahead[:, at] = scores[:, at] + _log_sum(ahead[:, at - 1, :, None] + moves, 1)
            back[:, -1 - at] = _log_sum(moves + (scores[:, -at] + back[:, -at])[:, None, :], 2)
        return ahead, back, _log_sum(ahead[:, -1], 1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Marginal probability of every label at every character."""
        right, _ = self._read(windows, "right")
        left, _ = self._read(windows[:, ::-1], "left")
        scores = np.concatenate([right, left[:, ::-1]], axis=2) @ self.values["out"] + self.values["bias"]
        ahead, back, total = self._chain(scores)
        return np.exp(ahead + back - total[:, None, None])

    def _gradient(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        right, right_steps = self._read(windows, "right")
        left, left_steps = self._read(windows[:, ::-1], "left")
        states = np.concatenate([right, left[:, ::-1]], axis=2)
        scores = states @ self.values["out"] + self.values["bias"]
        ahead, back, total = self._chain(scores)
        moves, kinds = self.values["transitions"], scores.shape[2]
        slope = np.exp(ahead + back - total[:, None, None]) - np.eye(kinds, dtype=np.float32)[labels]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (labels[:, :-1], labels[:, 1:]), 1)
        on_states = slope @ self.values["out"].T
        gradient = {"transitions": pairs, "out": np.einsum("bti,btj->ij", states, slope), "bias": slope.sum((0, 1))}
        self._learn(right_steps, on_states[:, :, :HIDDEN], "right", gradient)
        self._learn(left_steps, on_states[:, ::-1, HIDDEN:], "left", gradient)
        return {name: value / len(windows) for name, value in gradient.items()}

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02) -> None:
        """Adam on random batches."""
        rng = np.random.default_rng(1)
        mean = {name: np.zeros_like(value) for name, value in self.values.items()}
        square = {name: np.zeros_like(value) for name, value in self.values.items()}
        for step in range(1, steps + 1 if len(windows) else 1):
            chosen = rng.integers(0, len(windows), batch)
            for name, slope in self._gradient(windows[chosen], labels[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)
                self.values[name] = (self.values[name] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
