"""A bidirectional gated recurrent network that labels every byte of a text.

One layer of gated recurrent units reads a window of bytes forwards, another
backwards; a softmax over both states gives label probabilities at each position.
Training is plain numpy: backpropagation through time with Adam.
"""

from __future__ import annotations

import numpy as np

# Bytes read in one go. Texts are cut into such windows, so a text of any length
# takes equal steps and equal memory.
WINDOW = 64


def sigmoid(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


class ByteLabeller:
    """``inputs`` (2, 256, 3 units), ``states`` (2, units, 3 units), ``outputs``
    (2, units, labels) and ``bias`` (labels); the first axis is the direction,
    and each row of three holds the update gate, reset gate and candidate."""

    def __init__(self, labels: int, units: int, seed: int):
        draw = np.random.default_rng(seed)
        scale = units ** -0.5
        self.weights = {
            "inputs": draw.normal(0, 0.3, (2, 256, 3 * units)), "states": draw.normal(0, scale, (2, units, 3 * units)),
            "outputs": draw.normal(0, scale, (2, units, labels)), "bias": np.zeros(labels),
        }
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}
        self.units = units

    def _read(self, windows: np.ndarray, keep: bool) -> tuple[np.ndarray, list[tuple]]:
        """States after each step, (steps + 1, 2, rows, units), and with ``keep``
        what backpropagation needs. Direction 1 reads the windows backwards."""
        steps, rows, units = windows.shape[1], len(windows), self.units
        inputs, weights = self.weights["inputs"], self.weights["states"]
        both = np.stack([windows.T, windows.T[::-1]], axis=1)
        states = np.zeros((steps + 1, 2, rows, units), dtype=np.float32)
        taken = np.empty((2, rows, 3 * units), dtype=np.float32)
        tape = []
        for step in range(steps):
            for way in (0, 1):
                np.take(inputs[way], both[step, way], axis=0, out=taken[way])
            before = states[step]
            passed = np.matmul(before, weights)
            gates = sigmoid(taken[..., :2 * units] + passed[..., :2 * units])
            update, reset = gates[..., :units], gates[..., units:]
            candidate = passed[..., 2 * units:] * reset
            candidate += taken[..., 2 * units:]
            np.tanh(candidate, out=candidate)
            np.subtract(before, candidate, out=states[step + 1])
            states[step + 1] *= update
            states[step + 1] += candidate
            if keep:
                tape.append((both[step], update, reset, candidate, passed[..., 2 * units:]))
        return states, tape

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        """(steps, rows, labels); a position joins what lies on either side."""
        scores = states[1:, 0] @ self.weights["outputs"][0]
        scores += states[:0:-1, 1] @ self.weights["outputs"][1]
        scores += self.weights["bias"]
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Label probabilities of every byte of ``windows`` (rows, steps), as
        (steps, rows, labels)."""
        return self._probabilities(self._read(windows, keep=False)[0])

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        states, tape = self._read(windows, keep=True)
        steps, rows, units = windows.shape[1], len(windows), self.units
        error = self._probabilities(states)
        error[:, np.arange(rows), labels] -= 1
        error *= (windows.T != 0)[..., None] / np.float32(max(1, np.count_nonzero(windows)))
        out, weights = self.weights["outputs"], self.weights["states"]
        ways = np.stack([error, error[::-1]], axis=1)
        gradients = {name: np.zeros_like(value) for name, value in self.weights.items()}
        gradients["outputs"] = np.einsum("swru,swrl->wul", states[1:], ways, optimize=True)
        gradients["bias"] = error.sum(axis=(0, 1))
        back = np.matmul(ways, out.transpose(0, 2, 1))
        carried = np.zeros((2, rows, units), dtype=np.float32)
        for step in range(steps - 1, -1, -1):
            read, update, reset, candidate, passed = tape[step]
            before = states[step]
            carried += back[step]
            to_candidate = carried * (1 - update) * (1 - candidate * candidate)
            to_update = carried * (before - candidate) * update * (1 - update)
            to_reset = to_candidate * passed * reset * (1 - reset)
            to_inputs = np.concatenate([to_update, to_reset, to_candidate], axis=-1)
            to_passed = np.concatenate([to_update, to_reset, to_candidate * reset], axis=-1)
            gradients["states"] += np.matmul(before.transpose(0, 2, 1), to_passed)
            for way in (0, 1):
                one_hot = np.zeros((256, rows), dtype=np.float32)
                one_hot[read[way], np.arange(rows)] = 1
                gradients["inputs"][way] += one_hot @ to_inputs[way]
            carried = carried * update + np.matmul(to_passed, weights.transpose(0, 2, 1))
        return gradients

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int, rows: int, rate: float, seed: int) -> None:
        """``rounds`` steps of Adam over random batches of ``rows`` windows."""
        draw = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for turn in range(1, rounds + 1):
            some = draw.integers(0, len(windows), min(rows, len(windows)))
            now = rate * min(1.0, 2 * (1 - (turn - 1) / rounds))
            for name, gradient in self._gradients(windows[some], labels[some]).items():
                mean[name] += 0.1 * (gradient - mean[name])
                square[name] += 0.01 * (gradient * gradient - square[name])
                step = mean[name] / (1 - 0.9 ** turn) / (np.sqrt(square[name] / (1 - 0.99 ** turn)) + 1e-8)
                self.weights[name] -= np.float32(now) * step
