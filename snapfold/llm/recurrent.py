"""A small gated recurrent network over word numbers, in numpy.

The next word is told in two steps: its class, from all classes, then the word
among the members of its class.  Words beyond the ``shortlist`` most frequent
have only a class here; the caller knows how to share it out.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

import numpy as np

HIDDEN = 24
CLASS_SIZE = 32
WINDOW = 32
LANES = 512
RATE = 0.08
PIECE = 1_000  # in training, a longer text goes on in another lane, with an empty state


def pack(lengths: np.ndarray, lanes: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """Lane and first step of each text, so that the lanes are about equally long and no text is cut."""
    lanes = int(max(1, min(lanes, lengths.sum() // max(1, lengths.max(initial=1)))))
    lane, first, load = np.zeros(len(lengths), int), np.zeros(len(lengths), int), [(0, i) for i in range(lanes)]
    heapify(load)
    for i in np.argsort(-lengths, kind="stable").tolist():
        first[i], lane[i] = load[0]
        heapreplace(load, (load[0][0] + int(lengths[i]), load[0][1]))
    return lane, first


def by_number(numbers: np.ndarray) -> np.ndarray:
    """Stable order of the numbers, in the smallest type that holds them: numpy sorts short ones much faster."""
    return np.argsort(numbers.astype(np.min_scalar_type(numbers.max(initial=0))), kind="stable")


class Recurrent:
    """``inputs`` and ``targets`` are word numbers under ``shortlist``, or ``shortlist`` + the number of a rare class."""

    def __init__(self, shortlist: int, rare: int, word_share: np.ndarray, rare_share: np.ndarray, seed: int = 1):
        self.shortlist, self.classes = shortlist, -(-shortlist // CLASS_SIZE)
        draw = np.random.default_rng(seed)
        words = np.full(self.classes * CLASS_SIZE, 1e-12)
        words[:shortlist] = np.maximum(word_share, 1e-12)
        words = words.reshape(-1, CLASS_SIZE)
        every = np.concatenate([words.sum(1), np.maximum(rare_share, 1e-12)])
        self.weights = {
            "input": draw.normal(0, 0.3, (shortlist + rare, 3 * HIDDEN)),
            "state": draw.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
            "class": np.zeros((HIDDEN, len(every))),
            "class_bias": np.log(every / every.sum()),  # before any training it knows how frequent words are
            "word": np.zeros((self.classes, HIDDEN, CLASS_SIZE)),
            "word_bias": np.log(words / words.sum(1, keepdims=True)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        for k, w in self.weights.items():
            self.weights[k], flat = flat[: w.size].reshape(w.shape).astype(np.float32), flat[w.size :]

    def _by_gate(self, name: str) -> np.ndarray:
        """A copy of these weights with the gates first, so that the numbers of one gate lie together."""
        return self.weights[name].reshape(-1, 3, HIDDEN).transpose(1, 0, 2).copy()

    def _forward(self, inputs, starts, state, kept=None):
        """States after each step; ``starts`` marks steps at which a text begins with an empty state."""
        of_input, of_state = self._by_gate("input"), self._by_gate("state")
        of_input[:2] /= 2  # a gate is 1 / (1 + exp(-x)), which is (1 + tanh(x / 2)) / 2
        of_state[:2] /= 2
        out, begins = np.empty((*inputs.shape, HIDDEN), np.float32), starts.any(1).tolist()
        for t in range(len(inputs)):
            if begins[t]:
                state = state * ~starts[t][:, None]
            own = state @ of_state
            given = of_input.take(inputs[t], 1)
            gates = given[:2]
            gates += own[:2]
            np.tanh(gates, gates)
            gates += 1
            gates *= 0.5
            keep, reset = gates
            new = given[2]
            new += reset * own[2]
            np.tanh(new, new)
            if kept is not None:
                kept.append((state, keep, reset, new, own[2]))
            step = state - new
            step *= keep
            state = np.add(new, step, out[t])
        return out

    def _tell(self, states, targets, grads=None):
        """Log-probability of each target; with ``grads``, also the slope of their negative sum for the states."""
        w = self.weights
        group = np.where(targets < self.shortlist, targets // CLASS_SIZE, targets - self.shortlist + self.classes)
        order = by_number(group)
        states, targets, group = states.take(order, 0), targets[order], group[order]
        ends = np.searchsorted(group, np.arange(self.classes + 1)).tolist()
        out, p = self._choose(states, group, w["class"], w["class_bias"], grads is not None)
        back = None
        if grads is not None:
            grads["class"], grads["class_bias"] = (p @ states).T, p.sum(1)
            grads["word"], grads["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
            back = p.T @ w["class"].T
        for c in range(self.classes):
            own = slice(ends[c], ends[c + 1])
            if own.start == own.stop:
                continue
            found, p = self._choose(states[own], targets[own] - c * CLASS_SIZE, w["word"][c], w["word_bias"][c], grads is not None)
            out[own] += found
            if grads is not None:
                grads["word"][c], grads["word_bias"][c] = (p @ states[own]).T, p.sum(1)
                back[own] += p.T @ w["word"][c].T
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return out[place], None if back is None else back.take(place, 0)

    @staticmethod
    def _choose(states, chosen, weights, bias, slopes):
        """Log-probability of each choice and, if asked for, the slopes of the negative sum for its scores, in a column."""
        p = weights.T @ states.T
        p += bias[:, None]
        p -= p.max(0)
        at = chosen, np.arange(len(chosen))
        out = p[at]
        np.exp(p, p)
        total = p.sum(0)
        out -= np.log(total)
        if slopes:
            p /= total
            p[at] -= 1
        return out, p

    def _lay_out(self, texts: list[np.ndarray], end: int):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        lane, first = pack(lengths)
        shape = (int((first + lengths).max()), int(lane.max()) + 1)
        targets, owner, starts = np.zeros(shape, np.int32), np.full(shape, -1, np.int32), np.ones(shape, bool)
        for i, text in enumerate(texts):
            at = slice(first[i], first[i] + lengths[i]), lane[i]
            targets[at], owner[at] = text, i
            starts[first[i] + 1 : first[i] + lengths[i], lane[i]] = False
        inputs = np.full(shape, end, np.int32)
        inputs[1:] = np.where(starts[1:], end, targets[:-1])
        return inputs, targets, owner, starts

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """Natural log-probability of each text, a row of targets; the state goes on from window to window."""
        out = np.zeros(len(texts))
        inputs, targets, owner, starts = self._lay_out(texts, end)
        state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        steps = max(WINDOW, 20_000 // inputs.shape[1])
        for t in range(0, len(inputs), steps):
            states = self._forward(inputs[t : t + steps], starts[t : t + steps], state)
            state = states[-1]
            own = owner[t : t + steps].ravel()
            real = own >= 0
            found, _ = self._tell(states.reshape(-1, HIDDEN)[real], targets[t : t + steps].ravel()[real])
            out += np.bincount(own[real], found, len(texts))
        return out

    def train(self, texts: list[np.ndarray], end: int, seen: dict[str, np.ndarray]) -> None:
        """One pass over the texts by back-propagation cut off at each window; ``seen`` holds the squared slopes so far."""
        pieces = [text[i : i + PIECE] for text in texts for i in range(0, len(text), PIECE)]
        inputs, targets, owner, starts = self._lay_out(pieces, end)
        state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        for t in range(0, len(inputs), WINDOW):
            part, kept, grads = slice(t, t + WINDOW), [], {}
            states = self._forward(inputs[part], starts[part], state, kept)
            state, real = states[-1], owner[part].ravel() >= 0
            slope = np.zeros((real.size, HIDDEN), np.float32)
            _, slope[real] = self._tell(states.reshape(-1, HIDDEN)[real], targets[part].ravel()[real], grads)
            self._backward(inputs[part], starts[part], kept, slope.reshape(states.shape), grads)
            self._step(grads, seen, real.sum())

    def _backward(self, inputs, starts, kept, slope, grads):
        later, begins = np.zeros(slope.shape[1:], np.float32), starts.any(1).tolist()
        given = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
        grads["state"] = np.zeros_like(self.weights["state"])
        turned = np.ascontiguousarray(self._by_gate("state").transpose(0, 2, 1))
        by_gate = np.zeros((3, HIDDEN, HIDDEN), np.float32)
        g = np.empty((3, *slope.shape[1:]), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            state, keep, reset, new, own = kept[t]
            d = slope[t] + later
            later = d * keep
            d -= later
            d_new = d * (1 - new * new)
            np.multiply(d, state - new, g[0])
            g[0] *= keep
            np.multiply(d_new, reset, g[2])
            np.multiply(g[2], own, g[1])
            g[1] *= 1 - reset
            by_gate += state.T @ g
            later += (g @ turned).sum(0)
            given[t, :, :HIDDEN], given[t, :, HIDDEN : 2 * HIDDEN], given[t, :, 2 * HIDDEN :] = g[0], g[1], d_new
            if begins[t]:
                later *= ~starts[t][:, None]
        grads["state"] = by_gate.transpose(1, 0, 2).reshape(HIDDEN, 3 * HIDDEN)
        flat, given = inputs.ravel(), given.reshape(-1, 3 * HIDDEN)
        order = by_number(flat)
        rows, first = np.unique(flat[order], return_index=True)
        given, total = given.take(order, 0), np.empty((len(rows), 3 * HIDDEN), np.float32)
        ones, ends = np.ones(len(given), np.float32), [*first.tolist(), len(given)]
        for i in range(len(rows)):  # sums as products, which take half the time of ``np.add.reduceat``
            own = given[ends[i] : ends[i + 1]]
            np.dot(ones[: len(own)], own, total[i])
        grads["input"] = rows, total

    def _step(self, grads, seen, n):
        for name, slope in grads.items():
            rows, slope = slope if name == "input" else (slice(None), slope)
            slope = np.clip(slope / max(1, n), -0.1, 0.1) * 100
            seen[name][rows] += slope * slope
            self.weights[name][rows] -= RATE * slope / np.sqrt(seen[name][rows])

    def fresh(self) -> dict[str, np.ndarray]:
        return {k: np.full_like(w, 1.0) for k, w in self.weights.items()}
