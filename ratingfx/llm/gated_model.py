"""A gated recurrent language model over word classes, in numpy.

The output is factored: first the class of the next word, then the word within
its class. Frequent words have classes of ``CLASS`` words each. All other
words fall into buckets by their first letters; a bucket is one class, and
its words have fixed shares by their counts, which the caller adds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 12
CLASS = 64
FREQUENT = 2048
BUCKETS = 32
CLASSES = FREQUENT // CLASS + BUCKETS
LANES = 128
WINDOW = 32
RATE = 0.05


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(logits: np.ndarray, target: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each row's target and, to learn, the slope of its
    loss. The output layers' values stay small enough to be taken to e's power
    as they are."""
    row = np.arange(len(target))
    chosen = logits[row, target]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    if learn:
        logits /= total[:, None]
        logits[row, target] -= 1
    return chosen - np.log(total), logits


@dataclass
class GatedModel:
    """``inputs``: what each word adds to the three gates; ``hidden``: what the
    state adds; ``to_class`` and ``to_word``: the output layers, whose last row
    is the bias."""

    inputs: np.ndarray
    hidden: np.ndarray
    to_class: np.ndarray
    to_word: np.ndarray

    @staticmethod
    def initial(frequent: np.ndarray, buckets: np.ndarray, seed: int = 5) -> GatedModel:
        """A model that starts from the words' frequencies: ``frequent`` are
        the counts of the frequent words, ``buckets`` those of the rest."""
        rng = np.random.default_rng(seed)
        counts = np.zeros(FREQUENT)
        counts[:len(frequent)] = frequent
        counts = counts.reshape(-1, CLASS)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        to_class, to_word = normal(HIDDEN + 1, CLASSES), normal(len(counts), HIDDEN + 1, CLASS)
        to_class[-1] = np.log(np.concatenate([counts.sum(1), buckets]) + 1)
        to_word[:, -1] = np.where(counts > 0, np.log(np.maximum(counts, 1)), -30)
        to_class[-1] -= to_class[-1].max()
        to_word[:, -1] -= to_word[:, -1].max(1, keepdims=True)
        return GatedModel(normal(FREQUENT + BUCKETS, 3 * HIDDEN), normal(HIDDEN, 3 * HIDDEN),
                          to_class, to_word)

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.hidden, self.to_class, self.to_word]

    def _lanes(self, texts: list[np.ndarray]):
        """Texts laid end to end in lanes of similar length, longest first:
        (words, text numbers, length) of each lane."""
        lanes = min(LANES, len(texts))
        load, own = np.zeros(lanes, np.int64), [[] for _ in range(lanes)]
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
            k = int(load.argmin())
            own[k].append(i)
            load[k] += len(texts[i])
        order = np.argsort(-load, kind="stable")
        return [own[k] for k in order], load[order]

    def run(self, texts: list[np.ndarray], end: int, learn: list[np.ndarray] | None = None) -> np.ndarray:
        """Natural log probability of each text's classes and frequent words.

        A text is an array of word numbers that ends with ``end``. The state is
        carried through the whole text and starts anew with the next. With
        ``learn`` (running sums of squared gradients) every window of
        ``WINDOW`` steps also updates the model."""
        scores = np.zeros(len(texts))
        if not texts:
            return scores
        own, load = self._lanes(texts)
        longest = int(load[0])
        words = np.full((longest + 1, len(own)), end, np.int32)
        owner = np.zeros((longest, len(own)), np.int32)
        for k, numbers in enumerate(own):
            words[1:load[k] + 1, k] = np.concatenate([texts[i] for i in numbers])
            owner[:load[k], k] = np.repeat(numbers, [len(texts[i]) for i in numbers])
        state = np.zeros((len(own), HIDDEN), np.float32)
        for begin in range(0, longest, WINDOW):
            active = int(np.searchsorted(-load, -begin, side="left"))
            stop = min(longest, begin + WINDOW)
            state = self._window(words[begin:stop + 1, :active], owner[begin:stop, :active],
                                 load[:active] - begin, state[:active], end, scores, learn)
        return scores

    def _window(self, words, owner, left, state, end, scores, learn):
        steps, lanes = owner.shape
        starts = words[:-1] == end
        any_starts = starts.any(1)
        given = self.inputs[words[:-1]]
        before = np.empty((steps, lanes, HIDDEN), np.float32)
        after, gates, news, adds = (np.empty_like(before), np.empty((steps, lanes, 2 * HIDDEN), np.float32),
                                    np.empty_like(before), np.empty_like(before))
        for t in range(steps):
            if any_starts[t]:
                state = np.where(starts[t][:, None], np.float32(0), state)
            before[t] = state
            add = state @ self.hidden
            gate = _sigmoid(given[t, :, :2 * HIDDEN] + add[:, :2 * HIDDEN])
            new = np.tanh(given[t, :, 2 * HIDDEN:] + gate[:, HIDDEN:] * add[:, 2 * HIDDEN:])
            state = new + gate[:, :HIDDEN] * (state - new)
            gates[t], news[t], adds[t], after[t] = gate, new, add[:, 2 * HIDDEN:], state

        real = np.arange(steps)[:, None] < left
        at = np.flatnonzero(real)
        x = after.reshape(-1, HIDDEN)[at]
        target = words[1:].ravel()[at]
        kind = np.where(target < FREQUENT, target // CLASS, target - FREQUENT + FREQUENT // CLASS)
        log_p, p = _softmax(x @ self.to_class[:-1] + self.to_class[-1], kind, learn is not None)
        if learn is not None:
            slope = p @ self.to_class[:-1].T
            slopes = [None, None, np.vstack([x.T @ p, p.sum(0)]), np.zeros_like(self.to_word)]
        order = np.argsort(kind, kind="stable")
        bounds = np.searchsorted(kind[order], np.arange(FREQUENT // CLASS + 1))
        for c in range(FREQUENT // CLASS):
            rows = order[bounds[c]:bounds[c + 1]]
            if len(rows):
                layer, mine = self.to_word[c], x[rows]
                found, p = _softmax(mine @ layer[:-1] + layer[-1], target[rows] - c * CLASS, learn is not None)
                log_p[rows] += found
                if learn is not None:
                    slope[rows] += p @ layer[:-1].T
                    slopes[3][c, :-1], slopes[3][c, -1] = mine.T @ p, p.sum(0)
        if learn is None:
            scores += np.bincount(owner.ravel()[at], log_p, minlength=len(scores))
            return state

        outer = np.zeros((steps * lanes, HIDDEN), np.float32)
        outer[at] = slope
        outer = outer.reshape(steps, lanes, HIDDEN)
        # Only what depends on the slopes of later steps is worked out step by step.
        to_gates, to_state = np.empty_like(given), np.empty_like(given)
        z, r = np.ascontiguousarray(gates[:, :, :HIDDEN]), np.ascontiguousarray(gates[:, :, HIDDEN:])
        other_z, other_r, change, bend = 1 - z, 1 - r, before - news, 1 - news * news
        carried = np.zeros((lanes, HIDDEN), np.float32)
        for t in range(steps - 1, -1, -1):
            d = outer[t] + carried
            d_new = d * other_z[t] * bend[t]
            to_state[t, :, :HIDDEN] = d * change[t] * z[t] * other_z[t]
            to_state[t, :, HIDDEN:2 * HIDDEN] = d_new * adds[t] * r[t] * other_r[t]
            to_state[t, :, 2 * HIDDEN:] = d_new * r[t]
            to_gates[t, :, 2 * HIDDEN:] = d_new
            carried = d * z[t] + to_state[t] @ self.hidden.T
            if any_starts[t]:
                carried[starts[t]] = 0
        to_gates[:, :, :2 * HIDDEN] = to_state[:, :, :2 * HIDDEN]
        slopes[1] = before.reshape(-1, HIDDEN).T @ to_state.reshape(-1, 3 * HIDDEN)
        used = words[:-1].ravel()
        order = np.argsort(used, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(used[order]) != 0]))
        rows, slopes[0] = used[order[first]], np.add.reduceat(to_gates.reshape(-1, 3 * HIDDEN)[order], first)
        for k, (part, g) in enumerate(zip(self.parts(), slopes)):
            g = g / np.float32(lanes)
            if k == 0:
                learn[0][rows] += g * g
                part[rows] -= RATE * g / np.sqrt(learn[0][rows] + 1e-6)
            else:
                learn[k] += g * g
                part -= RATE * g / np.sqrt(learn[k] + 1e-6)
        return state

    def packed(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def unpacked(self, flat: np.ndarray) -> GatedModel:
        cuts = np.cumsum([p.size for p in self.parts()])[:-1]
        return GatedModel(*(f.reshape(p.shape).astype(np.float32)
                            for f, p in zip(np.split(flat, cuts), self.parts())))
