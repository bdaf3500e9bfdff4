"""A small gated recurrent language model with class-factored output, in numpy."""

from __future__ import annotations

import dataclasses

import numpy as np

#: Multiplications in a product up to which the linear algebra library stays in one thread.
SINGLE_THREAD = 250_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def choose(logits: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(natural log of the probability of each row's ``taken`` column, slopes of these by logit).

    ``logits`` is overwritten. Logits start at 0 or below and far from where
    they would overflow; the limit is for runaway weights.
    """
    np.minimum(logits, np.float32(60), out=logits)
    row = np.arange(len(logits))
    own = logits[row, taken]
    np.exp(logits, out=logits)
    total = np.einsum("ij->i", logits)
    logits *= (-1 / total)[:, None]
    logits[row, taken] += 1
    return own - np.log(total), logits


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b in parts that the linear algebra library works off in one thread.

    For larger ones it starts threads, which keep a core busy while they wait
    for the next product; here they would double the time for nothing.
    """
    rows = max(1, SINGLE_THREAD // (a.shape[1] * b.shape[1]))
    if len(a) <= rows:
        return a @ b
    return np.concatenate([a[i:i + rows] @ b for i in range(0, len(a), rows)])


def outer_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a.T @ b in parts like those of ``product``."""
    rows = max(1, SINGLE_THREAD // (a.shape[1] * b.shape[1]))
    return sum((a[i:i + rows].T @ b[i:i + rows] for i in range(rows, len(a), rows)), a[:rows].T @ b[:rows])


def with_one(state: np.ndarray) -> np.ndarray:
    """The state with a constant, whose weights are the biases."""
    return np.hstack([state, np.ones((len(state), 1), np.float32)])


class Moments:
    """Running means of the slopes and of their squares (Adam), changed only where a window has slopes."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self.weights = weights
        self.mean, self.spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
        self.updates, self.rate = 0, 0.0

    def next_window(self, rate: float) -> None:
        self.updates += 1
        self.rate = rate

    def apply(self, which: int, rows: slice | np.ndarray, slope: np.ndarray) -> None:
        """Change the given rows of one weight array."""
        w, m, v = (x[which][rows] for x in (self.weights, self.mean, self.spread))
        m += np.float32(0.1) * (slope - m)
        v += np.float32(0.01) * (slope * slope - v)
        w += np.float32(self.rate / (1 - 0.9**self.updates)) * m / (
            np.sqrt(v * np.float32(1 / (1 - 0.99**self.updates))) + np.float32(1e-6))
        if not isinstance(rows, slice):
            self.weights[which][rows], self.mean[which][rows], self.spread[which][rows] = w, m, v


INPUTS, RECURRENT, CLASS_OUT, WORD_OUT = range(4)


@dataclasses.dataclass
class GatedModel:
    """Weights of the model over numbered tokens, the most frequent first.

    The state gives a class, and within the class a token. A class holds an
    equal share of the roots of the counts, so frequent tokens are in small
    classes and a token costs little, however many there are. The last two
    tokens, the end of a text and all rarer words, are alone in their classes.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    class_out: np.ndarray
    word_out: np.ndarray
    #: First token of each class, and the number of tokens.
    bounds: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, hidden: int, seed: int = 7) -> GatedModel:
        """A model that at first gives each token its share of ``counts``, whatever came before."""
        rng = np.random.default_rng(seed)
        words = len(counts) - 2
        share = np.cumsum(np.sqrt(counts[:words]))
        classes = max(1, round(words**0.5 / 2))
        place = np.floor(classes * np.concatenate([[0], share[:-1]]) / share[-1]) if words else np.zeros(0)
        bounds = np.concatenate([np.flatnonzero(np.diff(place, prepend=-1)), words + np.arange(3)])
        draw = lambda *n: rng.normal(0, 0.1, n).astype(np.float32)
        flat = lambda mass: np.vstack([np.zeros((hidden, len(mass)), np.float32), np.log((mass + 1e-9) / counts.sum()).astype(np.float32)])
        return cls(draw(len(counts), 3 * hidden), draw(hidden, 3 * hidden), flat(np.add.reduceat(counts, bounds[:-1])),
                   np.ascontiguousarray(flat(counts).T), bounds)

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.class_out, self.word_out]

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, ...]:
        """(next state, update gate, reset gate, candidate, recurrent part of the candidate)."""
        n = state.shape[1]
        given, old = self.inputs[token], product(state, self.recurrent)
        gates = sigmoid(given[:, :2 * n] + old[:, :2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        candidate = np.tanh(given[:, 2 * n:] + reset * old[:, 2 * n:])
        return state + update * (candidate - state), update, reset, candidate, old[:, 2 * n:]

    def log_chances(self, state: np.ndarray, token: np.ndarray,
                    moments: Moments | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """(natural log of each token's probability, slope of their sum by state if ``moments`` are to learn from it)."""
        of = np.searchsorted(self.bounds, token, side="right") - 1
        order = np.argsort(of, kind="stable")
        of, token, given = of[order], token[order], with_one(state[order])
        total, error = choose(product(given, self.class_out), of)
        if moments is not None:
            by_state = product(error, self.class_out[:-1].T)
            moments.apply(CLASS_OUT, slice(None), outer_sum(given, error) / np.float32(len(of)))
        ends = np.searchsorted(of, np.arange(len(self.bounds)))
        for k in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.bounds) > 1)).tolist():
            at, (a, b) = slice(ends[k], ends[k + 1]), self.bounds[k:k + 2]
            inner, error = choose(product(given[at], self.word_out[a:b].T), token[at] - a)
            total[at] += inner
            if moments is not None:
                by_state[at] += product(error, self.word_out[a:b, :-1])
                moments.apply(WORD_OUT, slice(a, b), outer_sum(error, given[at]) / np.float32(len(of)))
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return total[back], None if moments is None else by_state[back]

    def fit(self, tokens: np.ndarray, end: int, moments: Moments, rate: float, window: int = 16) -> None:
        """One pass of truncated backpropagation through time over documents that each close with ``end``.

        The tokens run in parallel lanes; the state passes from window to
        window and starts anew after each ``end``. ``moments`` goes on from call to call.
        """
        if not len(tokens):
            return
        size = self.recurrent.shape[0]
        lanes = min(len(tokens), max(64, min(512, len(tokens) // 1024)))
        steps = -(-len(tokens) // lanes)
        # The last lane is filled up with the first tokens.
        lane = np.resize(tokens, steps * lanes).reshape(lanes, steps).T
        before = np.vstack([np.full((1, lanes), end), lane[:-1]])
        state = np.zeros((lanes, size), np.float32)
        for a in range(0, steps, window):
            kept = []
            moments.next_window(rate)
            for given in before[a:a + window]:
                state = np.where((given == end)[:, None], np.float32(0), state)
                old, (state, *parts) = state, self.step(state, given)
                kept.append((given, old, state, *parts))
            target = lane[a:a + window]
            _, by_state = self.log_chances(np.concatenate([x[2] for x in kept]), target.ravel(), moments)
            by_state = by_state.reshape(len(kept), lanes, size)
            later, by_input, by_recurrent = np.zeros((lanes, size), np.float32), [], 0
            for t in range(len(kept) - 1, -1, -1):
                given, old, _, update, reset, candidate, inner = kept[t]
                later = later + by_state[t]
                raw = later * update * (1 - candidate**2)
                gates = [later * (candidate - old) * update * (1 - update), raw * inner * reset * (1 - reset)]
                back = np.hstack([*gates, raw * reset])
                by_input.append(np.hstack([*gates, raw]))
                by_recurrent = by_recurrent + outer_sum(old, back)
                later = later * (1 - update) + product(back, self.recurrent.T)
                later[given == end] = 0
            given = before[a:a + window][::-1].ravel()
            order = np.argsort(given, kind="stable")
            found, first = np.unique(given[order], return_index=True)
            count = np.float32(target.size)
            moments.apply(INPUTS, found, np.add.reduceat(np.concatenate(by_input)[order], first) / count)
            moments.apply(RECURRENT, slice(None), by_recurrent / count)

    def score(self, tokens: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
        """Natural log-probability of each whole document; all close with ``end``.

        The documents advance together, longest first, each with its own state.
        """
        count, flush = np.diff(bounds), max(1024, (1 << 22) // self.class_out.shape[1])
        order = np.argsort(-count, kind="stable")
        start, total = bounds[:-1][order], np.zeros(len(count))
        active = np.searchsorted(-count[order], -np.arange(count.max(initial=0)), side="left")
        state = np.zeros((len(count), self.recurrent.shape[0]), np.float32)
        given, states, places, held = np.full(len(count), end), [], [], 0
        for t, n in enumerate(active):
            state = self.step(state[:n], given[:n])[0]
            given = tokens[start[:n] + t]
            states.append(state)
            places.append(n)
            held += n
            if held >= flush or t + 1 == len(active):
                row = np.concatenate([np.arange(n) for n in places])
                at = start[row] + np.repeat(np.arange(t + 1 - len(places), t + 1), places)
                found, _ = self.log_chances(np.concatenate(states), tokens[at])
                total += np.bincount(row, found, len(count))
                states, places, held = [], [], 0
        out = np.empty(len(count))
        out[order] = total
        return out
