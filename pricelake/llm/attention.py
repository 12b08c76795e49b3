"""A small causal self-attention model of token ids, in numpy.

Each position of a window attends to itself and to those before it, and from that
weighs a number of topics. A topic is a distribution over all ids, so the
probability of the id that follows is the weighted mean of its probabilities in
the topics. Weights are learned by gradient, the topics' distributions by
counting how much of each id every topic explains (expectation maximisation).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Windows share ``OVERLAP`` positions, which are context only in the later one.
WINDOW, OVERLAP = 64, 16
STRIDE = WINDOW - OVERLAP
WIDTH, HIDDEN, TOPICS = 32, 64, 192
BATCH = 32
#: So many tokens' worth of the ids' overall frequencies are mixed into each topic.
PRIOR = 5.0
#: Older counts of the topics lose this share of their weight with each batch.
FADE = 0.004

#: Added to the scores of positions that a position may not see.
_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)[OVERLAP - 1 : -1]
_SCALE = np.float32(WIDTH**-0.5)


def windows_of(ids: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of a text, and which of their later positions hold its ids.

    Id ``before`` stands before the text and fills the last window. Every id of
    the text lies behind the overlap of exactly one window.
    """
    count = -(-len(ids) // STRIDE)
    padded = np.full(OVERLAP + count * STRIDE, before, dtype=np.int32)
    padded[OVERLAP : OVERLAP + len(ids)] = ids
    known = (np.arange(count * STRIDE) < len(ids)).reshape(count, STRIDE)
    if not count:
        return np.empty((0, WINDOW), dtype=np.int32), known
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE], known


def initial(size: int, seed: int = 3) -> dict[str, np.ndarray]:
    """Random weights for ``size`` ids."""
    shapes = {
        "embed": (size, WIDTH), "place": (WINDOW, WIDTH), "match": (WIDTH, WIDTH), "own": (WIDTH, HIDDEN),
        "last": (WIDTH, HIDDEN), "seen": (WIDTH, HIDDEN), "gate": (HIDDEN, TOPICS),
    }
    draw = np.random.default_rng(seed)
    spread = {"embed": 0.5, "place": 0.1}
    weights = {n: draw.normal(size=s) * spread.get(n, s[0] ** -0.5) for n, s in shapes.items()}
    return {n: w.astype(np.float32) for n, w in weights.items()} | {"bias": np.zeros(TOPICS, dtype=np.float32)}


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-1, keepdims=True)
    return scores


def topic_weights(weights: dict[str, np.ndarray], units: np.ndarray) -> tuple[np.ndarray, tuple]:
    """How much each topic counts for the ids behind the overlap, and what led to that."""
    x = weights["embed"][units] + weights["place"]
    own, last = x[:, OVERLAP - 1 : -1], x[:, OVERLAP - 2 : -2]
    asked = own @ weights["match"]
    heed = _softmax(asked @ x.transpose(0, 2, 1) * _SCALE + _MASK)
    seen = heed @ x
    hidden = np.tanh(own @ weights["own"] + last @ weights["last"] + seen @ weights["seen"])
    return _softmax(hidden @ weights["gate"] + weights["bias"]), (x, asked, heed, seen, hidden)


def gradients(weights: dict[str, np.ndarray], found: tuple, d_gates: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weights from those of the topics' scores; ``embed`` is given by position."""
    x, asked, heed, seen, hidden = found
    own, last = x[:, OVERLAP - 1 : -1], x[:, OVERLAP - 2 : -2]
    flat = lambda a: a.reshape(-1, a.shape[-1])
    d_hidden = (d_gates @ weights["gate"].T) * (1 - hidden**2)
    result = {"bias": flat(d_gates).sum(axis=0), "gate": flat(hidden).T @ flat(d_gates)}
    for name, source in (("own", own), ("last", last), ("seen", seen)):
        result[name] = flat(source).T @ flat(d_hidden)
    d_seen = d_hidden @ weights["seen"].T
    d_heed = d_seen @ x.transpose(0, 2, 1)
    d_scores = heed * (d_heed - (d_heed * heed).sum(axis=-1, keepdims=True)) * _SCALE
    d_x = heed.transpose(0, 2, 1) @ d_seen + d_scores.transpose(0, 2, 1) @ asked
    d_asked = d_scores @ x
    d_x[:, OVERLAP - 1 : -1] += d_asked @ weights["match"].T + d_hidden @ weights["own"].T
    d_x[:, OVERLAP - 2 : -2] += d_hidden @ weights["last"].T
    result["match"] = flat(own).T @ flat(d_asked)
    return result | {"place": d_x.sum(axis=0), "embed": d_x}


def _summed(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and the sum of each one's rows."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(rows[order], starts)


def untrained(overall: np.ndarray) -> Attention:
    """A model whose topics differ at random from the ids' overall frequencies."""
    spread = np.random.default_rng(1).random((len(overall), TOPICS), dtype=np.float32)
    return Attention(initial(len(overall)), overall, spread * overall[:, None] * np.float32(10_000))


@dataclass
class Attention:
    """The weights, and how much of each id every topic explained (``held``)."""

    weights: dict[str, np.ndarray]
    overall: np.ndarray
    held: np.ndarray
    _chances: np.ndarray | None = field(default=None, repr=False)

    def chances(self) -> np.ndarray:
        """Each id's probability in each topic."""
        if self._chances is None:
            rows = self.held + np.float32(PRIOR) * self.overall[:, None]
            self._chances = (rows / rows.sum(axis=0, dtype=np.float64)).astype(np.float32)
        return self._chances

    def log_probabilities(self, texts: list[np.ndarray], before: int) -> np.ndarray:
        """log10 of the probability of each text, scoring every id once."""
        parts = [windows_of(text, before) for text in texts]
        units, known = (np.concatenate(part) for part in zip(*parts, strict=True))
        sums = np.zeros(len(units))
        for at in range(0, len(units), BATCH):
            found = np.log10(self._following(units[at : at + BATCH]) + 1e-30)
            sums[at : at + BATCH] = (found * known[at : at + BATCH]).sum(axis=1)
        return np.bincount(np.repeat(np.arange(len(texts)), [len(part[0]) for part in parts]), sums, len(texts))

    def _following(self, units: np.ndarray) -> np.ndarray:
        """Probabilities of the ids behind the overlap of each window.

        The same sums as in ``topic_weights`` in fewer passes over memory: totals
        divide only what is needed in the end. Scores are small enough for that.
        """
        w, count = self.weights, len(units)
        x = w["embed"][units]
        x += w["place"]
        own = x[:, OVERLAP - 1 : -1].reshape(-1, WIDTH)
        heed = (own @ (w["match"] * _SCALE)).reshape(count, STRIDE, WIDTH) @ x.transpose(0, 2, 1)
        heed += _MASK
        np.exp(np.minimum(heed, 60, out=heed), out=heed)
        seen = heed @ x
        seen /= heed.sum(axis=-1, keepdims=True)
        near = np.concatenate([own, x[:, OVERLAP - 2 : -2].reshape(-1, WIDTH), seen.reshape(-1, WIDTH)], axis=1)
        hidden = near @ np.concatenate([w["own"], w["last"], w["seen"]])
        gates = np.tanh(hidden, out=hidden) @ w["gate"]
        gates += w["bias"]
        np.exp(gates, out=gates)
        total = gates.sum(axis=-1)
        gates *= self.chances()[units[:, OVERLAP:].ravel()]
        return (gates.sum(axis=-1) / total).reshape(count, STRIDE)


class Learner:
    """Fits a copy of a model to batches of windows, by Adam.

    ``held`` is what its topics explained since the start, ``recent`` the same with
    what the model held before and older batches faded, and ``used`` how many
    batches had each id.
    """

    def __init__(self, start: Attention, rate: float) -> None:
        self.weights = {name: w.copy() for name, w in start.weights.items()}
        self.overall, self.rate, self.step, self.gain = start.overall, rate, 0, 1.0
        self.recent = start.held.copy()
        self.size = self.recent.sum(axis=0)
        self.held = np.zeros_like(self.recent)
        self.used = np.zeros(len(self.overall), dtype=np.int64)
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}

    def learn(self, units: np.ndarray, known: np.ndarray, slower: float = 1.0) -> float:
        """One step, at ``slower`` times the rate; returns the mean loss of an id."""
        following = units[:, OVERLAP:]
        gates, found = topic_weights(self.weights, units)
        prior = np.float32(PRIOR * self.gain)
        joint = gates * (self.recent[following] + prior * self.overall[following][..., None]) / (self.size + prior)
        total = joint.sum(axis=-1, keepdims=True) + np.float32(1e-30)
        joint /= total
        mask = known[..., None].astype(np.float32)
        changes = gradients(self.weights, found, (gates - joint) * (mask / mask.sum()))
        ids, explained = _summed(following.ravel(), (joint * mask).reshape(-1, TOPICS))
        self.gain /= 1 - FADE
        self.held[ids] += explained
        self.recent[ids] += np.float32(self.gain) * explained
        self.size += np.float32(self.gain) * explained.sum(axis=0)
        if self.gain > 1e6:
            self.recent /= np.float32(self.gain)
            self.size /= np.float32(self.gain)
            self.gain = 1.0
        self.step += 1
        pace = self.rate * slower * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
        rows, changes["embed"] = _summed(units.ravel(), changes["embed"].reshape(-1, WIDTH))
        self.used[rows] += 1
        for name, change in changes.items():
            at = rows if name == "embed" else slice(None)
            first, second = self.moments[name]
            first[at] += 0.1 * (change - first[at])
            second[at] += 0.01 * (change**2 - second[at])
            self.weights[name][at] -= (pace * first[at] / (np.sqrt(second[at]) + 1e-8)).astype(np.float32)
        return float(-(np.log(total[..., 0]) * known).sum() / known.sum())

    def model(self) -> Attention:
        """The model as learned so far."""
        return Attention(self.weights, self.overall, self.recent / np.float32(self.gain))
