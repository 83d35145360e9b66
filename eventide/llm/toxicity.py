"""A toxicity score from a small recurrent network over words and their characters.

A document is read in overlapping windows of words. Each word enters with how
much it, and how much its first letters, speak for toxic documents, and with a
learned sum over its characters. A gated recurrent layer reads the window in
both directions, attention picks the words that matter, and a document is as
toxic as its worst window. The network is trained with numpy.
"""

from __future__ import annotations

import pickle
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from eventide.llm.arrow import map_batches
from eventide.llm.labels import training_rows

#: Labelled documents of each class to train on, at most.
TRAINING_PER_CLASS = 1_500
WINDOW, STRIDE = 64, 32
HIDDEN, LETTER_SIZE, PREFIX = 8, 4, 6
EPOCHS, BATCH, RATE = 8, 128, 0.02
GROUP_WORDS = 150_000
GROUP_WINDOWS = 8_192
#: A-Z in lower case, punctuation and control characters as spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class WordEvidence:
    """How much words and word beginnings speak for toxic documents, as smoothed log odds."""

    def __init__(self, texts: list[list[bytes]], toxic: np.ndarray):
        self.counts = [(Counter(), Counter()), (Counter(), Counter())]
        for ws, y in zip(texts, toxic):
            own = set(ws)
            self.counts[0][int(y)].update(own)
            self.counts[1][int(y)].update({w[:PREFIX] for w in own if len(w) > PREFIX})
        self.known = [
            {w: self.odds(kind, w, None) for w in {*counts[0], *counts[1]} if counts[0][w] + counts[1][w] > 2}
            for kind, counts in enumerate(self.counts)
        ]

    def odds(self, kind: int, word: bytes, label: int | None) -> float:
        """The log odds; ``label`` leaves out one document of that class, the one that asks."""
        clean, toxic = (c[word] for c in self.counts[kind])
        return float(np.log((toxic - (label == 1) + 1.0) / (clean - (label == 0) + 1.0)))

    def features(self, ws: list[bytes], label: int | None = None) -> np.ndarray:
        out = np.zeros((len(ws), 2), np.float32)
        for kind, known in enumerate(self.known):
            keys = ws if not kind else [w[:PREFIX] if len(w) > PREFIX else b"" for w in ws]
            if label is None:
                out[:, kind] = [known.get(w, 0.0) for w in keys]
            else:
                out[:, kind] = [self.odds(kind, w, label) if w in known else 0.0 for w in keys]
        return out


def letters(ws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the words, and for each byte the place of its word."""
    return np.frombuffer(b"".join(ws), np.uint8), np.repeat(np.arange(len(ws)), list(map(len, ws)))


def window_starts(n: int) -> list[int]:
    """Where windows over n words begin; the last one ends with the text."""
    last = max(0, n - WINDOW)
    return [*range(0, last, STRIDE), last]


class Network:
    """A bidirectional gated recurrent layer with attention pooling and one output."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        size = 2 + LETTER_SIZE

        def weights(*shape):
            return (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"letters": weights(256, LETTER_SIZE) * 0.1, "look": weights(2 * HIDDEN, HIDDEN), "focus": weights(HIDDEN, 1)}
        self.p |= {"out": weights(2 * HIDDEN, 1), "bias": np.full(1, -1.0, np.float32)}
        for way in "fb":
            self.p |= {f"w{way}": weights(size, 3 * HIDDEN), f"u{way}": weights(HIDDEN, 3 * HIDDEN)}
            self.p[f"c{way}"] = np.zeros(3 * HIDDEN, np.float32)

    def inputs(self, evidence: np.ndarray, chars: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        values, owner = chars
        total = [np.bincount(owner, column[values], len(evidence)) for column in self.p["letters"].T]
        return np.column_stack([evidence, *total]).astype(evidence.dtype)

    def forward(self, x: np.ndarray, at: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of windows; ``at`` (windows, WINDOW) are rows of x, ``real`` tells words from padding."""
        n, steps, saved = len(at), np.empty((*at.shape, 2 * HIDDEN), np.float32), {}
        for half, way in enumerate("fb"):
            gates, u, h = x @ self.p[f"w{way}"] + self.p[f"c{way}"], self.p[f"u{way}"], np.zeros((n, HIDDEN), np.float32)
            saved[way] = []
            for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
                g, r = gates[at[:, t]], h @ u
                zr = sigmoid(g[:, : 2 * HIDDEN] + r[:, : 2 * HIDDEN])
                z, reset, inner = zr[:, :HIDDEN], zr[:, HIDDEN:], r[:, 2 * HIDDEN :]
                new = np.tanh(g[:, 2 * HIDDEN :] + reset * inner)
                if self.training:
                    saved[way].append((t, h, z, reset, inner, new))
                h = new + z * (h - new)
                steps[:, t, half * HIDDEN : (half + 1) * HIDDEN] = h
        seen = np.tanh(steps @ self.p["look"])
        focus = np.where(real, (seen @ self.p["focus"])[..., 0], -1e9)
        share = np.exp(focus - focus.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", share, steps)
        return (pooled @ self.p["out"])[:, 0] + self.p["bias"][0], (steps, seen, share, pooled, saved)

    training = False

    def gradients(self, evidence: np.ndarray, chars: tuple[np.ndarray, np.ndarray], at: np.ndarray, real: np.ndarray, y: np.ndarray) -> dict:
        """Of the mean log loss by every parameter; no word may stand in two windows here."""
        x = self.inputs(evidence, chars)
        logits, (steps, seen, share, pooled, saved) = self.forward(x, at, real)
        error = ((sigmoid(logits) - y) / len(y)).astype(np.float32)[:, None]
        g = {"out": pooled.T @ error, "bias": error.sum(axis=0)}
        d_pooled = error @ self.p["out"].T
        d_share = np.einsum("nh,nth->nt", d_pooled, steps)
        d_focus = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
        g["focus"] = np.einsum("nth,nt->h", seen, d_focus)[:, None]
        d_seen = d_focus[..., None] * self.p["focus"][:, 0] * (1 - seen**2)
        g["look"] = np.einsum("nth,ntk->hk", steps, d_seen)
        d_steps = share[..., None] * d_pooled[:, None] + d_seen @ self.p["look"].T
        d_x = np.zeros_like(x)
        for half, way in enumerate("fb"):
            w, u = self.p[f"w{way}"], self.p[f"u{way}"]
            d_u, d_gates, back = np.zeros_like(u), np.zeros((len(x), 3 * HIDDEN), np.float32), 0.0
            for t, h, z, reset, inner, new in reversed(saved[way]):
                d_h = d_steps[:, t, half * HIDDEN : (half + 1) * HIDDEN] + back
                d_new = d_h * (1 - z) * (1 - new**2)
                d_z = d_h * (h - new) * z * (1 - z)
                d_reset = d_new * inner * reset * (1 - reset)
                d_r = np.concatenate([d_z, d_reset, d_new * reset], axis=1)
                d_u += h.T @ d_r
                back = d_h * z + d_r @ u.T
                d_gates[at[:, t]] = np.concatenate([d_z, d_reset, d_new], axis=1)
            g |= {f"u{way}": d_u, f"w{way}": x.T @ d_gates, f"c{way}": d_gates.sum(axis=0)}
            d_x += d_gates @ w.T
        values, owner = chars
        each = [np.bincount(values, d_x[owner, 2 + k], 256) for k in range(LETTER_SIZE)]
        g["letters"] = np.column_stack(each)
        return g


def fit(texts: list[str | None], toxic: np.ndarray, seed: int = 11) -> tuple[WordEvidence, Network]:
    """Train on each document's most suspicious window, and on another one of clean documents."""
    random, network = np.random.default_rng(seed), Network(seed)
    split = [words(t) for t in texts]
    evidence = WordEvidence(split, toxic)
    rows = []
    for ws, y in zip(split, toxic):
        if ws:
            found = evidence.features(ws, int(y))
            starts = window_starts(len(ws))
            weight = [np.maximum(found[a : a + WINDOW], 0).sum() for a in starts]
            for a in {starts[int(np.argmax(weight))], *([] if y else [starts[random.integers(len(starts))]])}:
                part = ws[a : a + WINDOW]
                pad = WINDOW - len(part)
                rows.append((np.pad(found[a : a + WINDOW], ((0, pad), (0, 0))), part + [b""] * pad, len(part), y))
    if not 0 < sum(r[3] for r in rows) < len(rows):
        return evidence, network
    network.training = True
    first, second = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(rows))
        for lot in np.array_split(order, -(-len(order) // BATCH)):
            some = [rows[i] for i in lot]
            at = np.arange(len(some) * WINDOW).reshape(-1, WINDOW)
            real = np.arange(WINDOW) < np.array([r[2] for r in some])[:, None]
            y = np.array([r[3] for r in some])
            chars = letters([w for r in some for w in r[1]])
            g = network.gradients(np.concatenate([r[0] for r in some]), chars, at, real, y)
            step += 1
            for k, v in g.items():  # Adam
                first[k] += 0.1 * (v - first[k])
                second[k] += 0.01 * (v**2 - second[k])
                mean, square = first[k] / (1 - 0.9**step), second[k] / (1 - 0.99**step)
                network.p[k] -= RATE * (1 - epoch / EPOCHS) * mean / (np.sqrt(square) + 1e-7)
    network.training = False
    return evidence, network


def score_group(split: list[list[bytes]], evidence: WordEvidence, network: Network) -> np.ndarray:
    """The probability of each text's worst window."""
    flat = [w for ws in split for w in ws] + [b""]
    places = {w: i for i, w in enumerate(dict.fromkeys(flat))}
    x = network.inputs(evidence.features([*places]), letters([*places]))[[places[w] for w in flat]]
    x[-1] = 0
    begins = np.cumsum([0, *map(len, split)])
    starts = [window_starts(len(ws)) for ws in split]
    owner = np.repeat(np.arange(len(split)), list(map(len, starts)))
    place = np.concatenate(starts)[:, None] + np.arange(WINDOW)
    real = place < np.diff(begins)[owner][:, None]
    at = np.where(real, begins[owner][:, None] + place, len(flat) - 1)
    worst = np.full(len(split), -np.inf)
    for a in range(0, len(at), GROUP_WINDOWS):
        some = slice(a, a + GROUP_WINDOWS)
        np.maximum.at(worst, owner[some], network.forward(x, at[some], real[some])[0])
    return sigmoid(worst.astype(float))


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_PER_CLASS) -> DataFrame:
    """doc_id and ``score``, 0 to 1: the higher, the likelier is toxic label 1.

    The network is trained on at most ``per_class`` documents of each class.
    Scoring reads every window of every text; texts without words get the
    score of an empty window.
    """
    sample = training_rows(docs, labels, "toxic", per_class).select("doc_id", "text", "y").toPandas().sort_values("doc_id")
    evidence, network = fit(sample["text"].tolist(), sample["y"].to_numpy())
    evidence.counts = []
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps((evidence, network)))

    def start():
        parts = pickle.loads(model.value)

        def step(columns):
            texts, scores, group, size = columns["text"].to_pylist(), [], [], 0
            for text in texts:
                group.append(words(text))
                size += len(group[-1])
                if size > GROUP_WORDS:
                    scores.append(score_group(group, *parts))
                    group, size = [], 0
            if group:
                scores.append(score_group(group, *parts))
            return {"doc_id": columns["doc_id"], "score": np.concatenate(scores)}

        return step

    return map_batches(docs.select("doc_id", "text"), start, {"doc_id": "bigint", "score": "double"})
