"""Toxicity of documents: a small bidirectional recurrent network over all overlapping windows.

Each word enters with an embedding of its own and the mean embedding of its character
n-grams, so inflected and misspelt forms are known by their stems. Gated recurrent units read
every window in both directions, attention pools their states, and a document scores as its
worst window: one insult in a long text counts as much as in a short one.

Labels are for whole documents. To train, a toxic document stands for the windows around its
most telling words, found by how much oftener their n-grams occur in toxic documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.llm.quality import held_out, labelled_sample
from creditrisk.llm.text import ASCII_LOWER, Part, RollingHash, documents, per_text, word_spans
from creditrisk.sources.tables import read_table

WINDOW, STRIDE = 24, 12
WORD_ROWS, GRAM_ROWS, GRAM_BYTES = 1 << 14, 1 << 14, 4
WIDTH, STATES = 8, 8
#: Labelled documents to train on, at most, and the longest text among them.
TRAIN_DOCUMENTS, TRAIN_CHARS = 8_000, 4_000
LEAST_DOCUMENTS = 5  # that a word or n-gram must occur in to be learnt
CLEAN_SHARE = 2  # one in so many clean documents is used
STEPS, REVIEW, BATCH, RATE, SEED = 500, 100, 256, 0.01, 9
THRESHOLD = 0.7

Weights = dict[str, np.ndarray]


class Words(NamedTuple):
    """The words of a part: their places among its distinct words, whose n-grams lie one after another."""

    first: np.ndarray
    distinct: np.ndarray
    rows: np.ndarray
    grams: np.ndarray
    gram_first: np.ndarray


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for counts[0] numbers, then from starts[1], and so on."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = ASCII_LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    hashes = RollingHash(data)
    keys, where, distinct = np.unique(hashes.spans(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[where], ends[where]
    counts = np.maximum(1, ends - starts - GRAM_BYTES + 1)
    at = ragged(starts, counts)
    grams = hashes.spans(at, np.minimum(at + GRAM_BYTES, np.repeat(ends, counts)))
    # Row 0 of the word table stands for unknown words.
    return Words(first, distinct, (keys % np.uint64(WORD_ROWS - 1)).astype(np.int64) + 1, (grams % np.uint64(GRAM_ROWS)).astype(np.int64), np.concatenate(([0], np.cumsum(counts))))


def window_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window. Windows overlap by half and cover every word."""
    n = np.diff(first)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), count)
    start = ragged(np.zeros(len(n), np.int64), count) * STRIDE
    return first[text] + start, np.minimum(WINDOW, n[text] - start), text


def new_weights(rng: np.random.Generator) -> Weights:
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    out = {"words": 0.01 * rng.standard_normal((WORD_ROWS, WIDTH)).astype(np.float32), "grams": 0.01 * rng.standard_normal((GRAM_ROWS, WIDTH)).astype(np.float32)}
    for side in "fb":
        out |= {f"in_{side}": draw(2 * WIDTH, 3 * STATES), f"again_{side}": draw(STATES, 3 * STATES), f"bias_{side}": np.zeros(3 * STATES, np.float32)}
    return out | {"attend": draw(2 * STATES), "out": draw(2 * STATES), "offset": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def embed(w: Weights, rows: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = np.cumsum(counts) - counts
    means = np.add.reduceat(w["grams"][grams], starts, axis=0) / counts[:, None].astype(np.float32)
    return np.concatenate([w["words"][rows], means], axis=1)


def read_window(w: Weights, side: str, projected: np.ndarray, index: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States of the gated units after each word. ``index``: steps x windows, rows of ``projected``."""
    again, size = w[f"again_{side}"], STATES
    h = np.zeros((index.shape[1], size), np.float32)
    states, kept = np.empty((*index.shape, size), np.float32), []
    for t in range(len(index)) if side == "f" else range(len(index) - 1, -1, -1):
        x, u = projected[index[t]], h @ again
        gates = _sigmoid(x[:, : 2 * size] + u[:, : 2 * size])
        z, r = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size :] + r * u[:, 2 * size :])
        if keep:
            kept.append((t, h, z, r, new, u[:, 2 * size :]))
        h = (new + z * (h - new)) * mask[t][:, None]
        states[t] = h
    return states, kept


def forward(w: Weights, x: np.ndarray, index: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Log-odds of each window, from the embeddings ``x`` of distinct words."""
    sides = [read_window(w, side, x @ w[f"in_{side}"] + w[f"bias_{side}"], index, mask, keep) for side in "fb"]
    states = np.concatenate([sides[0][0], sides[1][0]], axis=2)
    scores = np.where(mask, states @ w["attend"], -np.inf)
    share = np.exp(scores - scores.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tn,tnk->nk", share, states)
    return pooled @ w["out"] + w["offset"][0], (states, share, pooled, sides)


def backward(w: Weights, x: np.ndarray, index: np.ndarray, mask: np.ndarray, kept: tuple, slope: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of all dense weights and of ``x``, for the loss's ``slope`` in each window's log-odds."""
    states, share, pooled, sides = kept
    size = STATES
    grads = {"out": slope @ pooled, "offset": slope.sum(keepdims=True)}
    d_pooled = slope[:, None] * w["out"]
    d_share = np.einsum("nk,tnk->tn", d_pooled, states)
    d_scores = share * (d_share - (share * d_share).sum(axis=0))
    grads["attend"] = np.einsum("tn,tnk->k", d_scores, states)
    d_states = share[:, :, None] * d_pooled + d_scores[:, :, None] * w["attend"]
    dx = np.zeros_like(x)
    uses, cuts = np.argsort(index, axis=None, kind="stable"), np.cumsum(np.bincount(index.ravel())[:-1])
    for side, own, (_, steps) in zip("fb", (slice(0, size), slice(size, None)), sides, strict=True):
        again = w[f"again_{side}"]
        d_again, d_inputs = np.zeros_like(again), np.empty((*index.shape, 3 * size), x.dtype)
        dh = np.zeros((index.shape[1], size), np.float32)
        for t, h, z, r, new, u in reversed(steps):
            dh = (dh + d_states[t][:, own]) * mask[t][:, None]
            d_new = dh * (1 - z) * (1 - new**2)
            d_gates = np.concatenate([dh * (h - new) * z * (1 - z), d_new * u * r * (1 - r)], axis=1)
            d_u = np.concatenate([d_gates, d_new * r], axis=1)
            d_inputs[t] = np.concatenate([d_gates, d_new], axis=1)
            d_again += h.T @ d_u
            dh = dh * z + d_u @ again.T
        # Every distinct word is used, so each has a run of its own.
        d_projected = np.add.reduceat(d_inputs.reshape(-1, 3 * size)[uses], np.concatenate(([0], cuts)), axis=0)
        grads |= {f"again_{side}": d_again, f"in_{side}": x.T @ d_projected, f"bias_{side}": d_projected.sum(axis=0)}
        dx += d_projected @ w[f"in_{side}"].T
    return grads, dx


def batch_words(words: Words, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct words of some windows, their n-grams, and where each window has them."""
    steps = np.arange(WINDOW)[:, None]
    mask = steps < lengths
    used, index = np.unique(words.distinct[np.where(mask, starts + steps, starts)], return_inverse=True)
    counts = np.diff(words.gram_first)[used]
    return words.rows[used], words.grams[ragged(words.gram_first[used], counts)], counts, index.reshape(mask.shape), mask


class Adam:
    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: dict[str, tuple[object, np.ndarray]], again: bool = False) -> None:
        """``grads``: the rows concerned and their gradient. ``again``: more of the same step."""
        self.steps += not again
        rate = RATE * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, (rows, g) in grads.items():
            self.mean[k][rows] = m = 0.9 * self.mean[k][rows] + 0.1 * g
            self.square[k][rows] = s = 0.999 * self.square[k][rows] + 0.001 * g**2
            self.weights[k][rows] -= rate * m / (np.sqrt(s) + 1e-7)


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(rows, kind="stable")
    keys, starts = np.unique(rows[order], return_index=True)
    return keys, np.add.reduceat(values[order], starts, axis=0) if len(rows) else values


def common_rows(words: Words, rows: np.ndarray, counts: np.ndarray, size: int, texts: int) -> np.ndarray:
    """Rows of an embedding table that enough documents use. The others stay zero: they would
    be learnt by heart, as the mark of one document. ``counts``: rows of each distinct word."""
    text = np.repeat(np.arange(texts), np.diff(words.first))
    starts = np.cumsum(counts) - counts
    pairs = np.unique(np.repeat(text, counts[words.distinct]) * size + rows[ragged(starts[words.distinct], counts[words.distinct])])
    return np.bincount(pairs % size, minlength=size) >= LEAST_DOCUMENTS


def telling_words(words: Words, toxic: np.ndarray) -> np.ndarray:
    """For every distinct word, the mean log-odds of its n-grams between toxic and clean documents."""
    text = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    counts = np.diff(words.gram_first)[words.distinct]
    pairs = np.unique(np.repeat(text, counts) * GRAM_ROWS + words.grams[ragged(words.gram_first[words.distinct], counts)])
    inside = toxic[pairs // GRAM_ROWS]
    hits = lambda rows, n: (np.bincount(pairs[rows] % GRAM_ROWS, minlength=GRAM_ROWS) + 0.5) / (n + 1)
    odds = np.log(hits(inside, toxic.sum()) / hits(~inside, (~toxic).sum()))
    return np.add.reduceat(odds[words.grams], words.gram_first[:-1]) / np.diff(words.gram_first)


def train_network(texts: list[bytes], toxic: np.ndarray, steps: int = STEPS) -> Weights | None:
    """Train on whole texts with a boolean label. None if either class is missing."""
    toxic = np.asarray(toxic, bool)
    if not toxic.any() or toxic.all():
        return None
    words = read_words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    starts, lengths, text = window_starts(words.first)
    if not len(starts):
        return None
    odds = telling_words(words, toxic)[words.distinct]
    worst = np.maximum.reduceat(odds, words.first[:-1][np.diff(words.first) > 0])
    worst_of = np.full(len(toxic), -np.inf)
    worst_of[np.diff(words.first) > 0] = worst
    peak = np.array([odds[a : a + n].max() for a, n in zip(starts, lengths, strict=True)])
    bad = np.flatnonzero(toxic[text] & (peak >= 0.7 * worst_of[text]) & (peak > 0))
    clean = np.flatnonzero(~toxic[text])
    rng = np.random.default_rng(SEED)
    weights = new_weights(rng)
    known = {
        "words": common_rows(words, words.rows, np.ones(len(words.rows), np.int64), WORD_ROWS, len(toxic)),
        "grams": common_rows(words, words.grams, np.diff(words.gram_first), GRAM_ROWS, len(toxic)),
    }
    for name, rows in known.items():
        weights[name][~rows] = 0
    adam = Adam(weights)
    hard = clean[:0]
    for step in range(steps):
        draw = lambda group, n: rng.choice(group, n) if len(group) else group
        own = np.concatenate([draw(bad, BATCH // 4), draw(clean, BATCH // 2), draw(hard if len(hard) else clean, BATCH // 4)])
        rows, grams, counts, index, mask = batch_words(words, starts[own], lengths[own])
        # Words and n-grams are left out at random, so that stems are learnt too; each word keeps its first.
        rows = np.where(rng.random(len(rows)) < 0.5, 0, rows)
        first = np.cumsum(counts) - counts
        stay = rng.random(len(grams)) < 0.6
        stay[first] = True
        grams, counts = grams[stay], np.add.reduceat(stay, first, dtype=np.int64)
        x = embed(weights, rows, grams, counts)
        odds_now, kept = forward(weights, x, index, mask, keep=True)
        slope = ((_sigmoid(odds_now) - toxic[text[own]]) / len(own)).astype(np.float32)
        grads, dx = backward(weights, x, index, mask, kept, slope)
        shares = np.repeat(dx[:, WIDTH:] / counts[:, None], counts, axis=0)
        adam.step({k: (slice(None), g) for k, g in grads.items()})
        for name, at, slopes in (("words", rows, dx[:, :WIDTH]), ("grams", grams, shares)):
            adam.step({name: _summed(at[known[name][at]], slopes[known[name][at]])}, again=True)
        if step % REVIEW == REVIEW - 1 and len(clean):  # clean windows that still look toxic come again
            looks = np.concatenate([window_odds(weights, words, starts[c], lengths[c]) for c in np.array_split(clean, 1 + len(clean) // 8192)])
            hard = clean[np.argsort(-looks)[: 1 + len(clean) // 50]]
    return weights


def window_odds(w: Weights, words: Words, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    rows, grams, counts, index, mask = batch_words(words, starts, lengths)
    return forward(w, embed(w, rows, grams, counts), index, mask)[0]


def score_part(w: Weights | None, part: Part) -> np.ndarray:
    """Each text's highest window score; 0 for texts without words or without a network."""
    scores = np.zeros(len(part.offsets) - 1)
    if w is None:
        return scores
    words = read_words(part.data, part.offsets)
    starts, lengths, text = window_starts(words.first)
    for at in range(0, len(starts), 8192):
        own = slice(at, at + 8192)
        np.maximum.at(scores, text[own], _sigmoid(window_odds(w, words, starts[own], lengths[own])))
    return scores


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS) -> Weights | None:
    """Train on at most ``limit`` labelled documents of up to TRAIN_CHARS characters."""
    sample = labelled_sample(docs, labels, "toxic", limit).where(F.char_length("text") <= TRAIN_CHARS)
    rows = sample.where((F.col("label") == 1) | (F.pmod(F.xxhash64("doc_id"), F.lit(CLEAN_SHARE)) == 0)).select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train_network([r["text"].encode("utf-8", "replace") for r in rows], np.array([r["label"] == 1 for r in rows], bool))


def score_toxicity(docs: DataFrame, weights: Weights | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document, null and empty texts included."""
    scored = per_text(docs, lambda part: {"score": score_part(weights, part)}, "score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from part of the labels."""
    docs = documents(spark, table_dir)
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, table_dir, "labels")))
