"""Toxicity of whole texts: a bidirectional gated recurrent network with attention pooling.

Each word enters as two kinds of evidence learned from labelled texts: how much more often its
runs of characters, and the word itself, occur in toxic texts. The network reads windows of words in both
directions, attention picks the states that matter, and every text is scored by the highest of all its
overlapping windows. Training and scoring use numpy alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from presslake.llm.training import fit_in_task
from presslake.llm.words import Grams, WordCache, word_spans

WINDOW, STEP = 48, 24
GRAMS = (3, 4, 5, 6, 7)
SLOTS = 1 << 20  # of the evidence table
INPUTS, UNITS = 4, 6


def _features(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slot, word, kind) of each word's character runs, of kind 0, and of the word itself, of kind 1."""
    grams = Grams(data)
    slots, words = [grams.words(first, last)], [np.arange(len(first))]
    for length in GRAMS:
        gram, word, edge = grams.runs(first, last, length)
        slots.append(gram + (edge & 1).astype(np.uint64))
        words.append(word)
    kinds = np.repeat([1, 0], [len(first), sum(map(len, slots)) - len(first)])
    return (np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(words), kinds


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log ratio of the shares of toxic and clean texts with each feature, drawn to 0 for rare ones."""
    share = n_toxic / max(n_toxic + n_clean, 1)
    high = (toxic + 4 * share) / max(n_toxic, 1)
    low = (clean + 4 * (1 - share)) / max(n_clean, 1)
    return np.log(np.maximum(high, 1e-9) / np.maximum(low, 1e-9)).astype(np.float32)


def word_inputs(odds: np.ndarray):
    """Function from distinct words to network inputs: highest and mean evidence of runs, the word's own, 1."""

    def make(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        slots, words, kinds = _features(data, first, last)
        value, out = odds[slots], np.zeros((len(first), INPUTS), np.float32)
        runs = kinds == 0
        np.maximum.at(out[:, 0], words[runs], value[runs])
        counts = np.bincount(words[runs], minlength=len(first))
        out[:, 1] = np.bincount(words[runs], value[runs], len(first)) / np.maximum(counts, 1)
        out[:, 2] = value[: len(first)]
        out[:, 3] = 1
        return out

    return make


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class AttentionGRU:
    """Parameters of both directions (index 0 and 1), the attention and the output."""

    odds: np.ndarray
    p: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.p = {
            "wx": draw(2, INPUTS, 3 * UNITS), "wh": draw(2, UNITS, 3 * UNITS),
            "att": draw(2 * UNITS), "out": draw(2 * UNITS), "bias": np.zeros(1, np.float32),
        }

    def _direction(self, x: np.ndarray, d: int, keep: list | None) -> np.ndarray:
        """States of one direction; x is (time, windows, inputs)."""
        wx, wh = self.p["wx"][d], self.p["wh"][d]
        h = np.zeros((x.shape[1], UNITS), np.float32)
        states = np.empty((*x.shape[:2], UNITS), np.float32)
        for t in range(len(x)) if d == 0 else range(len(x) - 1, -1, -1):
            into = x[t] @ wx
            gates = _sigmoid(into[:, : 2 * UNITS] + h @ wh[:, : 2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(into[:, 2 * UNITS :] + (reset * h) @ wh[:, 2 * UNITS :])
            if keep is not None:
                keep.append((t, h, gates, new))
            h = h + update * (new - h)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, real: np.ndarray, keep: tuple | None = None):
        """Logits of windows; ``real`` marks words, all else is padding."""
        h = np.concatenate([self._direction(x, d, keep[d] if keep else None) for d in (0, 1)], axis=2)
        scores = np.where(real, h @ self.p["att"], -1e9)
        weights = np.exp(scores - scores.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = (weights[:, :, None] * h).sum(axis=0)
        return pooled @ self.p["out"] + self.p["bias"][0], h, weights, pooled

    def gradients(self, x: np.ndarray, real: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        keep = ([], [])
        logit, h, weights, pooled = self.forward(x, real, keep)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        error = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        g["bias"][0], g["out"] = error.sum(), error @ pooled
        to_pooled = error[:, None] * self.p["out"]
        pull = (to_pooled * h).sum(axis=2)
        to_score = weights * (pull - (weights * pull).sum(axis=0))
        g["att"] = np.einsum("tb,tbu->u", to_score, h)
        to_h = weights[:, :, None] * to_pooled + to_score[:, :, None] * self.p["att"]
        for d in (0, 1):
            wh, back = self.p["wh"][d], 0
            for t, before, gates, new in reversed(keep[d]):
                update, reset = gates[:, :UNITS], gates[:, UNITS:]
                dh = to_h[t][:, d * UNITS : (d + 1) * UNITS] + back
                dnew = dh * update * (1 - new * new)
                through = dnew @ wh[:, 2 * UNITS :].T
                dgates = np.concatenate([dh * (new - before), through * before], axis=1) * gates * (1 - gates)
                g["wx"][d] += x[t].T @ np.concatenate([dgates, dnew], axis=1)
                g["wh"][d][:, : 2 * UNITS] += before.T @ dgates
                g["wh"][d][:, 2 * UNITS :] += (reset * before).T @ dnew
                back = dh * (1 - update) + through * reset + dgates @ wh[:, : 2 * UNITS].T
        return g

    def score_texts(self, texts: pa.Array, cache: WordCache) -> np.ndarray:
        """The score of each whole text; without words, that of a window without evidence."""
        scores = np.zeros(len(texts))
        for row, hashes, offsets, first, last, data in word_spans(texts):
            values = padded(cache.rows(hashes, first, last, data))
            at, size, text = windows(offsets)
            logits = np.full(len(at), -np.inf, np.float32)
            for i in range(0, len(at), 4096):
                x, real = window_inputs(values, at[i : i + 4096], size[i : i + 4096])
                logits[i : i + 4096] = self.forward(x, real)[0]
            best = np.full(len(offsets) - 1, -np.inf)
            np.maximum.at(best, text, logits)
            scores[row : row + len(best)] = best
        return _sigmoid(scores)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of all overlapping windows; a text without words has one of length 0."""
    words = np.diff(offsets)
    counts = 1 + -(-np.maximum(words - WINDOW, 0) // STEP)
    text = np.repeat(np.arange(len(words)), counts)
    place = STEP * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    return offsets[text] + place, np.minimum(words[text] - place, WINDOW), text


def padded(values: np.ndarray) -> np.ndarray:
    """Word inputs with a row of zeros after them, which fills windows beyond their words."""
    return np.concatenate([values, np.zeros((1, values.shape[1]), np.float32)])


def window_inputs(values: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of windows over padded word inputs as (time, windows, features), and the mask of their words."""
    steps = np.arange(WINDOW)[:, None]
    real = steps < size
    return values[np.where(real, at + steps, len(values) - 1)], real | (steps == 0)


def train(texts: list[str | None], toxic: list[int], rounds: int = 8, seed: int = 7) -> AttentionGRU:
    """Learn from labelled texts.

    Evidence for a text's training windows comes from the other half of the texts, so the network
    learns how far evidence holds for texts it has not seen. A toxic text teaches by its highest-scoring
    window only, because most of its windows hold nothing toxic.
    """
    labels = np.asarray(toxic, np.int64)
    half = np.arange(len(labels)) % 2
    counts = np.zeros((2, 2, SLOTS), np.float32)
    spans = lambda: (next(word_spans(pa.array([t], pa.string()))) for t in texts)  # made twice, so that none is kept
    for i, (_, hashes, _, first, last, data) in enumerate(spans()):
        _, at = np.unique(hashes, return_index=True)
        counts[half[i], labels[i], np.unique(_features(data, first[at], last[at])[0])] += 1
    number = np.array([[np.sum((half == h) & (labels == y)) for y in (0, 1)] for h in (0, 1)])
    model = AttentionGRU(_log_odds(counts[:, 1].sum(0), counts[:, 0].sum(0), *number.sum(0)[::-1]))
    model.start(seed)
    caches = [
        WordCache(INPUTS, word_inputs(_log_odds(counts[1 - h, 1], counts[1 - h, 0], number[1 - h, 1], number[1 - h, 0])))
        for h in (0, 1)
    ]
    if not len(texts):
        return model
    values, places, owners, used = [], [], [], 0
    for i, (_, hashes, offsets, first, last, data) in enumerate(spans()):
        at, size, _ = windows(offsets)
        values.append(caches[half[i]].rows(hashes, first, last, data))
        places.append(np.stack([at + used, size]))
        owners.append(np.full(len(at), i))
        used += len(hashes)
    del caches
    # Only the words' inputs are held; windows, which overlap, are laid out a few thousand at a time.
    values = np.concatenate([*values, np.zeros((1, INPUTS), np.float32)])
    places, owner = np.concatenate(places, axis=1), np.concatenate(owners)
    inputs = lambda chosen: window_inputs(values, *places[:, chosen])
    blocks = [slice(i, i + 4096) for i in range(0, len(owner), 4096)]
    rng, step = np.random.default_rng(seed), 0
    first_moment = {k: np.zeros_like(v) for k, v in model.p.items()}
    second_moment = {k: np.zeros_like(v) for k, v in model.p.items()}
    clean = np.flatnonzero(labels[owner] == 0)
    for turn in range(rounds):
        positive = np.flatnonzero(labels[owner] == 1)
        if turn:
            logit = np.concatenate([model.forward(*inputs(b))[0] for b in blocks])
        else:
            logit = np.concatenate([inputs(b)[0][:, :, 0].max(axis=0) for b in blocks])  # nothing is learned yet: the windows with the strongest evidence
        order = positive[np.lexsort((-logit[positive], owner[positive]))]
        positive = order[np.r_[True, np.diff(owner[order]) > 0]] if len(order) else order
        hard = clean[np.argsort(-logit[clean])[: 4 * len(positive) + 64]]
        chosen = np.concatenate([positive, hard, rng.choice(clean, min(len(clean), 4 * len(positive) + 64), replace=False)])
        for _ in range(2):
            rng.shuffle(chosen)
            for i in range(0, len(chosen), 256):
                part = chosen[i : i + 256]
                step += 1
                for k, g in model.gradients(*inputs(part), labels[owner[part]]).items():
                    first_moment[k] += 0.1 * (g - first_moment[k])
                    second_moment[k] += 0.01 * (g * g - second_moment[k])
                    size = np.sqrt(second_moment[k] / (1 - 0.99**step)) + 1e-7
                    model.p[k] -= 0.02 * first_moment[k] / (1 - 0.9**step) / size
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = 4000, max_chars: int = 1 << 24) -> AttentionGRU:
    """A model from at most ``max_texts`` labelled texts, the first by the hash of their id.

    Toxic texts fill up to half of them. Texts after the first ``max_chars`` characters are left out. Null texts and labels other than 0 and 1 teach nothing.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    toxic = marked.where("toxic = 1").orderBy(order, "doc_id").limit(max_texts // 2)
    clean = marked.where("toxic = 0").orderBy(order, "doc_id").limit(max_texts // 2)
    texts = documents.where("text is not null").select("doc_id", "text")
    rows = texts.join(F.broadcast(toxic.union(clean)), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    held = F.sum(F.length("text")).over(Window.orderBy(order, "doc_id"))  # over at most max_texts rows
    rows = rows.withColumn("held", held).where(F.col("held") <= max_chars).drop("held")
    return fit_in_task(rows, [order, "doc_id"], lambda found: train(found["text"].tolist(), found["toxic"].tolist()))


def score_toxicity(documents: DataFrame, model: AttentionGRU) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: more likely toxic) for each whole text.

    Texts stay where they are read; null and empty texts get the score of a text without evidence.
    An earlier column named score is replaced.
    """
    kept = documents.drop("score")
    text = kept.columns.index("text")
    session = documents.sparkSession
    shared = session.sparkContext.broadcast(model)  # a fixed number of parameters

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(INPUTS, word_inputs(shared.value.odds))
        for batch in batches:
            found = shared.value.score_texts(batch.column(text), cache)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(score, StructType([*kept.schema]).add("score", "double"))
