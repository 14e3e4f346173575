"""Language of whole texts by a linear-chain conditional random field over their words.

Every word gets evidence for each language from three groups of features: its beginning and end, its
inner runs of characters, and the word itself in the lexicon of the training texts. The field
learns how much each group counts and how languages follow one another, so the forward-backward pass
can label the words of texts that switch language. A text's language is the one that holds
most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from presslake.llm.training import fit_in_task
from presslake.llm.words import Grams, WordCache, word_spans

SLOTS = 1 << 18  # of each group's table
GROUPS = 3  # affixes, inner runs, lexicon
SEGMENT = 64  # words whose transitions are multiplied at once
UNKNOWN = "und"


def _features(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each group, (slot, word) of every feature of the given words."""
    grams = Grams(data)
    affixes, inner = [], []
    for length in (1, 2, 3, 4):
        gram, word, edge = grams.runs(first, last, length)
        for side in (1, 2):
            at = (edge & side) > 0
            affixes.append((gram[at] + np.uint64(side), word[at]))
        if length > 1:
            inner.append((gram, word))
    groups = [tuple(np.concatenate(x) for x in zip(*part, strict=True)) for part in (affixes, inner)]
    groups.append((grams.words(first, last), np.arange(len(first))))
    return [((slots % np.uint64(SLOTS)).astype(np.int64), word) for slots, word in groups]


def _evidence(counts: np.ndarray) -> np.ndarray:
    """Log share of each feature in each language less the mean over languages; 0 for unseen features."""
    logs = np.log((counts + 0.5) / counts.sum(axis=1, keepdims=True).clip(1))
    logs[counts.sum(axis=2) == 0] = 0
    return (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


@dataclass
class LanguageField:
    """Languages, feature evidence (group, slot, language) and the field's weights."""

    languages: list[str]
    evidence: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def word_potentials(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Each word's log potential per language, then 1 for words that may hold a letter."""
        groups = group_evidence(self.evidence, data, first, last)
        held = np.tensordot(groups, self.weights, (1, 0)) + self.bias
        letters = np.concatenate([[0], np.cumsum((data > 127) | ((data | 32) > 96) & ((data | 32) < 123))])
        some = letters[last] > letters[first]
        return np.column_stack([held * some[:, None], some]).astype(np.float32)

    def marginals(self, potentials: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for every word, given the whole text it stands in.

        Texts are cut into segments whose transition products are taken side by side; messages then pass
        from segment to segment of a text, and at last through the words of all segments at once.
        """
        size = len(self.languages)
        step = np.exp(self.transitions).astype(np.float32)
        emit = np.exp(potentials - potentials.max(axis=1, keepdims=True, initial=-1e9))
        words = np.diff(offsets)
        counts = -(-words // SEGMENT)
        text = np.repeat(np.arange(len(words)), counts)
        if not len(text):
            return emit
        start = np.cumsum(counts) - counts
        place = SEGMENT * (np.arange(len(text)) - start[text])
        at = (offsets[text] + place)[None, :] + np.arange(SEGMENT)[:, None]
        real = np.arange(SEGMENT)[:, None] < (words[text] - place)
        emissions = np.where(real[:, :, None], emit[np.minimum(at, len(emit) - 1)], 1)

        product = np.tile(np.eye(size, dtype=np.float32), (len(text), 1, 1))
        for t in range(SEGMENT):
            new = (product.reshape(-1, size) @ step).reshape(product.shape) * emissions[t][:, None, :]
            new /= new.sum(axis=(1, 2), keepdims=True)
            product = np.where(real[t][:, None, None], new, product)
        before = np.full((len(text), size), 1 / size, np.float32)
        after = before.copy()
        for k in range(1, int(counts.max())):
            own = np.flatnonzero(counts > k)
            here = start[own] + k
            value = np.einsum("di,dij->dj", before[here - 1], product[here - 1])
            before[here] = value / value.sum(axis=1, keepdims=True)
            here = start[own] + counts[own] - 1 - k
            value = np.einsum("dij,dj->di", product[here + 1], after[here + 1])
            after[here] = value / value.sum(axis=1, keepdims=True)

        forward = np.empty_like(emissions)
        state = before
        for t in range(SEGMENT):
            state = (state @ step) * emissions[t]
            state /= state.sum(axis=1, keepdims=True)
            forward[t] = state
        state = after
        for t in range(SEGMENT - 1, -1, -1):
            forward[t] *= state
            new = (state * emissions[t]) @ step.T
            state = np.where(real[t][:, None], new / new.sum(axis=1, keepdims=True), state)
        found = forward / forward.sum(axis=2, keepdims=True)
        out = np.empty_like(emit)
        out[at[real]] = found[real]
        return out

    def label_texts(self, texts: pa.Array, cache: WordCache) -> np.ndarray:
        """Share of each language among the words with letters of each text; zeros for texts without letters."""
        size = len(self.languages)
        shares = np.zeros((len(texts), size))
        for row, hashes, offsets, first, last, data in word_spans(texts):
            values = cache.rows(hashes, first, last, data)
            weighted = self.marginals(values[:, :size], offsets) * values[:, size:]
            sums = np.concatenate([np.zeros((1, size)), np.cumsum(weighted, axis=0, dtype=float)])
            held = np.concatenate([[0], np.cumsum(values[:, size], dtype=float)])
            total = (held[offsets[1:]] - held[offsets[:-1]])[:, None]
            found = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(total, 1)
            plain = np.concatenate([[0], np.cumsum(((data | 32) > 96) & ((data | 32) < 123))])
            ends = np.concatenate([[0], np.cumsum(_byte_lengths(texts, row, len(offsets) - 1))])
            for i in np.flatnonzero((plain[ends[1:]] == plain[ends[:-1]]) & (total[:, 0] > 0)):
                if not any(map(str.isalpha, texts[row + int(i)].as_py())):  # signs and digits beyond ASCII only
                    found[i] = 0
            shares[row : row + len(found)] = found
        return shares


def _byte_lengths(texts: pa.Array, row: int, count: int) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts.slice(row, count)), 0).to_numpy(zero_copy_only=False)


def group_evidence(evidence: np.ndarray, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Mean evidence of each group's features: (word, group, language)."""
    out = np.zeros((len(first), GROUPS, evidence.shape[2]), np.float32)
    for group, (slots, word) in enumerate(_features(data, first, last)):
        counts = np.maximum(np.bincount(word, minlength=len(first)), 1)
        value = evidence[group][slots]
        for language in range(evidence.shape[2]):
            out[:, group, language] = np.bincount(word, value[:, language], len(first)) / counts
    return out


def train(texts: list[str], languages: list[str], seed: int = 3, fit_texts: int = 400) -> LanguageField:
    """Learn from texts with one known language each.

    Evidence comes from one half of the texts while weights and transitions are fitted to sequences
    spliced from pieces of the other half, in which languages switch; the final evidence uses all texts.
    The sequences come from the first ``fit_texts`` texts of that half with 24 words or more.
    """
    names = sorted(set(languages))
    size = len(names)
    label = np.array([names.index(x) for x in languages], np.int64)
    counts = np.zeros((2, GROUPS, SLOTS, size), np.float32)
    spans = [next(word_spans(pa.array([t], pa.string()))) for t in texts]
    for i, (_, _, _, first, last, data) in enumerate(spans):
        for group, (slots, _) in enumerate(_features(data, first, last)):
            counts[i % 2, group, :, label[i]] += np.bincount(slots, minlength=SLOTS)
    field = LanguageField(names, _evidence(counts.sum(axis=0)), np.ones(GROUPS), np.zeros(size), np.zeros((size, size)))
    held = _evidence(counts[0])
    rng, sequences, answers = np.random.default_rng(seed), [], []
    usable = [i for i in range(1, len(spans), 2) if len(spans[i][1]) >= 24]
    pieces = {i: group_evidence(held, spans[i][5], spans[i][3], spans[i][4]) for i in usable[:fit_texts]}
    for _ in range(400 if pieces else 0):
        parts = rng.choice(list(pieces), 3)
        at = [int(rng.integers(0, len(pieces[i]) - 23)) for i in parts]
        sequences.append(np.concatenate([pieces[i][a : a + 24] for i, a in zip(parts, at, strict=True)]))
        answers.append(np.repeat(label[parts], 24))
    if sequences:
        _fit(field, np.stack(sequences, axis=1), np.stack(answers, axis=1))
    return field


def _fit(field: LanguageField, x: np.ndarray, y: np.ndarray, steps: int = 120) -> None:
    """Raise the likelihood of the labels ``y`` (time, sequence) given evidence ``x`` by its gradient."""
    size, length = len(field.languages), len(x)
    one = np.eye(size)
    observed = np.einsum("tsi,tsj->ij", one[y[:-1]], one[y[1:]])
    for step in range(steps):
        emit = np.einsum("tsgl,g->tsl", x, field.weights) + field.bias
        emit = np.exp(emit - emit.max(axis=2, keepdims=True))
        move = np.exp(field.transitions)
        forward, backward = np.empty_like(emit), np.empty_like(emit)
        forward[0], backward[-1] = emit[0] / emit[0].sum(axis=1, keepdims=True), 1 / size
        for t in range(1, length):
            forward[t] = (forward[t - 1] @ move) * emit[t]
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
            backward[-t - 1] = (backward[-t] * emit[-t]) @ move.T
            backward[-t - 1] /= backward[-t - 1].sum(axis=1, keepdims=True)
        both = forward * backward
        both /= both.sum(axis=2, keepdims=True)
        pairs = forward[:-1, :, :, None] * move * (emit[1:] * backward[1:])[:, :, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        error = (one[y] - both) / y.size
        rate = 4.0 / (1 + step / 40)
        field.weights += rate * np.einsum("tsl,tsgl->g", error, x)
        field.bias += rate * error.sum(axis=(0, 1))
        field.transitions += rate * (observed - pairs.sum(axis=(0, 1))) / y.size


def train_language(documents: DataFrame, max_texts: int = 400, fit_texts: int = 400) -> LanguageField | None:
    """A field from at most ``max_texts`` texts of each ``lang``, the first by the hash of their id.

    All of them give evidence, and ``fit_texts`` of them fit the few weights and transitions. Rows with a null
    text or language teach nothing; without any other row there is no model.
    """
    rows = documents.where("text is not null and lang is not null")
    names = [r["lang"] for r in rows.select("lang").distinct().orderBy("lang").collect()]  # one row a language
    if not names:
        return None
    chosen = None
    for name in names:
        part = rows.where(F.col("lang") == name).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
        chosen = part if chosen is None else chosen.union(part)
    found = rows.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "lang", "text")
    fit = lambda texts: train(texts["text"].tolist(), texts["lang"].tolist(), fit_texts=fit_texts)
    return fit_in_task(found, [F.xxhash64("doc_id"), "doc_id", "lang", "text"], fit)


def detect_languages(documents: DataFrame, model: LanguageField | None) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``lang_shares`` for each whole text.

    ``lang_shares`` is the expected share of each language among the text's words, ``lang_pred`` the largest
    (of equals, the first by name) and ``score`` its share. A text that is null or has no letter is
    ``und`` with score 0, and so is every text without a model. Earlier columns of these names are replaced.
    """
    kept = documents.drop("lang_pred", "score", "lang_shares")
    if model is None:
        return kept.withColumns({
            "lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "lang_shares": F.lit(None).cast("map<string,double>"),
        })
    text = kept.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # tables of fixed size
    shares_type = pa.map_(pa.string(), pa.float64())

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        cache = WordCache(len(field.languages) + 1, field.word_potentials)
        for batch in batches:
            shares = field.label_texts(batch.column(text), cache)
            best = shares.argmax(axis=1)
            score = shares.max(axis=1)
            names = [field.languages[i] if s > 0 else UNKNOWN for i, s in zip(best, score, strict=True)]
            maps = [[(n, float(v)) for n, v in zip(field.languages, row, strict=True)] for row in shares]
            columns = [pa.array(names, pa.string()), pa.array(score.clip(0, 1)), pa.array(maps, shares_type)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "lang_pred", "score", "lang_shares"])

    schema = StructType([*kept.schema]).add("lang_pred", "string").add("score", "double")
    schema.add("lang_shares", MapType(StringType(), DoubleType()))
    return kept.mapInArrow(label, schema)
