"""Toxic documents, found by a small convolutional text classifier.

Hashed words have learned embeddings. Filters one, two and three words wide run
over the text; the strongest response of each filter goes into a logistic output.
Thresholds are calibrated for each language, which is guessed from function words
in the text, and are then shifted to a score of 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from feedwork.llm.classifiers import labelled_texts, score_column
from feedwork.llm.words import hash_words, slices, split_words

#: Hash bits of a word, and sample documents that must hold it before it gets an embedding.
HASH_BITS, LEAST_DOCS = 20, 5
#: Embedding size, filter widths and filters of each width.
SIZE, WIDTHS, FILTERS = 8, (1, 2, 3), 8
STEPS, BATCH, RATE = 300, 64, 0.05
PAD = max(WIDTHS) - 1
#: Function words that tell languages apart.
LANGUAGES = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "with"),
    "de": ("der", "die", "und", "den", "von", "das", "mit", "ein"),
    "es": ("el", "los", "las", "y", "por", "una", "del", "para"),
    "fr": ("le", "les", "et", "est", "dans", "une", "pour", "avec"),
}
#: Sample texts of each label in a language that a threshold of its own takes.
LEAST_LABELS = 20


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of the lower-cased words without punctuation around them, and the text boundaries."""
    words, bounds = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    return (hash_words(pc.ascii_trim(words, characters="""!"#$%&'()*+,-./:;<=>?@[]^_`{|}~""")) >> np.uint64(64 - HASH_BITS)
            ).astype(np.int64), bounds


def padded(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids one after another with zeros between them, and where each text starts."""
    shift = np.arange(len(bounds) - 1) * PAD
    out = np.zeros(len(ids) + (len(bounds) - 1) * PAD, np.int64)
    out[np.arange(len(ids)) + np.repeat(shift, np.diff(bounds))] = ids
    return out, bounds[:-1] + shift


def guess_language(slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of the language with most function words in each text; 0 stands for none."""
    votes = [np.zeros(len(bounds) - 1)]
    for words in LANGUAGES.values():
        table = np.zeros(1 << HASH_BITS, bool)
        table[word_slots(pa.array([" ".join(words)]))[0]] = True
        votes.append(np.diff(np.concatenate([[0], np.cumsum(table[slots])])[bounds]))
    return np.argmax(votes, axis=0)


@dataclass
class ConvolutionalClassifier:
    rows: np.ndarray  # embedding row of each hash slot; 0 for words without one
    words: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: float = 0.0
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))

    def responses(self, ids: np.ndarray) -> np.ndarray:
        """What each filter answers to the words from each place on."""
        answers = np.zeros((len(ids), len(WIDTHS) * FILTERS), np.float32)
        for w, taps in enumerate(self.filters):
            part = answers[:, w * FILTERS:(w + 1) * FILTERS]
            for j, tap in enumerate(taps):
                part[:len(ids) - j] += (self.words @ tap)[ids[j:]]
        return answers

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Above 0 for toxic texts, after the shift of the text's language."""
        slots, bounds = word_slots(texts)
        ids, starts = padded(self.rows[slots], bounds)
        strongest = np.maximum(np.maximum.reduceat(self.responses(ids), starts), 0)
        return strongest @ self.out + self.bias - self.shifts[guess_language(slots, bounds)]


def _step(model: ConvolutionalClassifier, seen: dict, texts: list[np.ndarray], labels: np.ndarray) -> None:
    """One step of gradient descent with a rate that falls with each parameter's past gradients."""
    ids, starts = padded(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    answers = model.responses(ids)
    ends = [*starts[1:], len(ids)]
    place = np.array([a + answers[a:b].argmax(0) for a, b in zip(starts, ends)])
    pooled = np.maximum(np.take_along_axis(answers, place, 0), 0)
    error = (1 / (1 + np.exp(-(pooled @ model.out + model.bias))) - labels) / len(labels)
    back = np.where(pooled > 0, error[:, None] * model.out, 0)
    change = {"out": pooled.T @ error, "words": np.zeros_like(model.words)}
    for w, taps in enumerate(model.filters):
        part, at = back[:, w * FILTERS:(w + 1) * FILTERS], place[:, w * FILTERS:(w + 1) * FILTERS]
        change[w] = np.zeros_like(taps)
        for j, tap in enumerate(taps):
            word = ids[np.minimum(at + j, len(ids) - 1)]
            change[w][j] = np.einsum("df,dfs->sf", part, model.words[word])
            np.add.at(change["words"], word, part[:, :, None] * tap.T)
    change["words"][0] = 0
    for name, gradient in change.items():
        seen[name] = seen.get(name, 1e-8) + gradient ** 2
        target = model.filters[name] if isinstance(name, int) else getattr(model, name)
        target -= RATE * gradient / np.sqrt(seen[name])
    np.maximum(model.out, 0, out=model.out)  # nothing else in a text makes up for a toxic passage
    model.bias -= RATE * error.sum()


def train(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> ConvolutionalClassifier:
    """Fit the filters on four fifths of the texts and calibrate the thresholds on the rest.

    The first coordinate of an embedding starts as the log odds of the word in toxic
    documents, and all filters start by looking at it. With fewer than
    ``LEAST_DOCS`` texts of either label every text scores as not toxic.
    """
    random = np.random.default_rng(seed)
    rows = np.zeros(1 << HASH_BITS, np.int64)
    filters = [random.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    if min((labels == y).sum() for y in (0, 1)) < LEAST_DOCS:
        return ConvolutionalClassifier(rows, np.zeros((1, SIZE), np.float32), filters,
                                       np.zeros(len(WIDTHS) * FILTERS, np.float32), bias=-5.0)
    parts = [word_slots(texts[a:b]) for a, b in slices(texts)]
    slots = np.concatenate([p[0] for p in parts])
    bounds = np.cumsum(np.concatenate([[0], *(np.diff(p[1]) for p in parts)]))
    fit = np.arange(len(labels)) % 5 > 0
    pairs = np.unique(np.repeat(np.arange(len(labels)), np.diff(bounds)) << HASH_BITS | slots)
    doc, slot = pairs >> HASH_BITS, pairs & (1 << HASH_BITS) - 1
    counts = [np.bincount(slot[fit[doc] & (labels[doc] == y)], minlength=1 << HASH_BITS) for y in (0, 1)]
    known = np.flatnonzero(counts[0] + counts[1] >= LEAST_DOCS)
    rows[known] = np.arange(len(known)) + 1
    odds = [np.log((c[known] + 1) / ((labels[fit] == y).sum() + 2)) for y, c in enumerate(counts)]
    words = random.normal(0, 0.1, (len(known) + 1, SIZE)).astype(np.float32)
    words[0], words[1:, 0] = 0, odds[1] - odds[0]
    for taps in filters:
        taps[:, 0] += 1 / len(taps)
    model = ConvolutionalClassifier(rows, words, filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), bias=-1.0)

    ids = np.split(rows[slots], bounds[1:-1])
    seen: dict = {}
    order = np.array([], np.int64)
    for _ in range(STEPS):
        if len(order) < BATCH:
            order = np.concatenate([order, random.permutation(np.flatnonzero(fit))])
        chosen, order = order[:BATCH], order[BATCH:]
        _step(model, seen, [ids[i] for i in chosen], labels[chosen])
    logits = np.concatenate([model.logits(texts[a:b]) for a, b in slices(texts)])
    model.shifts = calibrate(logits, labels, guess_language(slots, bounds), ~fit)
    return model


def calibrate(logits: np.ndarray, labels: np.ndarray, language: np.ndarray, held: np.ndarray) -> np.ndarray:
    """For each language the logit that separates the held-back texts best; too few labels leave it at all texts' own.

    Where a gap separates them, the threshold lies near its lower end: where harmless texts end is known from many.
    """
    def best(rows: np.ndarray) -> float:
        order = np.argsort(logits[rows])
        values, y = logits[rows][order], labels[rows][order]
        errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
        least = np.flatnonzero(errors == errors.min())
        edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
        return float(edges[least[0]] + (edges[least[-1] + 1] - edges[least[0]]) / 8)

    enough = [min((held & (labels == y)).sum() for y in (0, 1)) >= LEAST_LABELS]
    shifts = np.full(len(LANGUAGES) + 1, best(held) if enough[0] else 0.0)
    for number in range(1, len(shifts)):
        rows = held & (language == number)
        if min((rows & (labels == y)).sum() for y in (0, 1)) >= LEAST_LABELS:
            shifts[number] = best(rows)
    return shifts


def toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> Column:
    """A column of ``docs`` with the toxicity of each whole text, learned from ``labels`` (``doc_id, toxic``).

    0.5 or more means toxic. Null and empty texts get the score of a text without words.
    """
    return score_column(docs, train(*labelled_texts(docs, labels, "toxic", text_col=text_col)), text_col)
