"""Text quality by supervised subword embeddings.

Each word stands for itself and for its character n-grams, hashed into one table
of learned vectors. A word that follows itself also counts as the one feature that
all such pairs share. A document is the average of its features' vectors, and a
softmax output tells good from bad. Vectors and output are trained by stochastic
gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from feedwork.llm.classifiers import labelled_texts, score_column
from feedwork.llm.words import hash_words, split_words

#: Rows of the vector table, vector size and n-gram lengths in bytes.
BUCKETS, SIZE, GRAMS = 1 << 15, 16, (2, 3, 4)
#: The row of all pairs of equal words.
TWICE = 0
STEPS, BATCH, RATE = 1500, 32, 0.1


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word and of its n-grams, and which word each belongs to."""
    owner, rows = [np.arange(len(words))], [hash_words(words)]
    marked = pc.binary_join_element_wise("<", words, ">", "").cast(pa.binary())
    ends = np.cumsum(pc.binary_length(marked).to_numpy(zero_copy_only=False))
    text = np.frombuffer(b"".join(marked.to_pylist()), np.uint8).astype(np.uint64)
    word = np.repeat(owner[0], np.diff(ends, prepend=0))
    for n in GRAMS:
        starts = np.flatnonzero(np.arange(len(text)) + n <= ends[word]) if len(text) else np.array([], np.int64)
        gram = np.full(len(starts), n, np.uint64)
        for j in range(n):
            gram = (gram ^ text[starts + j]) * np.uint64(0x100000001B3)
        gram ^= gram >> np.uint64(29)
        owner.append(word[starts])
        rows.append(gram * np.uint64(0x9E3779B97F4A7C15))
    return (np.concatenate(rows) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64), np.concatenate(owner)


def repeats(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many words of each text equal the word before them."""
    equal = np.concatenate([[0, 0], np.cumsum(codes[1:] == codes[:-1])])
    return np.where(np.diff(bounds) > 0, equal[bounds[1:]] - equal[np.minimum(bounds[:-1] + 1, len(codes))], 0)


@dataclass
class SubwordClassifier:
    vectors: np.ndarray
    out: np.ndarray  # one column for each label
    bias: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        """How much likelier label 1 is than label 0; a text without words has the bias alone."""
        words, bounds = split_words(texts)
        coded = words.dictionary_encode()
        rows, owner = subwords(coded.dictionary)
        n = len(coded.dictionary)
        worth = self.vectors @ (self.out[:, 1] - self.out[:, 0])
        weight = np.bincount(owner, worth[rows], n)
        count = np.bincount(owner, minlength=n)
        at = coded.indices.to_numpy()
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[bounds]) for x in (weight, count)]
        twice = repeats(at, bounds)
        return (sums[0] + twice * worth[TWICE]) / np.maximum(sums[1] + twice, 1) + self.bias[1] - self.bias[0]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> SubwordClassifier:
    """Fit vectors and output; without labelled texts every text scores 0.5."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    out, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    bags = []
    for text in range(len(texts)):
        words, bounds = split_words(texts[text:text + 1])
        twice = repeats(words.dictionary_encode().indices.to_numpy(), bounds)[0]
        rows = np.concatenate([subwords(words)[0], np.full(twice, TWICE)])
        row, n = np.unique(rows, return_counts=True)
        bags.append((row.astype(np.uint16), (n / max(1, len(rows))).astype(np.float32)))
    past = [np.full_like(x, 1e-6) for x in (vectors, out, bias)]
    order = np.array([], np.int64)
    for step in range(STEPS if bags else 0):
        if len(order) < BATCH:
            order = np.concatenate([order, random.permutation(len(bags))])
        chosen, order = order[:BATCH], order[BATCH:]
        bag = np.zeros((len(chosen), BUCKETS), np.float32)
        for i, doc in enumerate(chosen):
            bag[i, bags[doc][0]] = bags[doc][1]
        used = np.flatnonzero(bag.any(0))
        bag = bag[:, used]
        hidden = bag @ vectors[used]
        odds = np.exp(hidden @ out + bias)
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(chosen)), labels[chosen].astype(int)] -= 1
        error /= len(chosen)
        changes = (bag.T @ (error @ out.T), hidden.T @ error, error.sum(0))
        rate = RATE * (1 - step / STEPS)
        for target, seen, change, rows in zip((vectors, out, bias), past, changes, (used, slice(None), slice(None))):
            seen[rows] += change ** 2
            target[rows] -= rate * change / np.sqrt(seen[rows])
    return SubwordClassifier(vectors, out, bias)


def quality(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> Column:
    """A column of ``docs`` with the quality of each whole text, learned from ``labels`` (``doc_id, quality``).

    0.5 or more means good. Null and empty texts get the score of a text without words.
    """
    return score_column(docs, train(*labelled_texts(docs, labels, "quality", text_col=text_col)), text_col)
