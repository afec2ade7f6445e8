"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams and of itself; each n-gram owns a vector in a
hashed table. The vectors of a short run of words are averaged and a two-class softmax over
the average gives the run's toxicity. A document scores as its most toxic run, so an insult
weighs the same in a short note and in a book. Table and softmax are trained jointly, and a
misspelling that was never seen still shares most n-grams with words that were.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w{1,64}")  # longer runs without spaces count as several words
RUN = 8  # words averaged together
SMALLEST, LARGEST = 3, 5  # n-gram lengths
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BUCKETS = 1 << 17
DIMENSIONS = 8
CACHED_WORDS = 400_000
MAX_TRAINING_ROWS = 8_000
THRESHOLD = 0.3


def ngram_buckets(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket ids of the n-grams of every word, one word after the other, and how many each word has.

    N-grams are taken over the UTF-8 bytes of ``<word>``; the whole word counts as one more.
    """
    raw = [f"<{w}>".encode("utf-8", "replace") for w in words]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
    sizes = np.array([len(r) for r in raw])
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(data))  # bytes from here to the word's end
    buckets = np.full((len(data), LARGEST - SMALLEST + 2), -1, np.int64)
    code = np.zeros(len(data), np.uint64)
    padded = np.concatenate((data, np.zeros(LARGEST, np.uint64)))
    for n in range(1, LARGEST + 1):
        code = code * MULTIPLIER + padded[n - 1:n - 1 + len(data)]
        if n >= SMALLEST:
            fits = left >= n
            buckets[fits, n - SMALLEST] = _bucket(code[fits])
    buckets[ends - sizes, -1] = [zlib.crc32(r) % BUCKETS for r in raw]
    used = buckets >= 0
    return buckets[used], np.add.reduceat(used.sum(axis=1), ends - sizes)


def _bucket(code: np.ndarray) -> np.ndarray:
    return (((code ^ (code >> np.uint64(31))) * MULTIPLIER) >> np.uint64(40)).astype(np.int64) % BUCKETS


def run_means(scores: np.ndarray) -> np.ndarray:
    """Mean over every run of RUN consecutive words; one mean over all of a shorter text."""
    if len(scores) <= RUN:
        return scores.mean(keepdims=True) if len(scores) else scores
    sums = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    return (sums[RUN:] - sums[:-RUN]) / RUN


@dataclass
class ToxicityModel:
    """What scoring needs: each bucket's pull towards the toxic class, the bias, and the share of toxic texts."""

    pulls: np.ndarray
    bias: float
    share: float

    def score_texts(self, texts: Sequence[str | None], known: dict[str, float]) -> list[float]:
        """Toxicity of each text, 0 to 1; ``known`` caches word scores between calls."""
        out = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            if new := list({w for w in words if w not in known}):
                grams, counts = ngram_buckets(new)
                sums = np.add.reduceat(self.pulls[grams].astype(np.float64), np.cumsum(counts) - counts)
                known.update(zip(new, (sums / counts).tolist()))
            means = run_means(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))
            out.append(float(1 / (1 + np.exp(-np.clip(means.max() + self.bias, -40, 40)))) if words else self.share)
            if len(known) > CACHED_WORDS:
                known.clear()
        return out


def fit_model(texts: Sequence[str | None], labels: Sequence[int], epochs: int = 6, seed: int = 7) -> ToxicityModel:
    """Train n-gram vectors and softmax jointly on whole labelled texts.

    The vectors start from each n-gram's log odds over documents. Every epoch then takes the
    most toxic run of each document, and two random runs of each clean one, and steps down
    the softmax loss (Adagrad). Without both classes the model scores every text by the share
    of toxic labels.
    """
    toxic = np.asarray(labels, np.float64)
    if not len(toxic) or toxic.min() == toxic.max():
        share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99))
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))), share)
    rng = np.random.default_rng(seed)
    ids: dict[str, int] = {}
    documents = [np.array([ids.setdefault(w, len(ids)) for w in WORD.findall((t or "").lower())], np.int32) for t in texts]
    vocabulary = list(ids) or [""]
    del ids
    parts = [[part.astype(np.int32) for part in ngram_buckets(vocabulary[at:at + 5_000])] for at in range(0, len(vocabulary), 5_000)]
    flat, counts = (np.concatenate(column) for column in zip(*parts))
    del parts, vocabulary
    starts = np.concatenate(([0], np.cumsum(counts)))

    seen = np.ones((2, BUCKETS))
    for words, label in zip(documents, toxic):
        distinct = np.unique(words)
        if len(distinct):
            hit = np.concatenate([flat[starts[w]:starts[w + 1]] for w in distinct])
            seen[int(label), np.unique(hit)] += 1
    odds = np.log(seen[1] / (toxic.sum() + 2)) - np.log(seen[0] / (len(toxic) - toxic.sum() + 2))
    odds[seen.sum(axis=0) < 5] = 0  # too rare to tell
    table = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    table[:, 0] += odds
    softmax = np.zeros((DIMENSIONS, 2), np.float32)
    softmax[0] = -0.5, 0.5
    bias = np.zeros(2, np.float32)
    table_steps, softmax_steps, bias_steps = np.full(BUCKETS, 1e-2), np.full(softmax.shape, 1e-2), np.full(2, 1e-2)

    for _ in range(epochs):
        pulls = table @ (softmax[:, 1] - softmax[:, 0])
        word_pulls = np.add.reduceat(pulls[flat], starts[:-1]) / counts
        runs, run_labels = [], []
        for words, label in zip(documents, toxic):
            means = run_means(word_pulls[words])
            if len(means):
                chosen = [int(means.argmax())] + ([] if label else list(rng.integers(0, len(means), 2)))
                runs += [words[i:i + RUN] for i in chosen]
                run_labels += [int(label)] * len(chosen)
        order = rng.permutation(len(runs))
        for at in range(0, len(order), 256):
            batch = [runs[i] for i in order[at:at + 256]]
            words = np.concatenate(batch)
            owner = np.repeat(np.arange(len(batch)), [len(b) for b in batch])
            width = counts[words]
            gram = flat[np.repeat(starts[words] - np.concatenate(([0], np.cumsum(width)[:-1])), width) + np.arange(width.sum())]
            gram_owner = np.repeat(owner, width)
            first = np.searchsorted(gram_owner, np.arange(len(batch)))
            weight = np.repeat(1 / (width * np.bincount(owner)[owner]), width).astype(np.float32)
            bags = np.add.reduceat(table[gram] * weight[:, None], first, axis=0)
            logits = bags @ softmax + bias
            logits -= logits.max(axis=1, keepdims=True)
            error = np.exp(logits)
            error /= error.sum(axis=1, keepdims=True)
            actual = np.array([run_labels[i] for i in order[at:at + 256]])
            error[np.arange(len(batch)), actual] -= 1
            error *= np.where(actual == 1, 3, 1)[:, None]  # a missed insult costs more than a second look
            down = (error @ softmax.T)[gram_owner] * weight[:, None]
            step = bags.T @ error / len(batch)
            softmax_steps += step ** 2
            softmax -= (0.1 * step / np.sqrt(softmax_steps)).astype(np.float32)
            step = error.mean(axis=0)
            bias_steps += step ** 2
            bias -= (0.1 * step / np.sqrt(bias_steps)).astype(np.float32)
            np.add.at(table_steps, gram, (down ** 2).mean(axis=1))
            np.add.at(table, gram, -(0.2 * down / np.sqrt(table_steps[gram])[:, None]).astype(np.float32))
    return ToxicityModel((table @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]), float(toxic.mean()))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, taken in the order of their hashed ids.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either, or naming no
    document, teach nothing. The bound keeps the training set small enough for one process
    whatever the size of the corpus.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "text").select("text", "toxic").toPandas())
    return fit_model(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text column, 0 to 1. Null and empty texts get the share of toxic labels."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in batches:
            yield pd.Series(model.score_texts(batch.tolist(), known), dtype="float64")

    return score(text)
