"""Toxicity scores from bags of subword embeddings.

Each word is the mean of the vectors of its character n-grams and of itself, each text
the mean of its words, and a linear softmax tells toxic texts from others.  Vectors and
softmax are trained jointly, with numpy, on a bounded sample of labelled texts, so a
misspelt or inflected word that training never saw still shares most of its n-gram
vectors with known ones.  Underscores part words.  Runs of more than ``LONGEST_WORD`` characters,
as in scripts without spaces, count as several words, which together have all n-grams of the run.

Scoring needs only what each n-gram adds to the difference of the two softmax inputs,
so the model sent to the tasks is one number per n-gram bucket.

Empty and null texts, and texts without words, have no vectors and get the score that the
softmax's bias gives.  Null labels and labelled ids without a text are left out of training.
If the labels hold only one class, or none, all texts get the share of toxic labels
(0 without labels).
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_analytics.llm.batches import blocks, strings

# Labelled texts that training uses at most, taken in the order of a hash of their ids.
TRAINING_ROWS = 4000
BUCKETS = 1 << 16
NGRAMS = (3, 4, 5)
DIMENSIONS = 4
EPOCHS = 8
BATCH = 128
# Step sizes for n-gram vectors, softmax and bias.
RATES = (0.002, 0.001, 0.1)
DECAY = 1e-3
# N-grams that fewer training texts have, as a share of them and at least three, get no vector.
LEAST_TEXTS = 0.005
LEAST_SHARE = 1e-4
# Words without a vector that each text counts as having besides its own, so few words alone decide little.
EMPTY_WORDS = 10
TOXIC_FROM = 0.7
# Words whose scores a task remembers.
REMEMBERED_WORDS = 1_000_000

LONGEST_WORD = 64
# Characters at which the n-grams of one piece of a longer run start.
PIECE = 16

_WORD = re.compile(r"[^\W_]+")
_LOG = [0.0, *(1 + math.log(n) for n in range(1, 1000))]


def _buckets(grams: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(gram.encode("utf-8", "surrogatepass")) % BUCKETS for gram in grams], np.int32)


@functools.lru_cache(maxsize=200_000)
def _word_buckets(word: str) -> np.ndarray:
    marked = f"<{word}>"
    return _buckets([*(marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1)), marked])


def pieces(run: str) -> list[str]:
    """A long run as pieces that start with a space; they overlap so that each n-gram starts in one of them."""
    marked = f"<{run}>"
    return [f" {marked[i : i + PIECE + max(NGRAMS) - 1]}" for i in range(0, len(marked) - min(NGRAMS) + 1, PIECE)]


def subwords(word: str) -> np.ndarray:
    """Buckets of a word's character n-grams, with marks for its ends, and of the whole word; of a piece, those of the n-grams that start in it."""
    if word[0] != " ":
        return _word_buckets(word)
    piece = word[1:]
    return _buckets([piece[i : i + n] for n in NGRAMS for i in range(min(PIECE, len(piece) - n + 1))])


def damped(text: str) -> dict[str, float]:
    """The text's words; a word that comes n times weighs 1 + ln n, so a repeated word doesn't decide alone."""
    counts = Counter(_WORD.findall(text.lower()))
    if counts and max(map(len, counts)) > LONGEST_WORD:
        for run in [word for word in counts if len(word) > LONGEST_WORD]:
            n = counts.pop(run)
            for piece in pieces(run):
                counts[piece] += n
    return {word: _LOG[n] if n < len(_LOG) else 1 + math.log(n) for word, n in counts.items()}


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share that each has in its mean vector."""
    counts = damped(text)
    total = sum(counts.values()) + EMPTY_WORDS
    found = [subwords(word) for word in counts]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0)
    share = np.repeat([n / total / len(own) for n, own in zip(counts.values(), found, strict=True)], [len(own) for own in found])
    buckets, place = np.unique(np.concatenate(found), return_inverse=True)
    return buckets, np.bincount(place, share)


@dataclass
class Model:
    """What each n-gram bucket adds to a text's log odds, and the log odds of a text without words."""

    weights: np.ndarray
    bias: float


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS) -> Model:
    """Train n-gram vectors and softmax jointly by gradient steps on small batches.

    Only n-grams that ``LEAST_TEXTS`` of the texts have get a vector; all others add nothing.  Shares are divided by their usual size, so that common n-grams don't
    drown telling ones.
    """
    if not len(labels) or labels.min() == labels.max():
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-6, 1 - 1e-6))
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    texts, usual = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for buckets, own in bags:  # a bucket comes once in a bag
        texts[buckets] += 1
        usual[buckets] += own**2
    usual = np.sqrt(usual / len(bags)) + LEAST_SHARE
    weighs = (texts >= max(3, LEAST_TEXTS * len(bags))) / usual  # 0 for rare n-grams
    random = np.random.default_rng(0)
    parts = [random.normal(0, 1e-3, (BUCKETS, DIMENSIONS)), random.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)]
    speeds = [np.zeros_like(part) for part in parts]
    target = np.eye(2)[labels]
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            buckets, shares = (np.concatenate([bags[r][side] for r in rows]) for side in (0, 1))
            shares = shares * weighs[buckets]
            row = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
            vectors, softmax, bias = parts
            hidden = np.stack([np.bincount(row, vectors[buckets, d] * shares, len(rows)) for d in range(DIMENSIONS)], axis=1)
            scores = hidden @ softmax + bias
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (scores / scores.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = error @ softmax.T
            to_vectors = np.stack([np.bincount(buckets, back[row, d] * shares, BUCKETS) for d in range(DIMENSIONS)], axis=1)
            for part, speed, rate, gradient in zip(parts, speeds, RATES, (to_vectors + DECAY * vectors, hidden.T @ error, error.sum(axis=0)), strict=True):
                speed *= 0.9
                speed -= rate * (1 - epoch / epochs) * gradient
                part += speed
    vectors, softmax, bias = parts
    odds = vectors @ (softmax[:, 1] - softmax[:, 0])
    odds *= weighs
    found = np.array([odds[buckets] @ shares for buckets, shares in bags]) + bias[1] - bias[0]
    slope, shift = calibrated(found, labels)
    return Model((slope * odds).astype(np.float32), float(slope * (bias[1] - bias[0]) + shift))


def calibrated(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make log odds fit the labels best, with both classes counting alike."""
    inputs = np.stack([odds, np.ones_like(odds)], axis=1)
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    line, pull = np.array([1.0, 0.0]), np.diag([1e-3, 1e-3]) * len(odds)  # the pull keeps separable labels finite
    for _ in range(30):
        share = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (weights * (share - labels)) + pull @ (line - [1.0, 0.0])
        line = line - np.linalg.solve((inputs * (weights * share * (1 - share))[:, None]).T @ inputs + pull, slope)
    return float(line[0]), float(line[1])


class WordOdds(dict):
    """Each word's part in the log odds, computed when first seen."""

    def __init__(self, model: Model):
        self.weights = model.weights

    def __missing__(self, word: str) -> float:
        result = float(self.weights[subwords(word)].mean())
        if word[0] != " ":  # pieces of long runs hardly recur
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = result
        return result


def toxicity(texts: list[str], odds: WordOdds, bias: float) -> np.ndarray:
    sums = np.zeros(len(texts))
    for i, text in enumerate(texts):
        words = damped(text)
        sums[i] = sum(n * odds[word] for word, n in words.items()) / (sum(words.values()) + EMPTY_WORDS)
    return 1 / (1 + np.exp(-np.clip(sums + bias, -50, 50)))


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Train on at most ``rows`` of the labelled documents; ``labels`` has doc_id and toxic (0 or 1)."""
    chosen = labels.filter("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Of labels that contradict each other, the greater one counts.
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = [bag(text) for text in strings(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "toxic": batch.column("toxic"),
                "buckets": pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
                "shares": pa.array([s.astype(np.float32) for _, s in found], pa.list_(pa.float32())),
            })

    # At most ``rows`` short rows, so they can go to every task.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = sample.select("doc_id", "text", "toxic").mapInArrow(bags, "doc_id long, toxic int, buckets array<int>, shares array<float>").toArrow()
    found = found.sort_by("doc_id")
    pairs = [(np.asarray(b.values), np.asarray(s.values)) for b, s in zip(found["buckets"], found["shares"], strict=True)]
    return train(pairs, found["toxic"].to_numpy().astype(np.int64))


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every document."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = WordOdds(sent.value)
        for batch in blocks(batches, "text"):
            found = toxicity(strings(batch.column("text")), odds, sent.value.bias)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(found)})

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def remove_toxic(documents: DataFrame, model: Model, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = WordOdds(sent.value)
        for batch in blocks(batches, "text"):
            yield batch.filter(pa.array(toxicity(strings(batch.column("text")), odds, sent.value.bias) < toxic_from))

    return documents.mapInArrow(keep, documents.schema)
